"""Industry classification from business summaries, using bag-of-words naive Bayes."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.lookups import join_lookup
from sparkmart.runtime.scratch import spill
from sparkmart.runtime.session import get_shuffle_partitions
from sparkmart.sources.profiles import get_latest_responses, parse_responses

log = logging.getLogger(__name__)

# Symbols whose MD5 hash starts with one of these digits (3 in 16) are held out for testing.
TEST_SPLIT_DIGITS = ("0", "1", "2")

SMOOTHING = 0.1

_WORD_PATTERN = r"[\p{L}\p{N}]+"


class ClassificationResult(NamedTuple):
    """Per-symbol predictions, with the test accuracy of the model and of the majority-class baseline."""

    symbols: DataFrame
    accuracy: float | None
    commonest_industry_accuracy: float | None


def classify_industries(profile_feed: DataFrame) -> ClassificationResult:
    """Fit on the ``train`` split and predict industries for the ``train``, ``test`` and ``unlabelled`` splits.

    The model is a table of counts per industry and word, applied with a join, so the vocabulary size is not
    capped. Summaries with only out-of-vocabulary words fall back to the most frequent industry.
    """
    companies = spill(_get_latest_summaries(profile_feed))
    train_df = companies.filter(F.col("split") == "train")
    if train_df.isEmpty():
        null_industry = F.lit(None).cast("string")
        return ClassificationResult(
            companies.drop("words").withColumn("predicted_industry", null_industry),
            None,
            None,
        )

    words = train_df.select("known_industry", F.explode("words").alias("word"))
    word_counts = spill(words.groupBy("known_industry", "word").count())
    count_aggs = F.count("*").alias("companies"), F.sum(F.size("words")).alias("total")
    industry_stats = spill(train_df.groupBy("known_industry").agg(*count_aggs))
    majority_class = F.lit(
        industry_stats.orderBy(F.desc("companies"), "known_industry")
        .first()
        .known_industry
    )
    predictions = companies.drop("words").join(
        _predict_industries(companies, word_counts, industry_stats), "symbol", "left"
    )
    symbols = spill(
        predictions.withColumn(
            "predicted_industry", F.coalesce("predicted_industry", majority_class)
        )
    )

    prediction_cols = (F.col("predicted_industry"), majority_class)
    accuracy_aggs = [
        F.avg((F.col("known_industry") == prediction).cast("double"))
        for prediction in prediction_cols
    ]
    [(accuracy, baseline_accuracy)] = (
        symbols.filter(F.col("split") == "test").agg(*accuracy_aggs).collect()
    )
    log.info(
        "accuracy on the test rows: %s; guessing the commonest industry: %s",
        accuracy,
        baseline_accuracy,
    )
    return ClassificationResult(symbols, accuracy, baseline_accuracy)


def _predict_industries(
    companies: DataFrame, word_counts: DataFrame, industry_stats: DataFrame
) -> DataFrame:
    """Return each symbol's ``predicted_industry``, considering only industries that share a word with its summary."""

    def fixed_point_log(value: Column) -> Column:
        # Integer sums are order-independent, so identical summaries get identical predictions.
        return (F.ln(value) * 1e9).cast("bigint")

    vocabulary = spill(word_counts.select("word").distinct())
    repartitioned = companies.repartition(
        get_shuffle_partitions(companies.sparkSession), "symbol"
    )
    words = repartitioned.select("symbol", F.explode("words").alias("word"))
    in_vocab_counts = (
        join_lookup(words, vocabulary, "word", "left_semi")
        .groupBy("symbol")
        .agg(F.count("*").alias("known"))
    )
    gains = word_counts.select(
        "word",
        "known_industry",
        fixed_point_log(1 + F.col("count") / SMOOTHING).alias("gain"),
    )
    gain_sums = (
        join_lookup(words, gains, "word")
        .groupBy("symbol", "known_industry")
        .agg(F.sum("gain").alias("gain"))
    )
    unseen_log_prob = fixed_point_log(
        SMOOTHING / (F.col("total") + SMOOTHING * vocabulary.count())
    )
    score = (
        fixed_point_log(F.col("companies"))
        + F.col("known") * unseen_log_prob
        + F.col("gain")
    )
    candidates = join_lookup(
        gain_sums.join(in_vocab_counts, "symbol"), industry_stats, "known_industry"
    )
    best_industry = F.max_by("known_industry", F.struct(score, "known_industry"))
    return candidates.groupBy("symbol").agg(best_industry.alias("predicted_industry"))


def _get_latest_summaries(profile_feed: DataFrame) -> DataFrame:
    """Return each symbol's split, industry label and the distinct words of its latest summary."""
    responses = parse_responses(profile_feed, ["industry", "summary"]).filter(
        F.col("summary") != ""
    )
    label = F.nullif("industry", F.lit(""))
    is_test = F.substring(F.md5("symbol"), 1, 1).isin(*TEST_SPLIT_DIGITS)
    split = (
        F.when(label.isNull(), "unlabelled").when(is_test, "test").otherwise("train")
    )
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("summary"), F.lit(_WORD_PATTERN), 0)
    )
    return get_latest_responses(responses).select(
        "symbol",
        split.alias("split"),
        label.alias("known_industry"),
        # Treat a summary with no words as a single token, so that the vocabulary is never empty.
        F.when(F.col("summary").rlike(_WORD_PATTERN), words)
        .otherwise(F.array("summary"))
        .alias("words"),
    )
