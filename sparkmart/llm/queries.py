"""Queries that apply the corpus operators to the input tables. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm import recipe
from sparkmart.llm.embedding_duplicates import embedding_duplicates
from sparkmart.llm.licenses import scan_licenses
from sparkmart.llm.near_duplicates import near_duplicates
from sparkmart.llm.quality_rules import REPETITIVE, TOO_SHORT, apply_quality_rules
from sparkmart.llm.url_filter import filter_urls
from sparkmart.sources.folder import read_table

ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Pages that match no rule are allowed."""
    verdicts = filter_urls(
        read_table(spark, data_dir, "pages"), allow=ALLOWED_URLS, block=BLOCKED_URLS
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity score and prediction for each document."""
    scored = recipe.with_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored.select(
        "doc_id", recipe.held_out().alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    predictions = recipe.with_language(read_table(spark, data_dir, "documents"))
    return predictions.select(
        "doc_id", recipe.held_out().alias("held_out"), "lang_pred", "score"
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label, and flag the one to keep in each cluster."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return recipe.tokenize_documents(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions (``base_labels``) and those it mentions or quotes (``labels``).

    ``score`` is the maximum containment of any matched license notice, or 0 if none matched.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("score"),
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix, one row per document and epoch. Low-resource sources get up to three epochs."""
    sampled = recipe.mix_corpus(
        read_table(spark, data_dir, "documents"), share=1.0, max_epochs=3
    )
    return sampled.select(
        "doc_id", recipe.domain().alias("domain"), "lang", "source", "epoch", "n_tokens"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures, ``base_failed`` (too short or repetitive) and ``kept`` (passes all rules)."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=report
    )
    measures = {name: F.col(name) for name in report}
    base_failed = TOO_SHORT.rejects(measures) | REPETITIVE.rejects(measures)
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")
