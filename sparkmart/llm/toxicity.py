"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

The model is a sparse logistic regression on unigram, word prefix and bigram features. A feature counts once
per distinct word that produces it and can only raise the score. A length term can only lower the score, to
offset chance matches in longer texts. Very long texts are chunked and take the maximum chunk score, so that
chance matches do not accumulate and a toxic section is not diluted.

Training pairs every labelled sentence that mentions a group with counterfactuals that mention other groups,
and penalises the squared logit difference (after Garg et al., "Counterfactual Fairness in Text
Classification through Robustness", 2019). This keeps the name of a frequently targeted group from becoming
a predictor of toxicity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import quoted
from sparkmart.llm.arrays import (
    ALPHANUMERIC,
    Words,
    make_list_array,
    map_batches,
    parent_indices,
    chunk_texts,
    local_indices,
    run_offsets,
    splitmix64,
    sliced_udf,
    slices,
)
from sparkmart.llm.samples import balanced_sample
from sparkmart.runtime.scratch import Scratch

# Terms for groups of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("he", "she"),
    ("man", "woman"),
    ("men", "women"),
    ("boy", "girl"),
    ("boys", "girls"),
    ("male", "female", "nonbinary", "transgender"),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "mexican",
        "white",
    ),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_PREFIX_LENGTHS = range(3, 11)
_CHUNK_BYTES = 16_384
# These bits of a feature hash encode its specificity: the prefix length, or all ones for a whole word.
_EXTENT = np.uint64(15)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_SENTENCE_END = r"[.!?\n]+"
_FILTER_BITS = 18
_PAIRS_PER_BATCH = 4_096

# G-test threshold for feature selection: p < 0.0001, because thousands of features are tested.
_MIN_G_STATISTIC = 15.14
# Maximum number of distinct words per text that count towards a feature in the G-test.
_MAX_VOTES = 4
_L1_PENALTY = 0.25
_L2_PENALTY = 0.02
# Without evidence from training examples, a text is assumed to be non-toxic.
_PRIOR_LOGIT = -3.0


class ToxicityModel(NamedTuple):
    """Sorted feature hashes (``cues``) and ``weights`` for each feature, the length term and the bias."""

    cues: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        chunks, chunk_offsets = chunk_texts(texts, _CHUNK_BYTES)
        chunk_idx, feature_idx = _match_features(chunks, self.cues)
        logits = (
            np.bincount(chunk_idx, self.weights[feature_idx], len(chunks))
            + self.weights[-1]
            + _PRIOR_LOGIT
        )
        logits += self.weights[-2] * _length_term(pc.binary_length(chunks).to_numpy())
        return pa.array(_sigmoid(np.maximum.reduceat(logits, chunk_offsets)))


def train_toxicity_model(
    labelled_docs: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 1.0,
    max_examples: int = 10_000,
    max_features: int = 2_048,
    n_iterations: int = 40,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` rows, half of them toxic if enough are available.

    Spark counts the features, selects the top ``max_features`` by G statistic, and aggregates their
    counterfactual differences. The optimiser receives only those aggregates and each example's feature
    indices, never raw text. ``fairness`` is the penalty weight per counterfactual pair; 0 disables it.

    Any non-zero label means toxic. Rows with a null text or label are ignored, and duplicates count once.
    With a single class the model has no features and predicts that class; with no examples, non-toxic.
    """
    label = F.col(quoted(label_column)).cast("boolean")
    examples = labelled_docs.select(label, quoted(text_column)).toDF("label", "text")
    n_partitions = labelled_docs.sparkSession.sparkContext.defaultParallelism
    with Scratch() as scratch:
        sample = scratch.spill(
            balanced_sample(examples, max_examples, seed).repartition(n_partitions)
        )
        features, g_statistics = _select_features(sample, max_features)
        training_data = sample.select(
            "label", F.octet_length("text"), _feature_list_column(features)
        ).toDF("label", "bytes", "cues")
        training_data = (
            scratch.spill(training_data).orderBy(training_data.columns).toArrow()
        )
        penalty = fairness * _compute_counterfactual_moments(
            sample, features, identity_terms
        )
    return ToxicityModel(
        features, _fit(training_data, features, g_statistics, penalty, n_iterations)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if ``score >= threshold``. Requires no shuffle.

    Texts are not truncated. Null and empty texts score as texts with no matching features. Duplicate rows
    get identical scores, and empty input produces empty output.
    """
    score = sliced_udf(model.score, "double")(quoted(text_column))
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield a lower-cased ``(sentence, counterfactual)`` pair for each possible identity term substitution."""
    text = text.lower()
    substitutes = {
        term.lower(): [other.lower() for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    patterns = {
        term: re.compile(rf"\b{re.escape(term)}\b")
        for term in substitutes
        if term in text
    }
    for sentence in re.split(_SENTENCE_END, text):
        for term, pattern in patterns.items():
            if term in sentence and len(parts := pattern.split(sentence)) > 1:
                yield from (
                    (sentence, substitute.join(parts))
                    for substitute in substitutes[term]
                )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _length_term(n_bytes: np.ndarray) -> np.ndarray:
    return -np.sqrt(n_bytes / 1_000)


def _extract_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each feature type, yield the text index, feature hash and source n-gram hash of every occurrence."""
    words = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "),
        ALPHANUMERIC,
    )
    running_hashes = words.running_hash()
    text_idx = parent_indices(np.diff(words.firsts))
    word_hashes = splitmix64(np.diff(running_hashes[words.bounds]))
    yield text_idx, word_hashes | _EXTENT, word_hashes
    same_text = text_idx[1:] == text_idx[:-1]
    bigram_hashes = (splitmix64(word_hashes[:-1]) + word_hashes[1:])[same_text]
    yield text_idx[1:][same_text], bigram_hashes & ~_EXTENT, bigram_hashes
    word_lengths = np.diff(words.bounds)
    word_idx = np.arange(len(word_hashes))
    for prefix_len in _PREFIX_LENGTHS:
        word_idx = word_idx[word_lengths[word_idx] > prefix_len]
        starts = words.bounds[word_idx]
        yield text_idx[word_idx], (
            running_hashes[starts + prefix_len] - running_hashes[starts]
        ) & ~_EXTENT | prefix_len, word_hashes[word_idx]


def _match_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text index, feature index) pairs as two arrays, one pair per distinct matching n-gram."""
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[features >> (64 - _FILTER_BITS)] = True
    matches = []
    for text_idx, hashes, ngram_hashes in _extract_features(texts):
        hits = np.flatnonzero(prefilter[hashes >> (64 - _FILTER_BITS)])
        hits = hits[
            features.take(features.searchsorted(hashes[hits]), mode="clip")
            == hashes[hits]
        ]
        hits = hits[_first_occurrence_indices(ngram_hashes[hits], text_idx[hits])]
        matches.append(
            text_idx[hits] * len(features) + features.searchsorted(hashes[hits])
        )
    return np.divmod(np.sort(np.concatenate(matches)), max(len(features), 1))


def _first_occurrence_indices(
    ngram_hashes: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    return np.flatnonzero(~pd.Index(ngram_hashes + splitmix64(text_idx)).duplicated())


def _count_feature_votes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature hash and its count. A text contributes at most ``_MAX_VOTES`` distinct n-grams to each."""
    capped_hashes = []
    for text_idx, hashes, ngram_hashes in _extract_features(texts):
        distinct_idx = _first_occurrence_indices(ngram_hashes, text_idx)
        distinct_idx = distinct_idx[
            np.argsort(hashes[distinct_idx] + splitmix64(text_idx[distinct_idx]))
        ]
        capped_hashes.append(
            hashes[distinct_idx][
                local_indices(
                    np.diff(run_offsets(hashes[distinct_idx], text_idx[distinct_idx]))
                )
                < _MAX_VOTES
            ]
        )
    return np.unique(np.concatenate(capped_hashes).view(np.int64), return_counts=True)


def _to_feature_lists(texts: pa.Array, features: np.ndarray) -> pa.Array:
    text_idx, feature_idx = _match_features(texts, features)
    return make_list_array(
        text_idx.searchsorted(np.arange(len(texts) + 1)), feature_idx.astype(np.int32)
    )


def _feature_list_column(features: np.ndarray) -> Column:
    return sliced_udf(lambda texts: _to_feature_lists(texts, features), "array<int>")(
        "text"
    )


def _select_features(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the top features over-represented in toxic texts, and their G statistics."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (False, True):
                for texts in slices(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    features, frequencies = _count_feature_votes(texts)
                    yield pa.record_batch(
                        [features, frequencies * label, frequencies * (not label)],
                        ["cue", "toxic", "clean"],
                    )

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / (toxic + clean))).otherwise(0.0)
            for n in (toxic, clean)
        )

    class_sizes = sample.agg(F.count_if("label"), F.count_if(~F.col("label"))).first()
    n_toxic, n_clean = (F.lit(_MAX_VOTES * size) for size in class_sizes)
    counts = (
        map_batches(sample, count_features, "cue bigint, toxic bigint, clean bigint")
        .groupBy("cue")
        .sum("toxic", "clean")
    )
    toxic = F.col("sum(toxic)")
    clean = F.col("sum(clean)")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    g_statistic = 2 * (split_log_likelihood - log_likelihood(n_toxic, n_clean))
    significant = counts.where(
        (toxic * n_clean > clean * n_toxic) & (g_statistic >= _MIN_G_STATISTIC)
    )
    top_features = (
        significant.select("cue", g_statistic.alias("evidence"))
        .orderBy(F.desc("evidence"), "cue")
        .limit(max_features)
    )
    features, g_statistics = (
        column.to_numpy() for column in top_features.toArrow().columns
    )
    order = np.argsort(features.view(np.uint64))
    return features.view(np.uint64)[order], g_statistics[order]


def _compute_counterfactual_moments(
    sample: DataFrame, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> np.ndarray:
    """Return the matrix ``M`` such that ``w @ M @ w`` sums the squared logit differences of all counterfactuals."""

    def featurise_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch["text"])
        for pairs in batched(
            (
                p
                for text in texts
                for p in generate_counterfactuals(text, identity_terms)
            ),
            _PAIRS_PER_BATCH,
        ):
            sides = [
                [_to_feature_lists(chunk, features) for chunk in slices(pa.array(side))]
                for side in zip(*pairs)
            ]
            yield pa.record_batch(
                [pa.concat_arrays(side) for side in sides], ["original", "swapped"]
            )

    def compute_delta(feature: Column) -> Column:
        swapped_count, original_count = (
            F.size(side) - F.size(F.array_remove(side, feature))
            for side in ("swapped", "original")
        )
        return F.struct(
            feature.alias("cue"), (swapped_count - original_count).alias("by")
        )

    pairs = map_batches(
        sample.select("text"),
        featurise_pairs,
        "original array<int>, swapped array<int>",
    )
    deltas = F.filter(
        F.transform(F.array_union("original", "swapped"), compute_delta),
        lambda delta: delta["by"] != 0,
    )
    delta_counts = pairs.groupBy(deltas.alias("change")).count()
    terms = delta_counts.withColumn("row", F.explode("change")).withColumn(
        "column", F.explode("change")
    )
    cells = terms.groupBy(
        F.col("row.cue").alias("row"), F.col("column.cue").alias("column")
    )
    sums = cells.agg(F.sum(F.col("count") * F.col("row.by") * F.col("column.by")))
    row, column, value = (values.to_numpy() for values in sums.toArrow().columns)
    moments = np.zeros((len(features), len(features)))
    moments[row, column] = value
    return moments


def _fit(
    training_data: pa.Table,
    features: np.ndarray,
    g_statistics: np.ndarray,
    penalty: np.ndarray,
    n_iterations: int,
) -> np.ndarray:
    """Minimise the penalised log loss by coordinate descent with damped Newton steps, highest G statistic first."""
    labels = training_data["label"].to_numpy()
    feature_lists = training_data["cues"].combine_chunks()
    n_features = len(g_statistics)
    entries = np.sort(
        feature_lists.flatten().to_numpy().astype(np.int64) << 32
        | pc.list_parent_indices(feature_lists).to_numpy()
    )
    rows_by_feature = np.split(
        entries.astype(np.int32), entries.searchsorted(np.arange(n_features) << 32)
    )[1:]
    columns = [np.unique(row_idx, return_counts=True) for row_idx in rows_by_feature]
    # Among features that always co-occur, fit only the most specific, or a prefix of "idiot" would flag "idiom".
    most_specific = {
        rows_by_feature[k].tobytes(): k
        for k in np.argsort(features & _EXTENT, kind="stable")
    }
    update_order = sorted(most_specific.values(), key=lambda k: -g_statistics[k])
    columns += [
        (slice(None), _length_term(training_data["bytes"].to_numpy())),
        (slice(None), np.ones(len(labels))),
    ]
    weights = np.zeros(n_features + 2)
    logits = np.full(len(labels), _PRIOR_LOGIT)
    for _ in range(n_iterations):
        for k in (n_features + 1, n_features, *update_order):
            row_idx, values = columns[k]
            scores = _sigmoid(logits[row_idx])
            gradient = (scores - labels[row_idx]) @ values + _L2_PENALTY * weights[k]
            hessian = (scores * (1 - scores)) @ values**2 + _L2_PENALTY
            if k < n_features:
                gradient += _L1_PENALTY + 2 * penalty[k] @ weights[:n_features]
                hessian += 2 * penalty[k, k]
            step = max(
                min(-gradient / hessian, 1), -1, -weights[k] if k <= n_features else -1
            )
            weights[k] += step
            logits[row_idx] += step * values
    return weights
