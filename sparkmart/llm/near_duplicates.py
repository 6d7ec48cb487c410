"""Near-duplicate detection using a multi-index Hamming join of MinHash signatures and exact Jaccard verification."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.functions.columns import quoted
from sparkmart.llm.arrays import map_batches, sliced_udf, slices, make_struct_array
from sparkmart.llm.minhash import SignatureScheme, compute_shingle_sets
from sparkmart.llm.tiles import (
    PairPredicate,
    label_components_by_min_id,
    find_spanning_edges,
)
from sparkmart.operators.graphs import connected_components
from sparkmart.operators.lookups import join_lookup
from sparkmart.runtime.scratch import Scratch, spill
from sparkmart.runtime.session import get_shuffle_partitions

# A text block holds 1/8 as many rows as a signature block, and fewer if the texts are long.
_SIGNATURES_PER_TEXT = 8
_SHINGLES_PER_SIGNATURE = 1_024


def near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.75,
    shingle_words: int = 5,
    scheme: SignatureScheme = SignatureScheme(),
    block_rows: int = 1_024,
) -> DataFrame:
    """Cluster near-duplicates, returning the integer id, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Two texts match if their signatures are within ``scheme.max_distance`` and the Jaccard similarity of
    their full shingle sets is at least ``threshold``. ``component_id`` is the minimum id in the connected
    component, and ``kept`` flags that document. A lower threshold requires a scheme with a larger distance.

    Identical shingle sets are deduplicated before the search. Oversized buckets and candidate clusters are
    split into blocks of about ``block_rows`` signatures. Those skewed by texts that share a template but
    fall below the threshold are subdivided by prefix filtering, since any two similar texts share one of
    their rarest shingles. Neither optimization loses a match.

    Null and blank texts have no shingles and never match. Long texts are not truncated. Rows with the same
    id are treated as one document that can match on any of its texts, and all are returned. Rows with a null
    id never match and are kept with a null component. Other columns are ignored. Empty input produces
    empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select(
        F.col(quoted(id_column)).cast("bigint"), quoted(text_column)
    ).toDF("id", "text")

    def regroup_by_prefix(ids: DataFrame) -> DataFrame:
        prefix_shingles = _select_prefix_shingles(
            join_lookup(texts, ids, "id", "left_semi"),
            threshold,
            shingle_words,
            scratch,
        )
        return prefix_shingles.select(
            "group", "id", F.lit(1 / block_rows).alias("load")
        )

    with Scratch() as scratch:
        profiles = scratch.spill(
            _compute_minhash_profiles(texts, shingle_words, scheme)
        )
        unique_sets, duplicate_edges = _deduplicate_shingle_sets(
            profiles.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0)),
            scratch,
        )
        candidate_edges = _hamming_join(
            unique_sets, scheme, block_rows, scratch, regroup_by_prefix
        )
        candidate_clusters = connected_components(candidate_edges).toDF("id", "group")
        candidates = scratch.spill(
            join_lookup(texts, candidate_clusters, "id").join(unique_sets, "id")
        )
        verified_edges = _verify_candidates(
            candidates,
            Fraction(str(threshold)),
            shingle_words,
            scheme,
            block_rows,
            scratch,
        )
        labelled = profiles.join(
            label_components_by_min_id(verified_edges.union(duplicate_edges)),
            "id",
            "left",
        )
        component_id = F.coalesce("component_id", "id")
        result = labelled.select(
            "id", "n_shingles", component_id, component_id.eqNullSafe(F.col("id"))
        )
        return spill(result.toDF(id_column, "n_shingles", "component_id", "kept"))


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the rows kept by ``near_duplicates`` with all input columns, deduplicated by non-null id."""
    key = quoted(id_column)
    flagged = near_duplicates(docs, id_column=id_column, **options).filter(
        F.col(key).isNotNull()
    )
    id_counts = flagged.groupBy(key, "kept").count()
    dropped_or_repeated = spill(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    deduplicated = join_lookup(
        docs, dropped_or_repeated.select(key), id_column, "left_anti"
    )
    repeated_ids = dropped_or_repeated.filter("kept").select(key)
    if not repeated_ids.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_lookup(docs, repeated_ids, id_column, "left_semi").dropDuplicates(
                [id_column]
            )
        )
    return deduplicated.select(*map(quoted, docs.columns))


def _compute_minhash_profiles(
    texts: DataFrame, shingle_words: int, scheme: SignatureScheme
) -> DataFrame:
    def compute_profiles(chunk: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(chunk, shingle_words)
        return make_struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            digest=pa.array(
                [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ]
            ),
            signature=pa.array([row.tobytes() for row in scheme.sign(shingle_sets)]),
        )

    profile_udf = sliced_udf(
        compute_profiles, "n_shingles bigint, digest binary, signature binary"
    )
    return texts.select("id", profile_udf("text").alias("profile")).select(
        "id", "profile.*"
    )


def _deduplicate_shingle_sets(
    profiles: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the canonical (minimum id) document for each shingle set, and edges from its duplicates to it."""
    grouped = profiles.groupBy("digest", "n_shingles", "signature")
    unique_sets = scratch.spill(
        grouped.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    canonical_ids = unique_sets.filter(F.col("copies") > 1).select(
        "digest", F.col("id").alias("original")
    )
    duplicates = join_lookup(
        profiles.select("digest", "id"), canonical_ids, "digest", broadcast=False
    )
    return unique_sets.select("id", "n_shingles", "signature"), duplicates.select(
        "id", "original"
    )


def _hamming_join(
    unique_sets: DataFrame,
    scheme: SignatureScheme,
    block_rows: int,
    scratch: Scratch,
    regroup: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return spanning edges that connect every pair of signatures within the scheme's Hamming distance."""

    def emit_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = scheme.keys(scheme.unpack(batch["signature"]))
            yield pa.record_batch(
                [keys.ravel(), np.repeat(batch["id"].to_numpy(), keys.shape[1])],
                ["group", "id"],
            )

    def make_predicate(batch: pa.RecordBatch) -> PairPredicate:
        symbols = scheme.unpack(batch["signature"])
        return lambda left, right: scheme.close(symbols[left], symbols[right])

    signatures = unique_sets.select("id", "signature")
    repartitioned = signatures.repartition(
        get_shuffle_partitions(unique_sets.sparkSession), "id"
    )
    buckets = map_batches(
        repartitioned, emit_bucket_keys, "group bigint, id bigint"
    ).withColumn("load", F.lit(1 / block_rows))
    return find_spanning_edges(buckets, signatures, make_predicate, scratch, regroup)


def _select_prefix_shingles(
    texts: DataFrame, threshold: float, shingle_words: int, scratch: Scratch
) -> DataFrame:
    """Apply prefix filtering, returning ``id``, ``n_shingles`` and ``group`` (the shingle hash) per prefix shingle.

    A text's prefix contains every shingle that could be the rarest one it shares with a similar text. Ordered
    by descending frequency, that shingle's rank in either text is at least the size of their intersection. The
    minimum intersection size follows from the threshold, the text's size and the smallest text containing the shingle.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices(
                batch, size_of=lambda rows: pc.binary_length(rows["text"])
            ):
                shingle_sets = compute_shingle_sets(chunk["text"], shingle_words)
                sizes, checksums = np.array(
                    [
                        (len(shingles), shingles.view(np.int64).sum())
                        for shingles in shingle_sets
                    ]
                ).T
                columns = [
                    np.repeat(values, sizes)
                    for values in (chunk["id"].to_numpy(), checksums, sizes)
                ]
                yield pa.record_batch(
                    [*columns, np.concatenate(shingle_sets).view(np.int64)],
                    ["id", "set", "size", "group"],
                )

    postings = scratch.spill(
        map_batches(texts, explode_shingles, "id long, set long, size long, group long")
    )
    shingle_stats = postings.groupBy("group").agg(
        F.count("*").alias("count"), F.min("size").alias("smallest")
    )
    shared_shingles = join_lookup(
        postings, shingle_stats.filter(F.col("count") > 1), "group", broadcast=False
    ).distinct()
    frequency_window = Window.partitionBy("id", "set").orderBy(F.desc("count"), "group")
    ranked = shared_shingles.withColumn("rank", F.row_number().over(frequency_window))
    min_overlap = threshold * F.greatest(
        "size", (F.col("size") + F.col("smallest")) / (1 + threshold)
    )
    return ranked.filter(F.col("rank") >= F.floor(min_overlap)).select(
        "id", F.col("size").alias("n_shingles"), "group"
    )


def _verify_candidates(
    candidates: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    scheme: SignatureScheme,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Return spanning edges for the pairs in each candidate cluster that pass both the Hamming and Jaccard checks."""

    def meets_jaccard_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = (
            int(
                np.count_nonzero(
                    left.take(left.searchsorted(right), mode="clip") == right
                )
            )
            if len(left)
            else 0
        )
        return (
            overlap * threshold.denominator
            >= max(len(left) + len(right) - overlap, 1) * threshold.numerator
        )

    def make_predicate(batch: pa.RecordBatch) -> PairPredicate:
        symbols = scheme.unpack(batch["signature"])
        shingle_sets = compute_shingle_sets(batch["text"], shingle_words)

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = scheme.close(symbols[left], symbols[right])
            indices = np.flatnonzero(is_match)
            is_match[indices] = [
                meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
                for a, b in zip(left[indices], right[indices])
            ]
            return is_match

        return verify_pairs

    weight = F.greatest(
        F.col("n_shingles") / _SHINGLES_PER_SIGNATURE, F.lit(_SIGNATURES_PER_TEXT)
    )
    membership_columns = "group", "id", (weight / block_rows).alias("load")

    def regroup_by_prefix(ids: DataFrame) -> DataFrame:
        texts = join_lookup(candidates.select("id", "text"), ids, "id", "left_semi")
        return _select_prefix_shingles(
            texts, float(threshold), shingle_words, scratch
        ).select(*membership_columns)

    payloads = candidates.select("id", "signature", "text").distinct()
    return find_spanning_edges(
        candidates.select(*membership_columns),
        payloads,
        make_predicate,
        scratch,
        regroup_by_prefix,
    )
