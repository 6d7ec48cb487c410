"""Embedding near-duplicate detection: prune candidate pairs with binary codes, then verify by exact cosine."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import not_null, quoted
from sparkmart.llm.arrays import sliced_udf, to_bytes
from sparkmart.llm.binary_codes import BinaryCodes, random_rotation
from sparkmart.llm.tiles import (
    assign_blocks_around_core,
    label_components_by_min_id,
    map_tiles,
    union_sets,
    find_unresolved_groups,
)
from sparkmart.operators.lookups import join_lookup
from sparkmart.runtime.scratch import Scratch, spill

_MAX_BATCH_VALUES = 1 << 20
_ROUNDING_TOLERANCE = 1e-9


def embedding_duplicates(
    embeddings: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    threshold: float = 0.98,
    miss_probability: float = 1e-7,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Find near-duplicates and return the integer id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at
    least ``threshold``. ``n_links`` counts a vector's direct links, ``component_id`` is the smallest id in its
    connected component, and ``kept`` is true for the vector with that id. There are no false positives. A pair
    at the threshold is missed with probability at most ``miss_probability``, regardless of input size, and
    more similar pairs are missed far less often.

    Identical vectors are deduplicated first. Random-hyperplane LSH partitions each label into buckets of about
    ``block_rows`` vectors, using as many independent hash tables as ``miss_probability`` requires. Oversized
    buckets are compared in blocks. Confidence bounds on the binary codes select the pairs to verify exactly.
    Links within a dense cluster are inferred from each vector's angle to the centroid and counted in linear time.

    Rows with a null id or label, and vectors that are null, empty, zero or contain a null or non-finite value,
    get no links and are kept. Rows that share an id are all returned, but count as a single row: the one with
    the smallest label and vector. Other columns are ignored. Empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < miss_probability < 1):
        raise ValueError("threshold and miss_probability must lie between 0 and 1")
    label = F.col(quoted(label_column)) if label_column else F.lit(0)
    columns = F.col(quoted(id_column)).cast("bigint"), label, quoted(vector_column)
    rows = embeddings.select(*columns).toDF("id", "label", "vector")
    search = _LshSearch(threshold, miss_probability / 2, seed)
    with Scratch() as scratch:
        quantized = scratch.spill(_quantize_vectors(rows, search))
        by_vector = quantized.groupBy("label", "digest", "vector")
        min_id_aggs = [
            F.min_by(name, "id").alias(name) for name in ("id", "code", "factor")
        ]
        vectors = scratch.spill(
            by_vector.agg(*min_id_aggs, F.count("*").alias("copies"))
        )
        originals = vectors.select(
            "label", "digest", F.col("id").alias("original"), "copies"
        )
        members = join_lookup(
            quantized.select("label", "digest", "id"),
            originals,
            ["label", "digest"],
            broadcast=False,
        )

        edges = scratch.spill(
            _find_similarity_edges(vectors, search, block_rows, scratch)
        )
        components = label_components_by_min_id(
            edges.select("original", "root").union(members.select("original", "id"))
        )
        member_links = join_lookup(
            members,
            edges.groupBy("original").sum("n_links"),
            "original",
            "left",
            broadcast=False,
        )
        link_counts = member_links.select(
            "id", (F.zeroifnull("sum(n_links)") + F.col("copies") - 1).alias("n_links")
        )

        labelled = (
            rows.select("id")
            .join(link_counts, "id", "left")
            .join(components, "id", "left")
        )
        component = F.coalesce("component_id", "id")
        result = labelled.select(
            "id", F.zeroifnull("n_links"), component, component.eqNullSafe(F.col("id"))
        )
        return spill(result.toDF(id_column, "n_links", "component_id", "kept"))


def _quantize_vectors(df: DataFrame, search: _LshSearch) -> DataFrame:
    """Return one valid vector per id, with its digest, binary code and correction factor."""
    all_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid = df.filter(
        not_null("id", "label")
        & all_finite
        & F.exists("vector", lambda value: value != 0)
    )
    deduped = (
        valid.groupBy("id")
        .agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("id", "row.*")
    )
    encode_udf = sliced_udf(
        search.encode,
        "digest binary, code binary, factor double",
        size_of=pc.list_value_length,
    )
    return deduped.withColumn("coded", encode_udf("vector")).select(
        *deduped.columns, "coded.*"
    )


def _assign_lsh_buckets(
    vectors: DataFrame, search: _LshSearch, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Return each vector's ``space`` (a key for its label and dimension) and ``cells`` (one bucket per hash table)."""
    vectors = vectors.withColumn("dimensions", F.size("vector"))
    sizes = vectors.groupBy("label", "dimensions").agg(
        F.min("id").alias("space"), F.count("*").alias("rows")
    )
    n_planes = F.greatest(F.floor(F.log2(F.col("rows") / block_rows)), F.lit(0))
    params = sizes.select(
        "label",
        "dimensions",
        "space",
        n_planes.alias("planes"),
        _num_hash_tables(n_planes, search).alias("ways"),
    )
    bucket_udf = sliced_udf(
        search.locate,
        "array<bigint>",
        size_of=lambda rows: pc.list_value_length(rows.field(0)),
    )
    with_params = join_lookup(vectors, params, ["label", "dimensions"])
    return scratch.spill(
        with_params.select(
            "id",
            "space",
            bucket_udf(F.struct("vector", "planes", "ways")).alias("cells"),
        )
    )


def _explode_buckets(bucketed: DataFrame) -> DataFrame:
    exploded = bucketed.select("*", F.posexplode("cells").alias("way", "cell"))
    return exploded.withColumn("group", F.xxhash64("space", "way", "cell"))


def _find_similarity_edges(
    vectors: DataFrame, search: _LshSearch, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Return partial ``n_links`` counts per ``original`` vector, each with a ``root`` those links connect it to."""
    bucketed = _assign_lsh_buckets(vectors, search, block_rows, scratch)
    # Buckets average one to two blocks of rows, so only split those that are much larger.
    oversized = scratch.spill(
        _explode_buckets(bucketed)
        .groupBy("group")
        .count()
        .filter(F.col("count") > 3 * block_rows)
    )
    oversized_members = scratch.spill(
        join_lookup(
            _explode_buckets(bucketed).select("group", "id"), oversized, "group"
        )
    )
    cliques = scratch.spill(
        _find_dense_cliques(vectors, oversized_members, search.threshold, scratch)
    )

    def with_node(df: DataFrame) -> DataFrame:
        return df.join(cliques.select("id", "root"), "id", "left").withColumn(
            "node", F.coalesce("root", "id")
        )

    unresolved = find_unresolved_groups(
        with_node(oversized_members).withColumn("load", F.lit(1 / block_rows))
    )
    layouts = oversized.join(unresolved, "group", "left")
    rows = join_lookup(
        _explode_buckets(with_node(bucketed).join(vectors, "id")),
        layouts,
        "group",
        "left",
        scratch=scratch,
    )
    # Treat a normal-sized bucket as one block. Skip oversized buckets that hold a single clique: all pairs are linked.
    rows = rows.filter(F.isnull("count") | F.isnotnull("core")).fillna(
        {"loose_blocks": 1, "core_blocks": 0}
    )
    block_columns = {
        **assign_blocks_around_core(),
        "earlier_cells": F.slice("cells", 1, F.col("way")),
    }
    with_blocks = rows.withColumns(block_columns).select(
        "group", "id", "node", *block_columns, "vector", "code", "factor", "copies"
    )
    return map_tiles(
        with_blocks, search.compare, "original bigint, n_links bigint, root bigint"
    ).union(cliques)


def _find_dense_cliques(
    vectors: DataFrame, oversized_members: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return ``id``, ``n_links`` and ``root`` for members of cliques that need no pairwise comparison.

    Each vector is assigned to its largest bucket. Vectors within half the threshold angle of their group's
    centroid form a clique: by the triangle inequality, any two of them are within the full threshold angle.
    """

    def dot(left: str, right: str) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda a, b: a * b),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    largest_buckets = oversized_members.groupBy("id").agg(
        F.max(F.struct("count", "group"))["group"].alias("group")
    )
    unit_vector = sliced_udf(
        _normalize_vectors, "array<double>", size_of=pc.list_value_length
    )("vector").alias("unit")
    candidates = scratch.spill(
        join_lookup(vectors, largest_buckets, "id", scratch=scratch).select(
            "group", "id", "copies", unit_vector
        )
    )
    sums = (
        candidates.select("group", F.posexplode("unit"))
        .groupBy("group", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("group").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
    )
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    centroids = centroids.withColumn(
        "edge", min_cosine * F.sqrt(dot("centre", "centre"))
    )
    in_clique = join_lookup(candidates, centroids, "group", scratch=scratch).filter(
        dot("unit", "centre") > F.col("edge")
    )
    totals = in_clique.groupBy("group").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    members = join_lookup(
        in_clique.select("group", "id", "copies"), totals, "group", scratch=scratch
    )
    return members.select(
        "id", (F.col("total") - F.col("copies")).alias("n_links"), "root"
    )


def _num_hash_tables(n_planes: Column, search: _LshSearch) -> Column:
    """Return the number of hash tables needed to meet ``search.miss_probability`` for a pair at the threshold."""
    collision_prob = F.pow(F.lit(1 - math.acos(search.threshold) / math.pi), n_planes)
    return F.when(n_planes == 0, 1).otherwise(
        F.ceil(math.log(search.miss_probability) / F.log1p(-collision_prob))
    )


@dataclass
class _LshSearch:
    """Executor-side encoding, bucketing and comparison. Random matrices are seeded, so they match across tasks."""

    threshold: float
    miss_probability: float
    seed: int
    _matrices: dict = field(default_factory=dict)

    def encode(self, vectors: pa.Array) -> pa.Array:
        rows = []
        for vector in vectors:
            values = vector.values.to_numpy(zero_copy_only=False).astype(float) + 0.0
            codes = BinaryCodes.of(self._rotated(_rescale_vectors(values[None])))
            digest = hashlib.blake2b(values, digest_size=16).digest()
            rows.append(
                {
                    "digest": digest,
                    "code": codes.bits.tobytes(),
                    "factor": codes.factors.item(),
                }
            )
        return pa.array(rows)

    def locate(self, rows: pa.StructArray) -> pa.Array:
        """Return each vector's bucket id in every hash table."""
        buckets = []
        for vector, n_planes, n_tables in zip(
            rows.field(0), rows.field(1).to_pylist(), rows.field(2).to_pylist()
        ):
            values = _rescale_vectors(
                vector.values.to_numpy(zero_copy_only=False).astype(float)[None]
            )[0]
            if (shape := (n_tables, n_planes, len(values))) not in self._matrices:
                self._matrices[shape] = np.random.default_rng([self.seed, 1]).normal(
                    size=shape
                )
            buckets.append(
                (self._matrices[shape] @ values > 0) @ (1 << np.arange(n_planes))
            )
        return pa.array(buckets, pa.list_(pa.int64()))

    def compare(self, batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        """Return the link count and component root of every linked vector in each tile."""
        return pa.concat_batches(
            [self._compare_tile(batch[start:end]) for start, end in pairwise(offsets)]
        )

    def _compare_tile(self, tile: pa.RecordBatch) -> pa.RecordBatch:
        ids, copies, block, node = (
            tile[name].to_numpy() for name in ("id", "copies", "block", "node")
        )
        vectors = _rescale_vectors(_to_matrix(tile["vector"]).astype(float))
        earlier_buckets = _to_matrix(tile["earlier_cells"])
        norms = np.linalg.norm(vectors, axis=1)
        n_codes = np.count_nonzero(block == block[0])
        query_start = block.searchsorted(block[-1])
        bits = to_bytes(tile["code"][:n_codes])[0].reshape(n_codes, -1)
        codes = BinaryCodes(bits, tile["factor"][:n_codes].to_numpy())
        is_candidate = codes.may_reach(
            self._rotated(vectors[query_start:]), self.threshold, self.miss_probability
        )
        pairs = np.stack(
            np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])
        ) + [[0], [query_start]]
        has_both_blocks = (block[0], block[-1]) == (
            tile["low_block"][0].as_py(),
            tile["high_block"][0].as_py(),
        )
        pairs = pairs[
            :,
            has_both_blocks
            & (pairs[0] < pairs[1])
            & (node[pairs[0]] != node[pairs[1]]),
        ]
        # Count each pair only in the first hash table where it collides.
        for bucket in earlier_buckets.T:
            pairs = pairs[:, bucket[pairs[0]] != bucket[pairs[1]]]

        n_links = np.zeros(len(tile), np.int64)
        root = np.arange(len(tile))
        for left, right in np.array_split(
            pairs, 1 + pairs.shape[1] * vectors.shape[1] // _MAX_BATCH_VALUES, axis=1
        ):
            cosines = np.einsum("pd,pd->p", vectors[left], vectors[right]) / (
                norms[left] * norms[right]
            )
            left = left[cosines >= self.threshold]
            right = right[cosines >= self.threshold]
            np.add.at(n_links, np.append(left, right), copies[np.append(right, left)])
            union_sets(root, left, right)
        return pa.record_batch(
            [ids, n_links, ids[root]], ["original", "n_links", "root"]
        ).filter(n_links > 0)

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        if (dimensions := vectors.shape[1]) not in self._matrices:
            self._matrices[dimensions] = random_rotation(dimensions, self.seed)
        return (
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            @ self._matrices[dimensions]
        )


def _to_matrix(equal_length_lists: pa.Array) -> np.ndarray:
    return (
        equal_length_lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(equal_length_lists), -1)
    )


def _normalize_vectors(vectors: pa.Array) -> pa.Array:
    scaled = (
        _rescale_vectors(
            vector.values.to_numpy(zero_copy_only=False).astype(float)[None]
        )[0]
        for vector in vectors
    )
    return pa.array(
        [values / np.linalg.norm(values) for values in scaled], pa.list_(pa.float64())
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow or underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
