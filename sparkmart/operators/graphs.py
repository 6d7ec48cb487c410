"""Graph algorithms that run in a logarithmic number of iterations, each materialised to truncate lineage."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.lookups import fits_broadcast, join_lookup
from sparkmart.runtime.scratch import Scratch
from sparkmart.runtime.session import EDGES_PER_TASK


def follow_chains(edges: DataFrame) -> DataFrame:
    """Follow ``node -> successor`` edges, one row per node, to the terminal node of each chain.

    Returns ``node``, ``end`` and ``steps``; the last two are null if the chain enters a cycle.

    Uses pointer jumping: each iteration multiplies the lookahead distance and resolves all shorter chains.
    A chain has a node at every distance from its end, so if no node resolves at the maximum distance,
    all remaining chains lead into cycles.
    """
    initial_pointers = edges.select(
        "node", "successor", F.lit(1).cast("bigint"), F.lit(False)
    )
    scratch = Scratch()
    pointers = scratch.spill(initial_pointers.toDF("node", "end", "steps", "ended"))
    lookahead = 1
    while True:
        next_pointers = pointers.toDF("end", "next_end", "next_steps", "next_ended")
        broadcast = fits_broadcast(next_pointers)
        # Extra jumps are nearly free with a broadcast join; otherwise each would require a shuffle.
        n_jumps = 7 if broadcast else 1
        pointers = scratch.replace(
            pointers, _jump_pointers(pointers, next_pointers, n_jumps, broadcast)
        )
        lookahead = lookahead * (n_jumps + 1)
        if pointers.filter(
            F.col("ended") & (F.col("steps") == lookahead - 1)
        ).isEmpty():
            return pointers.select(
                "node",
                *[F.when(F.col("ended"), F.col(c)).alias(c) for c in ("end", "steps")],
            )


def _jump_pointers(
    pointers: DataFrame, next_pointers: DataFrame, n_jumps: int, broadcast: bool
) -> DataFrame:
    unresolved = pointers.filter(~F.col("ended"))
    for _ in range(n_jumps):
        unresolved = join_lookup(
            unresolved, next_pointers, "end", "left", broadcast
        ).select(
            "node",
            F.coalesce("next_end", "end").alias("end"),
            (F.col("steps") + F.coalesce("next_steps", F.lit(0))).alias("steps"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"),
        )
    return pointers.filter("ended").unionByName(unresolved).hint("rebalance")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected edges ``(a, b)`` with its ``component``, identified by a member node.

    Nodes are 64-bit integers; nodes that have only self-loops are excluded.

    In each iteration, every partition contracts each of its local components into the node with the lowest
    hash, and edges within contracted nodes are dropped (after Lacki, Mirrokni and Wlodarczyk, "Connected
    Components at Scale via Local Contractions", 2018). The graph shrinks by at least a constant factor per
    iteration, and by far more when neighbours have similar ids. A partition holds about ``EDGES_PER_TASK``
    edges, and the final iteration runs once the remaining edges fit in one.
    """
    edges_per_task = EDGES_PER_TASK.value(edges.sparkSession)
    with Scratch() as scratch:
        contractions = []
        edges = scratch.spill(_deduplicate_edges(edges))
        while (n_partitions := math.ceil(edges.count() / edges_per_task)) > 1:
            partitioned_edges = edges.repartitionByRange(n_partitions, "a", "b")
            contractions.append(
                scratch.spill(
                    _select_component_labels(
                        _find_local_components(
                            partitioned_edges, seed=len(contractions)
                        )
                    )
                )
            )
            edges = scratch.replace(
                edges,
                _deduplicate_edges(
                    map_to_components(edges, ["a", "b"], contractions[-1])
                ),
            )
        components = scratch.spill(
            _find_local_components(edges.coalesce(1), seed=len(contractions)).drop(
                "lot"
            )
        )
        for contraction in reversed(contractions):
            components = scratch.replace(
                components, map_to_components(contraction, ["component"], components)
            )
        return scratch.keep(components)


def map_to_components(
    df: DataFrame, columns: Sequence[str], labels: DataFrame
) -> DataFrame:
    """Replace the nodes in ``columns`` with their component labels, leaving unlabelled nodes unchanged."""
    broadcast = fits_broadcast(labels)
    for column in columns:
        joined = join_lookup(
            df, labels.toDF(column, "_component"), column, "left", broadcast
        )
        df = joined.withColumn(column, F.coalesce("_component", column)).select(
            *df.columns
        )
    return df


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    ordered = edges.select(
        F.least("a", "b").cast("bigint"), F.greatest("a", "b").cast("bigint")
    ).toDF("a", "b")
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """For each partition, return every ``node`` with its local ``component`` and that label's hash (``lot``)."""

    # Nested so that it is pickled by value and the executors do not need to import this package.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            a, b, hash_a, hash_b = pa.Table.from_batches(partition_batches).columns
            nodes, first_idx, node_idx = np.unique(
                np.concatenate([a, b]), return_index=True, return_inverse=True
            )
            node_hashes = np.concatenate([hash_a, hash_b])[first_idx]
            hash_order = np.argsort(node_hashes)
            nodes, node_hashes, roots = (
                nodes[hash_order],
                node_hashes[hash_order],
                np.arange(len(nodes)),
            )
            left, right = np.split(np.argsort(hash_order)[node_idx], 2)
            while (left != right).any():
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while (roots[roots] != roots).any():
                    roots = roots[roots]
                left, right = roots[left], roots[right]
            yield pa.record_batch(
                [nodes, node_hashes[roots], nodes[roots]], ["node", "lot", "component"]
            )

    hash_columns = [
        F.xxhash64(F.lit(seed), endpoint).alias(f"lot_{endpoint}") for endpoint in "ab"
    ]
    return edges.select("a", "b", *hash_columns).mapInArrow(
        contract_partition, "node bigint, lot bigint, component bigint"
    )


def _select_component_labels(candidate_labels: DataFrame) -> DataFrame:
    return candidate_labels.groupBy("node").agg(
        F.min_by("component", "lot").alias("component")
    )
