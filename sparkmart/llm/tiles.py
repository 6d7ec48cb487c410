"""Blocked pairwise comparison within groups, without sending a whole group to one task or materialising its pairs.

Each group is hash-partitioned into blocks of bounded size. A tile is one block or a pair of blocks, and is
the unit of work: a task compares its rows in memory and emits about one result per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.arrays import map_batches, run_offsets
from sparkmart.operators.graphs import connected_components
from sparkmart.operators.lookups import join_lookup
from sparkmart.runtime.scratch import Scratch
from sparkmart.runtime.session import get_shuffle_partitions

_TILE = ("group", "low_block", "high_block")
_MOST_LOOSE_BLOCKS = 8

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def assign_block(blocks: Column) -> Column:
    """Return a row's block index. Only ``id`` is hashed, so the assignment is deterministic across task retries."""
    return F.pmod(F.xxhash64("id"), blocks)


def assign_blocks_around_core() -> dict[str, Column]:
    """Return the ``map_tiles`` block assignment columns for rows joined with ``find_unresolved_groups``.

    The resulting tiles cover every pair in a group, except pairs within its largest component (``core``).
    """
    in_core = F.col("node") == F.col("core")
    non_core_blocks = F.col("loose_blocks")
    core_blocks = F.col("core_blocks")
    return {
        "block": F.when(in_core, non_core_blocks + assign_block(core_blocks)).otherwise(
            assign_block(non_core_blocks)
        ),
        "meets_from": F.lit(0),
        "meets_to": F.when(in_core, non_core_blocks).otherwise(
            non_core_blocks + core_blocks
        )
        - 1,
        "band": non_core_blocks,
    }


def map_tiles(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Pair each ``block`` of a ``group`` with blocks ``meets_from`` to ``meets_to`` and apply ``func`` to the tiles.

    No block may be paired with more than ``band`` blocks of lower or equal index. This allows a group's tiles
    to be numbered densely and assigned to partitions round-robin. ``func`` receives a batch of complete tiles,
    each sorted by block, and the offsets of the tiles in that batch.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            tile_offsets = run_offsets(*(batch[name].to_numpy() for name in _TILE))[:-1]
            pending = [batch[tile_offsets[-1] :]]
            if len(tile_offsets) > 1:
                yield func(batch[: tile_offsets[-1]], tile_offsets)
        for batch in pending:
            yield func(batch, np.array([0, len(batch)]))

    replicated = df.withColumn("met", F.explode(F.sequence("meets_from", "meets_to")))
    tiles = replicated.withColumns(
        {"low_block": F.least("block", "met"), "high_block": F.greatest("block", "met")}
    )
    n_partitions = get_shuffle_partitions(df.sparkSession)
    tile_index = F.col("high_block") * F.col("band") + F.col("low_block") % F.col(
        "band"
    )
    partition_id = (
        (F.pmod(F.xxhash64("group"), n_partitions) + tile_index) % n_partitions
    ).cast("int")
    tiles = tiles.drop("met", "meets_from", "meets_to").repartitionById(
        n_partitions, partition_id
    )
    return map_batches(
        tiles.sortWithinPartitions(*_TILE, "block", "id"), process_partition, schema
    )


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: Callable[[pa.RecordBatch], PairPredicate],
    scratch: Scratch,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges ``(a, b)`` that form the same connected components as all matching pairs within groups.

    ``members`` has ``group``, ``id`` and ``load``, the fraction of a block that the row fills.
    ``make_predicate`` receives a batch with the columns of ``payloads`` (keyed by ``id``) and returns a
    predicate over pairs of row indices.

    The first pass compares each block only with itself and its two neighbours, which takes linear time and
    already connects nearly all of a large duplicate cluster. In groups of more than two blocks, a second pass
    compares the rows outside the largest component with all others. Already connected pairs are skipped.

    The second pass is quadratic if many rows lie outside the largest component. The ids of such groups are
    passed to ``regroup``, which must assign them to new groups so that every relevant pair shares a group.
    The new groups replace the old ones if their estimated tile cost is lower.
    """
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("rows"), F.ceil(F.sum("load")).alias("blocks")
    )
    multi_row_groups = group_sizes.filter(F.col("rows") > 1).drop("rows")
    members = scratch.spill(
        join_lookup(members, multi_row_groups, "group", broadcast=False)
    )

    def find_edges(df: DataFrame, *block_columns: Column) -> DataFrame:
        assigned = df.select("group", "id", "node", *block_columns)
        assigned = assigned.toDF(
            "group", "id", "node", "block", "meets_from", "meets_to", "band"
        ).join(payloads, "id")
        return map_tiles(
            assigned,
            lambda batch, offsets: _find_batch_spanning_edges(
                batch, offsets, make_predicate(batch)
            ),
            "a bigint, b bigint",
        )

    def find_remaining_edges(df: DataFrame, groups: DataFrame) -> DataFrame:
        return find_edges(
            join_lookup(df, groups, "group"), *assign_blocks_around_core().values()
        )

    block = assign_block(F.col("blocks"))
    neighbour_range = F.greatest(block - 1, F.lit(0)), F.least(
        block + 1, F.col("blocks") - 1
    )
    edges = find_edges(
        members.withColumn("node", F.col("id")), block, *neighbour_range, F.lit(2)
    )
    large_group_rows = members.filter(F.col("blocks") > 2)
    if large_group_rows.isEmpty():
        return edges

    component_edges = connected_components(edges).toDF("id", "node")
    large_group_rows = scratch.spill(
        large_group_rows.join(component_edges, "id", "left").withColumn(
            "node", F.coalesce("node", "id")
        )
    )
    groups = scratch.spill(find_unresolved_groups(large_group_rows))
    is_fragmented = F.col("loose_blocks") > _MOST_LOOSE_BLOCKS
    fragmented_groups = groups.filter(is_fragmented)
    if regroup and not fragmented_groups.isEmpty():
        nodes = scratch.spill(
            join_lookup(large_group_rows, fragmented_groups, "group", "left_semi")
            .select("id", "node")
            .distinct()
        )
        regrouped_rows = scratch.spill(regroup(nodes.select("id")).join(nodes, "id"))
        new_groups = scratch.spill(find_unresolved_groups(regrouped_rows))
        if _estimate_tile_cost(new_groups) < _estimate_tile_cost(fragmented_groups):
            component_edges, groups = component_edges.union(
                find_remaining_edges(regrouped_rows, new_groups)
            ), groups.filter(~is_fragmented)
    return find_remaining_edges(large_group_rows, groups).union(component_edges)


def label_components_by_min_id(edges: DataFrame) -> DataFrame:
    """Return every ``id`` in ``edges`` with its ``component_id``, the smallest id in its connected component."""
    components = connected_components(edges.toDF("a", "b"))
    min_ids = components.groupBy("component").agg(F.min("node").alias("component_id"))
    labelled = join_lookup(components, min_ids, "component", broadcast=False)
    return labelled.select(F.col("node").alias("id"), "component_id")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place (union-find). ``roots`` holds the smallest member of each element's set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the groups that contain more than one component.

    Each row has the largest component (``core``), the block counts for it and for the rest, and the total load.
    """
    component_loads = members.groupBy("group", "node").agg(F.sum("load").alias("load"))
    groups = component_loads.groupBy("group").agg(
        F.count("*").alias("parts"),
        F.sum("load").alias("load"),
        F.max(F.struct("load", "node")).alias("largest"),
    )
    return groups.filter(F.col("parts") > 1).select(
        "group",
        F.col("largest.node").alias("core"),
        F.ceil("largest.load").alias("core_blocks"),
        F.ceil(F.col("load") - F.col("largest.load")).alias("loose_blocks"),
        F.col("load").alias("total_load"),
    )


def _estimate_tile_cost(groups: DataFrame) -> float:
    """Estimate the shuffle volume, in blocks, of comparing every row with its group's non-core blocks."""
    return (
        groups.agg(F.sum(F.col("loose_blocks") * F.col("total_load"))).first()[0] or 0.0
    )


def _find_batch_spanning_edges(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, predicate: PairPredicate
) -> pa.RecordBatch:
    """Return spanning edges for the matching pairs in a batch of tiles.

    Comparisons are vectorised across the whole batch, so many small tiles cost as little as one large one.
    """
    nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    row_idx = np.arange(len(batch))
    tile_end = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
    block_offsets = run_offsets(tile_end, batch["block"].to_numpy())
    is_single_block = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    candidate_idx = np.where(
        is_single_block,
        row_idx + 1,
        np.repeat(block_offsets[1:], np.diff(block_offsets)),
    )
    while (active := candidate_idx < tile_end[row_idx]).any():
        row_idx = row_idx[active]
        candidate_idx = candidate_idx[active]
        disjoint = roots[node_idx[row_idx]] != roots[node_idx[candidate_idx]]
        left = row_idx[disjoint]
        right = candidate_idx[disjoint]
        matched = predicate(left, right)
        union_sets(roots, node_idx[left[matched]], node_idx[right[matched]])
        candidate_idx += 1
    merged = roots != np.arange(len(nodes))
    return pa.record_batch([nodes[merged], nodes[roots[merged]]], ["a", "b"])
