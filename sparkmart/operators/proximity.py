"""Spatial proximity joins and clustering.

Both operators take one row per place, with the columns ``id``, ``lat`` and ``lon``. They index places on a
3D Cartesian grid and compare only those in neighbouring cells, so the poles and the antimeridian need no
special handling.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    chord_km,
    haversine_distance,
)
from sparkmart.operators.graphs import connected_components, map_to_components
from sparkmart.operators.lookups import fits_broadcast, join_lookup
from sparkmart.operators.projections import select_except
from sparkmart.operators.ranking import top_per_group
from sparkmart.operators.unions import concat_frames
from sparkmart.runtime.scratch import Scratch, spill
from sparkmart.runtime.session import get_shuffle_partitions

_AXES = "xyz"
_CELLS_PER_AXIS = 2**21
_CELLS_PER_BLOCK = 4
_SMALLEST_CELL_KM = 1e-8


def nearby_pairs(
    places_df: DataFrame, radius_km: float, places_per_task: int = 256
) -> DataFrame:
    """Return every pair of places at most ``radius_km`` apart, as ``id_a`` < ``id_b`` and ``distance_km``.

    Each place is joined to the eight cells that its search radius can overlap, so the candidate count is a
    constant multiple of the result size. Dense cells are salted to distribute their places across tasks.
    """
    cell_size = 2.001 * _chord_radius(radius_km)
    points_df = spill(places_df.select("id", "lat", "lon")).withColumn(
        "point", cartesian_km("lat", "lon")
    )
    indexed_df = points_df.withColumn(
        "cube", _grid_cell(F.col("point"), cell_size)
    ).drop("point")
    probe_df = _explode_nearby_cells(points_df, "cube", F.col("point"), cell_size).drop(
        "point"
    )

    num_salts = F.ceil(F.count("*") / places_per_task).alias("parts")
    dense_cells_df = (
        indexed_df.groupBy("cube").agg(num_salts).filter(F.col("parts") > 1)
    )
    broadcast = fits_broadcast(dense_cells_df)

    def salt_and_repartition(df: DataFrame, salt: Column, side: str) -> DataFrame:
        joined_df = join_lookup(df, dense_cells_df, "cube", "left", broadcast).fillna(
            1, "parts"
        )
        renamed_columns = [
            F.col(name).alias(f"{name}_{side}") for name in ("id", "lat", "lon")
        ]
        salted_df = joined_df.select("cube", salt.alias("part"), *renamed_columns)
        return salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), "cube", "part"
        )

    hash_salt = F.pmod(F.xxhash64("id"), F.col("parts"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    distance = haversine_distance("lat_a", "lon_a", "lat_b", "lon_b", "km")
    return (
        salt_and_repartition(probe_df, all_salts, "a")
        .join(
            salt_and_repartition(indexed_df, hash_salt, "b").hint("merge"),
            ["cube", "part"],
        )
        .filter(F.col("id_a") < F.col("id_b"))
        .select("id_a", "id_b", distance.alias("distance_km"))
        .filter(F.col("distance_km") <= radius_km)
    )


def proximity_clusters(
    places_df: DataFrame, radius_km: float, points_per_cell: int = 32
) -> DataFrame:
    """Cluster places that are transitively connected by distances up to ``radius_km`` (single linkage).

    Returns ``id``, ``cluster_id`` (the cluster's lowest id) and ``cluster_size``.

    Grid cells are small enough that all places in a cell are connected, so connected components are computed
    on the graph of cells. Its size does not depend on the number of places per cell.
    """
    chord_radius = _chord_radius(radius_km)
    cell_size = chord_radius / math.sqrt(3)
    if EARTH_RADIUS_KM / cell_size >= _CELLS_PER_AXIS / 2:
        raise ValueError(
            f"a radius of {radius_km} km is too small to number the cells; use 0.011 or more"
        )
    with Scratch() as scratch:
        place_points_df = scratch.spill(
            places_df.select("id", cartesian_km("lat", "lon").alias("point"))
        )
        points_df = place_points_df.select("point").distinct()
        neighbours_df = _find_neighbouring_cells(
            _collect_cell_points(points_df, cell_size, points_per_cell),
            cell_size,
            chord_radius,
        )
        pairs_df = neighbours_df.withColumns(
            {side: _cell_id(F.col(f"cell_{side}")) for side in "ab"}
        )
        edges_df, unresolved_df = _compare_cells(
            pairs_df, chord_radius, points_per_cell, scratch
        )
        components = connected_components(edges_df)

        place_cells_df = place_points_df.select(
            "id", _cell_id(_grid_cell(F.col("point"), cell_size)).alias("cluster")
        )
        members_df = map_to_components(place_cells_df, ["cluster"], components)
        if not unresolved_df.isEmpty():
            # In dense areas, nearly all unresolved pairs are already connected through other cells.
            disconnected_df = map_to_components(
                unresolved_df, ["a", "b"], components
            ).filter(F.col("a") != F.col("b"))
            extra_edges_df = _subdivide_and_search(
                disconnected_df,
                points_df,
                cell_size,
                chord_radius,
                points_per_cell,
                scratch,
            )
            members_df = map_to_components(
                members_df, ["cluster"], connected_components(extra_edges_df)
            )
        members_df = spill(members_df)
    clusters_df = members_df.groupBy("cluster").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_lookup(members_df, clusters_df, "cluster").drop("cluster")


def _compare_cells(
    pairs_df: DataFrame, chord_radius: float, max_points: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Compare cell pairs using up to ``max_points`` sampled points per cell.

    Returns the edges ``(a, b)`` found, and the unresolved pairs that unsampled points might still connect.
    """
    is_connected = F.exists(
        "points_a",
        lambda p: F.exists("points_b", lambda q: _distance(p, q) <= chord_radius),
    )
    is_dense = F.greatest(F.size("points_a"), F.size("points_b")) >= max_points
    flag_columns = is_connected.alias("linked"), is_dense.alias("crowded")
    compared_df = scratch.spill(
        pairs_df.select("a", "b", "cell_a", "cell_b", *flag_columns)
    )
    return compared_df.filter("linked").select("a", "b"), compared_df.filter(
        "crowded AND NOT linked"
    )


def _subdivide_and_search(
    unresolved_df: DataFrame,
    points_df: DataFrame,
    cell_size: float,
    chord_radius: float,
    max_points: int,
    scratch: Scratch,
) -> DataFrame:
    """Resolve dense cell pairs exactly by subdividing until all subcells within the radius are fully sampled."""
    edge_dfs = [unresolved_df.select("a", "b").limit(0)]
    while cell_size > _SMALLEST_CELL_KM and not unresolved_df.isEmpty():
        unresolved_cells_df = unresolved_df.select(
            F.explode(F.array("cell_a", "cell_b")).alias("cell")
        ).distinct()
        indexed_df = points_df.withColumn("cell", _grid_cell(F.col("point"), cell_size))
        points_df = scratch.spill(
            join_lookup(
                indexed_df, unresolved_cells_df, "cell", "left_semi", scratch=scratch
            ).select("point")
        )
        cell_size /= 2
        edges_df, unresolved_df = _compare_cells(
            _subdivide_cell_pairs(
                unresolved_df, points_df, cell_size, chord_radius, max_points
            ),
            chord_radius,
            max_points,
            scratch,
        )
        unresolved_df = unresolved_df.join(edges_df.distinct(), ["a", "b"], "left_anti")
        edge_dfs.append(edges_df)
    return concat_frames(edge_dfs)


def _collect_cell_points(
    points_df: DataFrame, cell_size: float, max_points: int
) -> DataFrame:
    indexed_df = points_df.withColumn("cell", _grid_cell(F.col("point"), cell_size))
    sample_df = top_per_group(
        indexed_df, "cell", [F.xxhash64("point"), "point"], max_points
    )
    return sample_df.groupBy("cell").agg(F.collect_list("point").alias("points"))


def _find_neighbouring_cells(
    cells_df: DataFrame, cell_size: float, chord_radius: float
) -> DataFrame:
    """Return each pair of cells within ``chord_radius`` once.

    Such cells are at most two grid steps apart, so a coarser block of cells serves as the join key.
    """
    a, b = F.col("cell_a"), F.col("cell_b")
    probe_df = _explode_nearby_cells(
        cells_df.toDF("cell_a", "points_a"), "block", a, _CELLS_PER_BLOCK
    )
    indexed_df = cells_df.toDF("cell_b", "points_b").withColumn(
        "block", _grid_cell(b, _CELLS_PER_BLOCK)
    )
    min_distance = _euclidean_norm(
        lambda axis: cell_size * F.greatest(F.abs(a[axis] - b[axis]) - 1, F.lit(0))
    )
    return probe_df.join(indexed_df, "block").filter(
        (a < b) & (min_distance <= chord_radius)
    )


def _subdivide_cell_pairs(
    pairs_df: DataFrame,
    points_df: DataFrame,
    cell_size: float,
    chord_radius: float,
    max_points: int,
) -> DataFrame:
    """Split cells into octants and return the pairs whose points' bounding boxes are within ``chord_radius``."""
    point = F.col("point")
    bounding_boxes_df = points_df.groupBy(
        _grid_cell(point, cell_size).alias("cell")
    ).agg(
        _per_axis(lambda axis: F.min(point[axis])).alias("low"),
        _per_axis(lambda axis: F.max(point[axis])).alias("high"),
    )
    subcells_df = (
        _collect_cell_points(points_df, cell_size, max_points)
        .join(bounding_boxes_df, "cell")
        .withColumn("parent", _grid_cell(F.col("cell"), 2))
    )
    pairs_df = pairs_df.select(
        "a", "b", F.col("cell_a").alias("parent_a"), F.col("cell_b").alias("parent_b")
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            select_except(subcells_df, suffix=f"_{side}"), f"parent_{side}"
        )
    low_a, high_a, low_b, high_b = map(F.col, ("low_a", "high_a", "low_b", "high_b"))
    min_distance = _euclidean_norm(
        lambda axis: F.greatest(
            low_a[axis] - high_b[axis], low_b[axis] - high_a[axis], F.lit(0.0)
        )
    )
    return pairs_df.filter(min_distance <= chord_radius)


def _chord_radius(radius_km: float) -> float:
    if radius_km <= 0:
        raise ValueError(f"the radius must be positive, not {radius_km}")
    return chord_km(radius_km)


def _per_axis(coordinate_fn: Callable[[str], Column]) -> Column:
    return F.struct(*[coordinate_fn(axis).alias(axis) for axis in _AXES])


def _grid_cell(point: Column, cell_size: float) -> Column:
    return _per_axis(lambda axis: F.floor(point[axis] / cell_size))


def _cell_id(cell: Column) -> Column:
    return (cell["x"] * _CELLS_PER_AXIS + cell["y"]) * _CELLS_PER_AXIS + cell["z"]


def _explode_nearby_cells(
    df: DataFrame, cell_column: str, point: Column, cell_size: float
) -> DataFrame:
    """Explode each row into eight, one per cell within ``cell_size / 2`` of its point on every axis."""
    offsets = F.lit(
        [list(offset) for offset in itertools.product((0, 1), repeat=len(_AXES))]
    )
    cell = _per_axis(
        lambda axis: F.floor(point[axis] / cell_size - 0.5)
        + F.col("_step")[_AXES.index(axis)]
    )
    return (
        df.withColumn("_step", F.explode(offsets))
        .withColumn(cell_column, cell)
        .drop("_step")
    )


def _euclidean_norm(component_fn: Callable[[str], Column]) -> Column:
    x, y, z = map(component_fn, _AXES)
    return F.sqrt(x * x + y * y + z * z)


def _distance(p: Column, q: Column) -> Column:
    return _euclidean_norm(lambda axis: p[axis] - q[axis])
