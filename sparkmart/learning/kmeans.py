"""Reproducible k-means for standardized 2D points.

``pyspark.ml`` uses a single initialization that depends on how the data is partitioned, so its result can
be poor and can differ between runs. Here Spark first aggregates the points into a histogram, on which
multiple restarts are cheap. Lloyd's algorithm then refines the best result on the full dataset.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Centroids = list[tuple[float, float]]

# Bin width grows with distance from the mean. Standardized values are bounded by the square root of the
# number of points, so even 10**12 points fall into fewer than 500 bins per axis.
_BINS_PER_STDDEV = 16
_NUM_INITS = 20
_MAX_ITERATIONS_PER_INIT = 100


def fit_centroids(
    points: DataFrame,
    k: int,
    tolerance: float = 0.005,
    seed: int = 0,
    max_passes: int = 1_000,
) -> Centroids:
    """Return ``k`` sorted centroids for columns ``x`` and ``y``; fewer only if there are fewer distinct points.

    The fit converges when the fraction of points that change cluster is at most ``tolerance``.
    Raises ``RuntimeError`` if it does not converge within ``max_passes``.
    """
    centroids = _init_centroids(points, k, seed)
    previous = None
    if not centroids:
        return []
    for _ in range(max_passes):
        clusters = _collect_cluster_stats(points, centroids, previous or centroids)
        if previous and sum(c.moved for c in clusters) <= tolerance * sum(
            c.size for c in clusters
        ):
            return previous
        means = [(cluster.x, cluster.y) for cluster in clusters]
        split_candidates = [
            cluster.farthest for cluster in clusters if cluster.is_divisible
        ]
        if len(clusters) < k and split_candidates:
            centroids = sorted([*means, max(split_candidates)[1:]])
            previous = None
        else:
            centroids, previous = sorted(means), centroids
    raise RuntimeError(f"k-means has not converged after {max_passes} passes")


def nearest_centroid_index(centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to the row's ``x`` and ``y``."""
    return (
        _nearest_centroid(centroids)["number"] if centroids else F.lit(None).cast("int")
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    def distance_struct(index: int, x: float, y: float) -> Column:
        return F.struct(
            F.hypot(F.col("x") - x, F.col("y") - y).alias("distance"),
            F.lit(index).alias("number"),
        )

    return F.array_min(
        F.array(
            *[
                distance_struct(index, *centroid)
                for index, centroid in enumerate(centroids)
            ]
        )
    )


def _collect_cluster_stats(
    points: DataFrame, centroids: Centroids, previous: Centroids
) -> list[Row]:
    assigned = points.select(
        "x",
        "y",
        _nearest_centroid(centroids).alias("nearest"),
        nearest_centroid_index(previous).alias("before"),
    )
    clusters = assigned.groupBy("nearest.number").agg(
        F.avg("x").alias("x"),
        F.avg("y").alias("y"),
        F.count("*").alias("size"),
        F.count_if(F.col("nearest.number") != F.col("before")).alias("moved"),
        ((F.min("x") < F.max("x")) | (F.min("y") < F.max("y"))).alias("is_divisible"),
        F.max(F.struct("nearest.distance", "x", "y")).alias("farthest"),
    )
    return clusters.collect()


def _init_centroids(points: DataFrame, k: int, seed: int) -> Centroids:
    bins = [F.round(F.asinh(axis) * _BINS_PER_STDDEV) for axis in "xy"]
    histogram = np.array(
        sorted(
            points.groupBy(*bins).agg(F.avg("x"), F.avg("y"), F.count("*")).collect()
        )
    )
    if not len(histogram):
        return []
    positions = histogram[:, 2:4]
    weights = histogram[:, 4]
    rng = np.random.default_rng(seed)
    runs = [
        _cluster_bins(positions, weights, min(k, len(weights)), rng)
        for _ in range(_NUM_INITS)
    ]
    _, centroids = min(runs, key=lambda run: round(run[0], 9))
    return sorted(map(tuple, centroids.tolist()))


def _cluster_bins(
    positions: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once and return the mean squared distance and the centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (positions[:, :1] - centroids[:, 0]) ** 2 + (
            positions[:, 1:] - centroids[:, 1]
        ) ** 2

    centroids, sampling_weights = np.empty((0, 2)), weights
    for _ in range(k):
        centroids = np.vstack(
            [
                centroids,
                rng.choice(positions, p=sampling_weights / sampling_weights.sum()),
            ]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_ITERATIONS_PER_INIT):
        member_weights = (
            np.eye(k)[squared_distances(centroids).argmin(axis=1)].T * weights
        )
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        means = np.divide(
            member_weights @ positions,
            cluster_weights,
            out=centroids.copy(),
            where=cluster_weights > 0,
        )
        if np.array_equal(means, centroids):
            break
        centroids = means
    return (
        float(np.average(squared_distances(centroids).min(axis=1), weights=weights)),
        centroids,
    )
