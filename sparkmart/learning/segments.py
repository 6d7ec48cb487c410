"""Clustering of symbols into risk segments by median price and median move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.learning.kmeans import fit_centroids, nearest_centroid_index
from sparkmart.learning.moves import with_moves
from sparkmart.operators.medians import exact_medians
from sparkmart.runtime.scratch import spill


def compute_risk_segments(raw_stocks: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each symbol's ``median_price``, ``median_move`` and ``segment``, numbered by ascending price."""
    medians = exact_medians(
        with_moves(raw_stocks), "symbol", median_price="close_price", median_move="move"
    )
    symbols = spill(medians.drop("row_count"))
    points = _with_standardized(symbols, x=F.ln("median_price"), y=F.col("median_move"))
    return points.select(
        *symbols.columns,
        nearest_centroid_index(fit_centroids(points, num_segments)).alias("segment"),
    )


def _with_standardized(df: DataFrame, **features: Column) -> DataFrame:
    """Add the features, standardized to zero mean and unit variance. Constant features become 0."""
    stat_aggs = [
        F.struct(F.avg(f), F.stddev_pop(f), F.min(f) < F.max(f))
        for f in features.values()
    ]
    [stats] = df.agg(*stat_aggs).collect()
    return df.withColumns(
        {
            name: (feature - mean) / stddev if has_variance else F.lit(0.0)
            for (name, feature), (mean, stddev, has_variance) in zip(
                features.items(), stats
            )
        }
    )
