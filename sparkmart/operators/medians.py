"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparkmart.functions.columns import ColumnOrName, as_column, as_list, quoted
from sparkmart.operators.lookups import join_lookup
from sparkmart.operators.sliced_window import SLICE, SlicedWindow
from sparkmart.runtime.actions import materialize_as_literal
from sparkmart.runtime.scratch import spill
from sparkmart.runtime.session import MEDIAN_ROWS_IN_MEMORY

# Limit on the number of large-group keys to broadcast. Once it is reached, all groups are treated as large.
_MOST_LISTED_GROUPS = 10_000


def exact_medians(
    df: DataFrame,
    keys: str | Sequence[str],
    group_sizes: DataFrame | None = None,
    **measures: ColumnOrName,
) -> DataFrame:
    """Return one row per group with its keys, ``row_count`` and the median of each measure's non-null values.

    For an even count the median is the mean of the two middle values.

    Group sizes are computed first. Only small groups are sorted in memory, whereas Spark's built-in
    ``median`` does so for every group. ``df`` is scanned several times, so materialize it if it is expensive
    to compute. To save a scan, pass each group's keys and precomputed ``count`` as ``group_sizes``.
    """
    key_names = as_list(keys)
    measure_names = list(measures)
    group_columns = [quoted(name) for name in key_names]
    measures_df = df.select(
        *group_columns,
        *[
            as_column(value).cast("double").alias(name)
            for name, value in measures.items()
        ],
    )
    group_key = F.struct(F.lit(0).alias("_any"), *group_columns)
    sizes_df = (
        measures_df.groupBy(*group_columns).count()
        if group_sizes is None
        else group_sizes
    )
    large_groups_df = sizes_df.filter(
        F.col("count") > MEDIAN_ROWS_IN_MEMORY.value(df.sparkSession)
    )
    large_keys_df = materialize_as_literal(
        large_groups_df.select(group_key.alias("_key")).limit(_MOST_LISTED_GROUPS)
    )
    num_large_keys = len(large_keys_df.collect())
    if num_large_keys == 0:
        return _compute_medians_in_memory(measures_df, key_names, measure_names)
    if num_large_keys == _MOST_LISTED_GROUPS or not key_names:
        return _compute_medians_by_rank(measures_df, key_names, measure_names)
    small_df, large_df = (
        measures_df.join(F.broadcast(large_keys_df), group_key == F.col("_key"), how)
        for how in ("left_anti", "left_semi")
    )
    return _compute_medians_in_memory(small_df, key_names, measure_names).unionByName(
        _compute_medians_by_rank(spill(large_df), key_names, measure_names)
    )


def _compute_medians_in_memory(
    df: DataFrame, keys: list[str], measures: list[str]
) -> DataFrame:
    def median(name: str) -> Column:
        middle_index = (F.size(name) - 1) / 2
        return (
            F.get(name, F.floor(middle_index).cast("int"))
            + F.get(name, F.ceil(middle_index).cast("int"))
        ) / 2

    sorted_arrays = [
        F.sort_array(F.collect_list(name)).alias(name) for name in measures
    ]
    groups_df = df.groupBy(*map(quoted, keys)).agg(
        F.count("*").alias("row_count"), *sorted_arrays
    )
    return groups_df.withColumns({name: median(name) for name in measures})


def _compute_medians_by_rank(
    df: DataFrame, keys: list[str], measures: list[str]
) -> DataFrame:
    """Count each group's values per range slice, then sort only the slices that contain its median."""
    group_columns = [quoted(name) for name in keys]
    value = F.col("_value")
    series = F.col("_series")
    unpivoted_df = df.unpivot(group_columns, measures, "_measure", "_value")
    sliced_df = SlicedWindow(unpivoted_df, [*keys, "_measure"], ["_value"]).assign(
        unpivoted_df
    )
    values_df = sliced_df.select(
        F.struct(*group_columns, "_measure").alias("_series"), SLICE, value
    )

    def filter_median_rows(counts_df: DataFrame, window: WindowSpec) -> DataFrame:
        """Add the preceding rows' ``_count`` weights to ``_below`` and keep the rows that span the median rank."""
        count = F.col("_count")
        below = F.col("_below")
        total = F.col("_total")
        ranked_df = counts_df.withColumn(
            "_below", below + F.sum(count).over(window) - count
        )
        return ranked_df.filter((2 * below <= total) & (2 * (below + count) >= total))

    series_window = Window.partitionBy(series)
    slice_sizes_df = values_df.groupBy(series, SLICE).agg(
        F.count(value).alias("_count"), F.count("*").alias("_rows")
    )
    totals = {
        "_total": F.sum("_count").over(series_window),
        "_rows": F.sum("_rows").over(series_window),
    }
    median_slices_df = filter_median_rows(
        slice_sizes_df.withColumns({**totals, "_below": F.lit(0)}),
        series_window.orderBy(SLICE),
    )

    candidates_df = join_lookup(
        values_df, spill(median_slices_df.drop("_count")), ["_series", SLICE]
    )
    value_counts_df = candidates_df.groupBy(*candidates_df.columns).agg(
        F.count(value).alias("_count")
    )
    middle_values_df = filter_median_rows(
        value_counts_df, Window.partitionBy(series, SLICE).orderBy(value)
    )

    def median(name: str) -> Column:
        middle_value = F.when(series["_measure"] == name, value)
        return ((F.min(middle_value) + F.max(middle_value)) / 2).alias(name)

    grouped = middle_values_df.groupBy(*[series[name].alias(name) for name in keys])
    return grouped.agg(F.max("_rows").alias("row_count"), *map(median, measures))
