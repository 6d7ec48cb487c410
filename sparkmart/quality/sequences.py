"""Checks that compare each row with the previous or next row in sort order.

They run on a ``SlicedWindow``, so neither a skewed group nor an ungrouped table ends up in a single task.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import ColumnOrName, as_column, as_list, quoted
from sparkmart.functions.text import slugify_name
from sparkmart.operators.projections import with_utc_times
from sparkmart.operators.series import repeat_rows
from sparkmart.operators.sliced_window import SlicedWindow
from sparkmart.quality.scope import with_where

# How a range's upper bound must compare with the next range's lower bound.
GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


@with_where
def check_sequential_values(
    df: DataFrame,
    column: str,
    interval: int = 1,
    datepart: str | None = None,
    group_by: str | Sequence[str] = (),
) -> DataFrame:
    """Return values that are not one step after the previous value, reported as ``previous_<column>``.

    A step is ``interval``, or that many units of ``datepart`` for timestamps. A group's first value passes,
    duplicates fail, and nulls are skipped.
    """
    group_cols = as_list(group_by)
    previous_name = f"previous_{slugify_name(column)}"
    value = F.col(quoted(column))
    previous = F.col(previous_name)
    values = with_utc_times(
        df.select(*map(quoted, group_cols), value).filter(value.isNotNull())
    )
    step = F.lit(interval)
    expected = (
        F.try_add(previous, step)
        if datepart is None
        else F.timestamp_add(datepart, step, previous)
    )
    is_invalid = F.col("_has_neighbour") & ~value.eqNullSafe(expected)
    return _find_sequence_violations(
        values, group_cols, [column], previous_name, is_invalid, look_ahead=False
    )


@with_where
def check_mutually_exclusive_ranges(
    df: DataFrame,
    lower: ColumnOrName,
    upper: ColumnOrName,
    partition_by: str | Sequence[str] = (),
    gaps: str = "allowed",
    zero_length_range_allowed: bool = False,
) -> DataFrame:
    """Return ranges that are empty or reversed, or that overlap the next range or violate the gap rule.

    Ranges are compared in order of their bounds. ``gaps`` is ``allowed``, ``not_allowed`` or ``required``.
    A null bound fails. Returns the partition columns, ``lower_bound``, ``upper_bound`` and ``next_lower_bound``.
    """
    if gaps not in GAP_RULES:
        raise ValueError(f"gaps must be one of {list(GAP_RULES)}, not {gaps!r}")
    group_cols = as_list(partition_by)
    bounds = ["lower_bound", "upper_bound"]
    ranges = df.select(
        *map(quoted, group_cols), as_column(lower), as_column(upper)
    ).toDF(*group_cols, *bounds)
    start, end = map(F.col, bounds)
    has_valid_bounds = start <= end if zero_length_range_allowed else start < end
    meets_gap_rule = ~F.col("_has_neighbour") | GAP_RULES[gaps](
        end, F.col("next_lower_bound")
    )
    is_invalid = ~(has_valid_bounds & meets_gap_rule).eqNullSafe(True)
    return _find_sequence_violations(
        ranges, group_cols, bounds, "next_lower_bound", is_invalid, look_ahead=True
    )


def _find_sequence_violations(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    output_col: str,
    is_invalid: Column,
    look_ahead: bool,
) -> DataFrame:
    """Add the adjacent row's first sort column as ``output_col`` and return rows that match ``is_invalid``."""
    window = SlicedWindow(df, group_cols, order_cols, look_ahead)
    neighbour = F.col("_neighbour")
    columns = [quoted(column) for column in df.columns]

    def build_comparison(
        value: Column, has_neighbour: Column, row_count: Column
    ) -> Column:
        return F.struct(
            value.alias(output_col),
            has_neighbour.alias("_has_neighbour"),
            row_count.alias("_rows"),
        )

    def find_violations(input_df: DataFrame, *comparisons: Column) -> DataFrame:
        windowed_df = window.assign(input_df).withColumn(
            "_neighbour", window.neighbour()
        )
        return (
            windowed_df.select(*columns, F.inline(F.array(*comparisons)))
            .filter(is_invalid)
            .drop("_has_neighbour")
        )

    neighbour_cmp = build_comparison(
        neighbour[order_cols[0]], neighbour.isNotNull(), F.lit(1)
    )
    if not window.has_large_ties:
        return find_violations(df, neighbour_cmp).drop("_rows")
    # Deduplicate before checking: one occurrence is compared with the adjacent value, the rest with a duplicate.
    duplicate_cmp = build_comparison(
        F.col(quoted(order_cols[0])), F.lit(True), F.col("_copies") - 1
    )
    distinct_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    return repeat_rows(
        find_violations(distinct_df, neighbour_cmp, duplicate_cmp), F.col("_rows")
    ).drop("_rows")
