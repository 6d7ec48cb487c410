"""Aggregate checks on a whole table or, with ``group_by``, on each group. Null keys form their own group.

Each check is a single aggregation with a fixed-size buffer, so large groups are reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import ColumnOrName, as_column, as_constant, as_list
from sparkmart.functions.times import to_naive_utc, utc_date
from sparkmart.operators.grouping import aggregate_by
from sparkmart.operators.projections import with_utc_times
from sparkmart.quality.scope import with_where

GroupBy = ColumnOrName | Sequence[ColumnOrName]


@with_where
def check_unique_combination(df: DataFrame, columns: GroupBy) -> DataFrame:
    """Return duplicate key combinations with their ``row_count``. Nulls are treated as equal.

    The keys of a large table are probed eagerly, to distribute them over enough tasks.
    """
    return aggregate_by(df, as_list(columns), F.count("*").alias("row_count")).filter(
        F.col("row_count") > 1
    )


@with_where
def check_unique(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return duplicate non-null values with their ``row_count``."""
    return check_unique_combination(df.filter(as_column(column).isNotNull()), column)


@with_where
def check_at_least_one(
    df: DataFrame, column: ColumnOrName, group_by: GroupBy = ()
) -> DataFrame:
    """Return groups with no non-null value in the column, with their ``row_count``. An empty table fails."""
    counts = df.groupBy(*as_list(group_by)).agg(
        F.count("*").alias("row_count"), F.count(column).alias("_filled")
    )
    return counts.filter(F.col("_filled") == 0).drop("_filled")


@with_where
def check_not_constant(
    df: DataFrame, column: ColumnOrName, group_by: GroupBy = ()
) -> DataFrame:
    """Return groups with exactly one distinct non-null value, reported as ``constant_value``."""
    min_max_df = df.groupBy(*as_list(group_by)).agg(
        F.min(column).alias("constant_value"), F.max(column).alias("_highest")
    )
    return min_max_df.filter(F.col("constant_value") == F.col("_highest")).drop(
        "_highest"
    )


@with_where
def check_not_null_proportion(
    df: DataFrame,
    column: ColumnOrName,
    at_least: float,
    at_most: float = 1,
    group_by: GroupBy = (),
) -> DataFrame:
    """Return groups whose ``not_null_proportion`` is outside the inclusive range."""
    proportion = F.try_divide(F.count(column), F.count("*")).alias(
        "not_null_proportion"
    )
    proportions_df = df.groupBy(*as_list(group_by)).agg(proportion)
    return proportions_df.filter(
        ~F.col("not_null_proportion").between(at_least, at_most)
    )


@with_where
def check_recency(
    df: DataFrame,
    field: ColumnOrName,
    datepart: str,
    interval: int,
    ignore_time_component: bool = False,
    group_by: GroupBy = (),
    now: datetime | None = None,
) -> DataFrame:
    """Return groups whose ``most_recent`` value is older than ``threshold`` (``now`` minus ``interval`` units).

    With ``ignore_time_component`` both are compared as UTC dates.
    """
    now_utc = as_constant(to_naive_utc(now or datetime.now(timezone.utc)))
    most_recent = F.col("most_recent")
    threshold = F.timestamp_add(datepart, F.lit(-interval), now_utc)
    if ignore_time_component:
        most_recent = utc_date(most_recent)
        threshold = utc_date(threshold)
    latest_df = with_utc_times(
        df.groupBy(*as_list(group_by)).agg(F.max(field).alias("most_recent"))
    )
    recency_df = latest_df.withColumns(
        {"most_recent": most_recent, "threshold": threshold}
    )
    return recency_df.filter(F.col("most_recent") < F.col("threshold"))
