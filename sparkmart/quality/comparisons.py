"""Checks that compare two tables.

Count-based checks union both tables and count each side's rows per key. This takes one shuffle, after a
probe of the keys for large tables, and gives null-safe key matching without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import (
    ColumnOrName,
    ColumnOrSql,
    as_column,
    as_condition,
    as_list,
    quoted,
)
from sparkmart.operators.grouping import aggregate_by
from sparkmart.operators.series import repeat_rows
from sparkmart.quality.scope import with_where

# SQL expressions for the failure count of checks where it is not simply the result's row count.
EQUAL_ROWCOUNT_FAILURES = "coalesce(sum(diff_count), 0)"
FEWER_ROWS_FAILURES = "coalesce(sum(row_count_delta), 0)"
EQUALITY_FAILURES = "2 * greatest(count_if(which_diff = 'a_minus_b'), count_if(which_diff = 'b_minus_a'))"

GroupBy = ColumnOrName | Sequence[ColumnOrName]


@with_where
def check_equal_rowcount(
    df: DataFrame, other: DataFrame, group_by: GroupBy = ()
) -> DataFrame:
    """Return ``count_a``, ``count_b`` and ``diff_count`` per group. A group missing from one side counts as 0."""
    counts = _count_rows_by_key(df, other, as_list(group_by))
    return counts.withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b")))


@with_where
def check_fewer_rows_than(
    df: DataFrame, other: DataFrame, group_by: GroupBy = ()
) -> DataFrame:
    """Return both row counts per group and ``row_count_delta``: 0 if ``df`` has fewer rows, otherwise at least 1."""
    count_diff = F.col("count_a") - F.col("count_b")
    return (
        _count_rows_by_key(df, other, as_list(group_by))
        .withColumn(
            "row_count_delta",
            F.when(count_diff < 0, 0).otherwise(F.greatest(count_diff, F.lit(1))),
        )
        .withColumnsRenamed(
            {"count_a": "count_our_model", "count_b": "count_comparison_model"}
        )
    )


@with_where
def check_equality(
    df: DataFrame, other: DataFrame, compare_columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the symmetric difference of the tables, tagged ``a_minus_b`` or ``b_minus_a`` in ``which_diff``.

    The tables are compared as sets on ``compare_columns``, which defaults to the columns of ``df``. The
    failure count is the number of returned rows plus the absolute difference between the two tags' counts.
    """
    columns = [quoted(name) for name in compare_columns or df.columns]
    unmatched = _count_rows_by_key(df, other, columns).filter(
        F.least("count_a", "count_b") == 0
    )
    which_diff = F.when(F.col("count_b") == 0, "a_minus_b").otherwise("b_minus_a")
    return unmatched.select(which_diff.alias("which_diff"), *columns)


@with_where
def check_cardinality_equality(
    df: DataFrame, column: str, to: DataFrame, field: ColumnOrName
) -> DataFrame:
    """Return values whose frequency differs between the tables, with ``which_diff`` and that side's ``num_rows``."""

    def build_diff_struct(which_diff: str, count_column: str) -> Column:
        return F.struct(
            F.lit(which_diff).alias("which_diff"),
            quoted(column),
            F.col(count_column).alias("num_rows"),
        )

    return (
        _count_rows_by_key(
            df, to.select(as_column(field).alias(column)), [quoted(column)]
        )
        .filter(F.col("count_a") != F.col("count_b"))
        .select(
            F.inline(
                F.array(
                    build_diff_struct("a_minus_b", "count_a"),
                    build_diff_struct("b_minus_a", "count_b"),
                )
            )
        )
        .filter(F.col("num_rows") > 0)
    )


@with_where
def check_relationships_where(
    df: DataFrame,
    column: ColumnOrName,
    to: DataFrame,
    field: ColumnOrName,
    from_condition: ColumnOrSql | None = None,
    to_condition: ColumnOrSql | None = None,
) -> DataFrame:
    """Filter both tables and return the non-null foreign key of each orphaned row as ``id``.

    Rows are pre-aggregated by key to avoid join skew, so a hot key enters the join as a single row.
    """
    children = df.filter(as_condition(from_condition)).select(
        as_column(column).alias("id")
    )
    parents = (
        to.filter(as_condition(to_condition))
        .select(as_column(field).alias("id"))
        .distinct()
    )
    orphans = (
        children.filter(F.col("id").isNotNull())
        .groupBy("id")
        .count()
        .join(parents, "id", "left_anti")
    )
    return repeat_rows(orphans, F.col("count")).select("id")


def _count_rows_by_key(
    df_a: DataFrame, df_b: DataFrame, keys: list[ColumnOrName]
) -> DataFrame:
    unioned = df_a.select(*keys, F.lit(True).alias("_in_a")).union(
        df_b.select(*keys, F.lit(False))
    )
    counts = F.count_if("_in_a").alias("count_a"), F.count_if(~F.col("_in_a")).alias(
        "count_b"
    )
    return aggregate_by(
        unioned, [quoted(name) for name in unioned.columns[:-1]], *counts
    )
