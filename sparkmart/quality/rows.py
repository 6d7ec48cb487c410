"""Row-level checks, implemented as filters that Spark pushes down to the scan."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import (
    ColumnOrName,
    ColumnOrSql,
    as_column,
    as_condition,
    as_constant,
    quoted,
)
from sparkmart.quality.scope import with_where


@with_where
def check_not_null(df: DataFrame, column: ColumnOrName) -> DataFrame:
    """Return rows where the column is null."""
    return df.filter(as_column(column).isNull())


@with_where
def check_accepted_range(
    df: DataFrame,
    column: ColumnOrName,
    min_value: Any = None,
    max_value: Any = None,
    inclusive: bool = True,
) -> DataFrame:
    """Return rows outside the bounds. Each bound is an optional literal, ``Column`` or SQL expression."""
    value = as_column(column)
    out_of_range = F.lit(False)
    if min_value is not None:
        out_of_range |= (
            value < as_column(min_value) if inclusive else value <= as_column(min_value)
        )
    if max_value is not None:
        out_of_range |= (
            value > as_column(max_value) if inclusive else value >= as_column(max_value)
        )
    return df.filter(out_of_range)


@with_where
def check_expression_is_true(
    df: DataFrame, expression: ColumnOrSql, column: str | None = None
) -> DataFrame:
    """Return rows where the expression is false. With ``column``, pass only the part after it, e.g. ``>= 1``."""
    return df.filter(
        ~as_condition(
            expression if column is None else f"{quoted(column)} {expression}"
        )
    )


@with_where
def check_accepted_values(
    df: DataFrame, column: ColumnOrName, values: Iterable[Any]
) -> DataFrame:
    """Return non-null values that are not on the allow-list, as ``value_field`` and ``row_count``."""
    value = as_column(column)
    invalid_df = df.filter(value.isNotNull() & ~value.isin(*map(as_constant, values)))
    return invalid_df.groupBy(value.alias("value_field")).agg(
        F.count("*").alias("row_count")
    )


@with_where
def check_not_accepted_values(
    df: DataFrame, column: ColumnOrName, values: Iterable[Any]
) -> DataFrame:
    """Return the distinct values that are on the deny-list, as ``value_field``."""
    value = as_column(column)
    return (
        df.filter(value.isin(*map(as_constant, values)))
        .select(value.alias("value_field"))
        .distinct()
    )


@with_where
def check_not_empty_string(
    df: DataFrame, column: ColumnOrName, trim_whitespace: bool = True
) -> DataFrame:
    """Return rows with an empty string, by default after trimming spaces. Tabs are not trimmed."""
    return df.filter((F.trim(column) if trim_whitespace else as_column(column)) == "")


@with_where
def check_failed_rows(
    df: DataFrame, query: str, **other_tables: DataFrame
) -> DataFrame:
    """Return the result of a SQL query that references the checked table as ``{table}`` and others by keyword."""
    return df.sparkSession.sql(query, **{**other_tables, "table": df})
