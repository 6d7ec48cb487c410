"""Schema-driven column projections."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from sparkmart.functions.columns import as_constant, names_except, quoted
from sparkmart.functions.times import to_utc


def select_except(
    df: DataFrame,
    exclude: Iterable[str] = (),
    prefix: str = "",
    suffix: str = "",
    relation_alias: str | None = None,
) -> DataFrame:
    """Select all columns not in ``exclude``, in order, adding ``prefix`` and ``suffix`` to their names.

    Name matching is case-insensitive and unknown names are ignored. On a join of aliased tables,
    ``relation_alias`` specifies which side to select from.
    """
    if relation_alias is not None:
        df = df.select(f"{quoted(relation_alias)}.*")
    selected_columns = names_except(df.columns, exclude)
    return df.select(
        *[
            F.col(quoted(name)).alias(f"{prefix}{name}{suffix}")
            for name in selected_columns
        ]
    )


def blank_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace empty strings with null in all string columns, or only the given ones. Whitespace is not trimmed."""
    excluded_columns = [] if columns is None else names_except(df.columns, columns)
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {
            name: F.nullif(quoted(name), F.lit(""))
            for name in names_except(string_columns, excluded_columns)
        }
    )


def with_utc_times(df: DataFrame) -> DataFrame:
    """Convert every timezone-aware ``timestamp`` column to ``timestamp_ntz`` in UTC."""
    timestamp_columns = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    return (
        df.withColumns({name: to_utc(quoted(name)) for name in timestamp_columns})
        if timestamp_columns
        else df
    )


def with_scalar(
    df: DataFrame, name: str, query: DataFrame, default: Any = None
) -> DataFrame:
    """Add the first column of the first row of ``query`` to every row, as a scalar subquery.

    ``default`` applies only if the query has no rows; a null value stays null.
    """
    field = query.schema[0]
    first_row = (
        query.limit(1)
        .select(F.struct(F.col(quoted(field.name)).alias("value")))
        .scalar()
    )
    default_row = F.struct(as_constant(default).cast(field.dataType).alias("value"))
    return df.withColumn(name, F.coalesce(first_row, default_row)["value"])


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, without re-evaluating an expensive expression in downstream filters.

    Predicate pushdown through a projection inlines the expression at every reference. Wrapping it in a
    generator that yields exactly one row blocks the pushdown.
    """
    return df.withColumn(name, F.explode(F.array(value)))
