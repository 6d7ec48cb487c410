"""Aggregating and reshaping between long and wide tables."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import (
    ColumnOrName,
    ColumnOrSql,
    as_column,
    as_condition,
    as_constant,
    as_list,
    as_sort_keys,
    names_except,
    quoted,
)
from sparkmart.functions.text import slugify_name

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "<=>": F.equal_null,
    "like": F.like,
    "ilike": F.ilike,
}

DISTINCT_AGGREGATES = {
    "count": F.count_distinct,
    "sum": F.sum_distinct,
    "avg": lambda column: F.try_divide(
        F.sum_distinct(column), F.count_distinct(column)
    ),
    "min": F.min,
    "max": F.max,
}


def pivot_columns(
    column: ColumnOrName,
    values: Iterable[Any],
    agg: str = "sum",
    cmp: str = "=",
    prefix: str = "",
    suffix: str = "",
    then_value: Any = 1,
    else_value: Any = 0,
    quote_identifiers: bool = True,
    distinct: bool = False,
) -> list[Column]:
    """Build one aggregate per value, over ``then_value`` if ``column cmp value`` holds, else ``else_value``.

    ``agg`` is the name of any Spark aggregate function. ``count``, ``avg`` and ``min`` usually need
    ``else_value=None`` to ignore non-matching rows. Strings in ``then_value`` or ``else_value`` are treated
    as column names. If ``quote_identifiers`` is false, the output column names are slugified.
    """
    if cmp not in COMPARISONS:
        raise ValueError(f"cmp must be one of {list(COMPARISONS)}, not {cmp!r}")
    if distinct and agg not in DISTINCT_AGGREGATES:
        raise ValueError(
            f"distinct applies to {list(DISTINCT_AGGREGATES)}, not to {agg!r}"
        )

    def build_aggregate(value: Any) -> Column:
        matches = COMPARISONS[cmp](as_column(column), as_constant(value))
        case_expr = F.when(matches, as_column(then_value)).otherwise(
            as_column(else_value)
        )
        agg_expr = (
            DISTINCT_AGGREGATES[agg](case_expr)
            if distinct
            else F.call_function(agg, case_expr)
        )
        name = f"{prefix}{value}{suffix}"
        return agg_expr.alias(name if quote_identifiers else slugify_name(name))

    return [build_aggregate(value) for value in values]


def pivot(
    df: DataFrame,
    group_by: ColumnOrName | Sequence[ColumnOrName],
    column: ColumnOrName,
    values: Iterable[Any] | DataFrame,
    **options: Any,
) -> DataFrame:
    """Pivot to one row per group and one column per value, in a single shuffle. See ``pivot_columns`` for options.

    If ``values`` is a DataFrame, such as the result of ``column_values``, its first column is used.
    """
    if isinstance(values, DataFrame):
        max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
        values = [row[0] for row in values.take(max_values + 1)]
        if len(values) > max_values:
            raise ValueError(
                f"there are more values than spark.sql.pivotMaxValues ({max_values}) allows columns"
            )
    return df.groupBy(*as_list(group_by)).agg(*pivot_columns(column, values, **options))


def unpivot(
    df: DataFrame,
    cast_to: str = "string",
    exclude: Sequence[str] = (),
    remove: Sequence[str] = (),
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot columns into rows in a single scan, keeping null values.

    ``exclude`` columns stay as identifiers and ``remove`` columns are dropped; all others become rows.
    Name matching is case-insensitive.
    """
    original_names = {name.lower(): name for name in df.columns}
    id_columns = [
        quoted(original_names.get(name.lower(), name)) for name in as_list(exclude)
    ]
    measures = names_except(names_except(df.columns, exclude), remove)
    if not measures:
        raise ValueError("no column is left to unpivot")
    value_columns = [F.col(quoted(name)).cast(cast_to).alias(name) for name in measures]
    return df.select(*id_columns, *value_columns).unpivot(
        id_columns, None, field_name, value_name
    )


def group_by_first(df: DataFrame, n: int, *aggregates: Column) -> DataFrame:
    """Aggregate by the first ``n`` columns."""
    if not 0 < n <= len(df.columns):
        raise ValueError(f"cannot group by the first {n} of {len(df.columns)} columns")
    return df.groupBy(*map(quoted, df.columns[:n])).agg(*aggregates)


def column_values(
    df: DataFrame,
    column: ColumnOrName,
    order_by: ColumnOrSql | Sequence[ColumnOrSql] | None = None,
    max_records: int | None = None,
    where: ColumnOrSql | None = None,
) -> DataFrame:
    """Return a column's distinct values, including null, as sorted rows of ``value`` and ``row_count``.

    Rows are sorted by descending frequency, unless ``order_by`` specifies other aggregates, such as
    ``"max(created_at) desc"``. Ties are sorted by value, nulls first.
    """
    sort_keys = [F.desc("row_count")] if order_by is None else as_sort_keys(order_by)
    value_counts_df = (
        df.filter(as_condition(where))
        .groupBy(as_column(column).alias("value"))
        .agg(F.count("*").alias("row_count"))
        .orderBy(*sort_keys, "value")
    )
    return (
        value_counts_df if max_records is None else value_counts_df.limit(max_records)
    )
