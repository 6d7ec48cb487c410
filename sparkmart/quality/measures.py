"""Data quality metrics that a suite can compute on a table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import ColumnOrSql, as_condition, as_constant, quoted
from sparkmart.operators.lookups import join_lookup
from sparkmart.quality.groups import check_unique
from sparkmart.quality.rows import check_failed_rows
from sparkmart.quality.schema import ColumnFinding, compare_columns

Tables = Mapping[str, DataFrame]

ALL_COLUMNS = "*"


@dataclass(frozen=True)
class ColumnMeasure:
    """An aggregate of a per-row expression. All column metrics of a table share one scan."""

    name: str
    column: str
    aggregate: Callable[[Column], Column]
    per_row: Callable[[Column], Column]

    def over(self, row_filter: Column) -> Column:
        return self.aggregate(F.when(row_filter, self._per_row()))

    def rows_behind(
        self, df: DataFrame, tables: Tables, metric_value: float
    ) -> DataFrame:
        """Return the counted rows for a count metric, otherwise the rows that match the metric value."""
        return df.filter(
            self._per_row()
            if self.aggregate is F.count_if
            else self._per_row() == metric_value
        )

    def _per_row(self) -> Column:
        return self.per_row(F.col(quoted(self.column)))


@dataclass(frozen=True)
class QueryMeasure:
    """A SQL aggregate over the result of a query, which receives the checked rows and all tables of the suite.

    ``finds_values`` indicates that the query returns values of ``column`` instead of whole rows.
    """

    name: str
    column: str
    query: Callable[[DataFrame, Tables], DataFrame]
    failures: str = "count(*)"
    finds_values: bool = False

    def rows_behind(
        self, df: DataFrame, tables: Tables, metric_value: float
    ) -> DataFrame:
        """Return the query result or, with ``finds_values``, all rows that match a value in that result."""
        violations_df = self.query(df, tables)
        if not self.finds_values:
            return violations_df
        return join_lookup(df, violations_df, self.column, "left_semi").select(
            *map(quoted, df.columns)
        )


@dataclass(frozen=True)
class SchemaMeasure:
    """The number of missing, mistyped and, if ``exact``, unexpected columns."""

    types: Mapping[str, str]
    required: Sequence[str] | None = None
    exact: bool = False
    name: str = "schema"
    column: str = ALL_COLUMNS

    def findings(self, df: DataFrame) -> list[ColumnFinding]:
        return compare_columns(df, self.types, self.required, self.exact)


Metric = ColumnMeasure | QueryMeasure | SchemaMeasure


@dataclass(frozen=True)
class Table:
    """A reference to another table of the suite, for use as an argument to ``violations``."""

    name: str


def missing_count(column: str) -> ColumnMeasure:
    """Count null values. Empty strings do not count as missing."""
    return ColumnMeasure("missing_count", column, F.count_if, F.isnull)


def invalid_count(
    column: str, valid_min: Any = None, valid_max: Any = None
) -> ColumnMeasure:
    """Count rows whose value is outside the inclusive range."""

    def is_out_of_range(value: Column) -> Column:
        return (value < as_constant(valid_min)) | (value > as_constant(valid_max))

    return ColumnMeasure("invalid_count", column, F.count_if, is_out_of_range)


def minimum(column: str) -> ColumnMeasure:
    """Compute the minimum value, or null if there are no values."""
    return ColumnMeasure("min", column, F.min, lambda value: value)


def duplicate_count(column: str) -> QueryMeasure:
    """Count distinct non-null values that occur more than once."""
    name = quoted(column)
    return QueryMeasure(
        "duplicate_count",
        column,
        lambda df, _: check_unique(df, name),
        finds_values=True,
    )


def failed_where(condition: ColumnOrSql, column: str = ALL_COLUMNS) -> ColumnMeasure:
    """Count rows that match a condition. Unlike ``failed_rows``, this needs no separate scan."""
    return ColumnMeasure(
        "failed_rows", column, F.count_if, lambda _: as_condition(condition)
    )


def failed_rows(query: str, column: str = ALL_COLUMNS) -> QueryMeasure:
    """Count rows returned by a SQL query. Use ``{table}`` for the checked rows and ``{name}`` for any table."""
    return QueryMeasure(
        "failed_rows", column, lambda df, tables: check_failed_rows(df, query, **tables)
    )


def violations(
    check: Callable[..., DataFrame], failures: str = "count(*)", **kwargs: Any
) -> QueryMeasure:
    """Build a metric from the result of ``check(df, **kwargs)``, for any built-in or custom check."""

    def query(df: DataFrame, tables: Tables) -> DataFrame:
        resolved_tables = {
            key: tables[value.name]
            for key, value in kwargs.items()
            if isinstance(value, Table)
        }
        return check(df, **{**kwargs, **resolved_tables})

    column = kwargs.get("column")
    name = check.__name__.removeprefix("check_")
    return QueryMeasure(
        name, column if isinstance(column, str) else ALL_COLUMNS, query, failures
    )
