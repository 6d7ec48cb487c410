"""Helpers for normalizing column, literal and condition arguments."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
ColumnOrSql = Column | str

_IDENTIFIER_PATTERN = re.compile(r"[^\W\d][\w.]*|`(?:[^`]|``)*`")
_SORT_KEY_PATTERN = re.compile(
    r"(.*?)(?:\s+(asc|desc))?(?:\s+nulls\s+(first|last))?", re.IGNORECASE | re.DOTALL
)
_QUOTED_OR_DELIMITER_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|[(),]"""
)


def quoted(name: str) -> str:
    """Quote ``name`` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Any) -> Column:
    """Convert a value to a Column. Strings are column names or SQL expressions; other plain values are literals."""
    if not isinstance(value, str):
        return as_constant(value)
    return F.col(value) if _IDENTIFIER_PATTERN.fullmatch(value) else F.expr(value)


def as_columns(columns: ColumnOrSql | Iterable[ColumnOrSql]) -> list[Column]:
    """Convert the input to Columns. A string may list several expressions, like ``symbol, to_date(bar_time)``."""
    return [as_column(item) for item in _split_expressions(columns)]


def as_sort_keys(order_by: ColumnOrSql | Iterable[ColumnOrSql]) -> list[Column]:
    """Convert one or more sort expressions, like ``version desc nulls last, count(*)``, to Columns."""

    def parse_sort_key(text: str) -> Column:
        expression, direction, null_order = _SORT_KEY_PATTERN.fullmatch(text).groups()
        method_name = (direction or "asc") + (
            f"_nulls_{null_order}" if null_order else ""
        )
        return getattr(as_column(expression), method_name.lower())()

    return [
        parse_sort_key(item) if isinstance(item, str) else item
        for item in _split_expressions(order_by)
    ]


def _split_expressions(
    columns: ColumnOrSql | Iterable[ColumnOrSql],
) -> Iterator[ColumnOrSql]:
    """Split strings on commas outside quotes and parentheses."""
    for column in as_list(columns):
        if not isinstance(column, str):
            yield column
            continue
        depth = start = 0
        for token in _QUOTED_OR_DELIMITER_PATTERN.finditer(column):
            depth += (token[0] == "(") - (token[0] == ")")
            if token[0] == "," and depth == 0:
                yield column[start : token.start()].strip()
                start = token.end()
        yield column[start:].strip()


def as_constant(value: Any) -> Column:
    """Wrap ``value`` in a literal unless it is already a Column. Naive datetimes become ``timestamp_ntz``."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.lit(value.isoformat()).cast("timestamp_ntz")
    return F.lit(value)


def as_condition(condition: ColumnOrSql | None) -> Column:
    """Convert a condition to a Column. Strings are parsed as SQL, and ``None`` matches every row."""
    if condition is None:
        return F.lit(True)
    return F.expr(condition) if isinstance(condition, str) else condition


def not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this filter supports predicate pushdown."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def as_list(columns: ColumnOrName | Iterable[ColumnOrName]) -> list:
    """Normalize one or more columns to a list."""
    return [columns] if isinstance(columns, (str, Column)) else list(columns)


def names_except(names: Iterable[str], excluded: str | Iterable[str]) -> list[str]:
    """Return the names not in ``excluded``, in order. Matching is case-insensitive, like Spark's name resolution."""
    excluded_lower = {name.lower() for name in as_list(excluded)}
    return [name for name in names if name.lower() not in excluded_lower]
