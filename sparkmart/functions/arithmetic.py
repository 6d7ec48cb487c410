"""Arithmetic that safely handles nulls and division by zero."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.functions.columns import ColumnOrName, as_column


def safe_add(columns: Sequence[ColumnOrName]) -> Column:
    """Sum the columns, treating nulls as 0. Integers are widened to 64 bits."""
    return reduce(operator.add, _coalesce_to_zero(columns))


def safe_subtract(columns: Sequence[ColumnOrName]) -> Column:
    """Subtract the remaining columns from the first, treating nulls as 0. Integers are widened to 64 bits."""
    return reduce(operator.sub, _coalesce_to_zero(columns))


def safe_divide(
    numerator: ColumnOrName | float, denominator: ColumnOrName | float
) -> Column:
    """Return the quotient, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator), as_column(denominator))


def width_bucket(
    value: ColumnOrName,
    min_value: ColumnOrName | float,
    max_value: ColumnOrName | float,
    num_buckets: ColumnOrName | int,
) -> Column:
    """Return a value's equal-width bucket: 0 below the range, ``num_buckets + 1`` at or above ``max_value``.

    A value on a boundary belongs to the upper bucket.
    """
    return F.width_bucket(*map(as_column, (value, min_value, max_value, num_buckets)))


def _coalesce_to_zero(columns: Sequence[ColumnOrName]) -> list[Column]:
    if isinstance(columns, (str, Column)) or not columns:
        raise ValueError("expected a non-empty list of columns")
    return [
        F.coalesce(as_column(column), F.lit(0).cast("bigint")) for column in columns
    ]
