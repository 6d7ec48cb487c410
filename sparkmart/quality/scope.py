"""Row filtering for data quality checks."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame

from sparkmart.functions.columns import ColumnOrSql, as_condition


def with_where(check: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Add a ``where`` keyword argument that filters the input rows before the check runs."""

    @wraps(check)
    def wrapper(
        df: DataFrame, *args: Any, where: ColumnOrSql | None = None, **kwargs: Any
    ) -> DataFrame:
        return check(
            df if where is None else df.filter(as_condition(where)), *args, **kwargs
        )

    return wrapper
