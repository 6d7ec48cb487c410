"""Schema validation against expected column names and types. No rows are read."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from sparkmart.runtime.actions import create_literal_df

# Aliases for Spark's type names. Timestamps with and without a time zone are treated as the same type.
TYPE_ALIASES = {
    "int64": "bigint",
    "long": "bigint",
    "integer": "int",
    "float64": "double",
    "datetime": "timestamp",
    "timestamp_ntz": "timestamp",
    "timestamp_ltz": "timestamp",
}


class ColumnFinding(NamedTuple):
    column_name: str
    expected_type: str | None
    actual_type: str | None
    status: str


def compare_columns(
    df: DataFrame,
    types: Mapping[str, str] | None = None,
    required: Sequence[str] | None = None,
    exact: bool = False,
) -> list[ColumnFinding]:
    """Return one comparison per column, with the status ``ok``, ``missing``, ``wrong_type`` or ``unexpected``.

    ``required`` columns must exist and default to all columns in ``types``. Extra columns are
    reported only if ``exact``. Names are matched case-insensitively and returned in lower case.
    """
    expected = {
        name.lower(): _normalize_type_name(type_name)
        for name, type_name in (types or {}).items()
    }
    actual = {
        field.name.lower(): _normalize_type_name(field.dataType.simpleString())
        for field in df.schema
    }
    required_names = (
        list(expected) if required is None else [name.lower() for name in required]
    )

    def get_status(name: str) -> str:
        if name not in actual:
            return "missing" if name in required_names else "ok"
        if name in expected:
            return "ok" if expected[name] == actual[name] else "wrong_type"
        return "ok" if name in required_names else "unexpected"

    names = dict.fromkeys([*expected, *required_names, *(actual if exact else ())])
    return [
        ColumnFinding(name, expected.get(name), actual.get(name), get_status(name))
        for name in names
    ]


def check_schema(
    df: DataFrame,
    types: Mapping[str, str] | None = None,
    required: Sequence[str] | None = None,
    exact: bool = False,
) -> DataFrame:
    """Return the results of ``compare_columns`` as a DataFrame."""
    schema = ", ".join(f"{name} string" for name in ColumnFinding._fields)
    return create_literal_df(
        df.sparkSession, compare_columns(df, types, required, exact), schema
    )


def _normalize_type_name(type_name: str) -> str:
    name = type_name.lower().replace(" ", "")
    return TYPE_ALIASES.get(name, name)
