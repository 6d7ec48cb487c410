"""Strict CSV field parsing.

Spark's CSV reader repairs stray quotes and accepts ``NaN``, ``1d`` or ``1,204.5`` as numbers. Loads that
must quarantine such lines validate the fields with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.functions.times import to_utc

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_TIMESTAMP_TZ_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?[+-]\d\d:\d\d\z"
)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Returns null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Unquote a field from ``split_fields``. Empty fields, quoted or not, become null."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_value(text: Column, type_name: str) -> Column:
    """Parse text as a ``string``, ``bigint``, finite ``double`` or UTC ``timestamp``. Returns null if invalid.

    Timestamps must include a UTC offset, as in ``2025-06-16 00:00:00-04:00``.
    """
    if type_name == "string":
        return text
    if type_name == "bigint":
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
    if type_name == "double":
        number = text.try_cast("double")
        return F.when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    if type_name in ("timestamp", "timestamp_ntz"):
        return F.when(
            text.rlike(_TIMESTAMP_TZ_PATTERN), to_utc(text.try_cast("timestamp_ltz"))
        )
    raise ValueError(f"CSV fields cannot be read as {type_name}")
