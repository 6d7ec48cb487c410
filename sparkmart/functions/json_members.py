"""Strict parsing of top-level JSON object members, without type coercion."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from sparkmart.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Reading values as strings makes "5" and 5 indistinguishable, so insert a marker after each opening quote first.
_STRING_PATTERN = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRING_MARKER = "_"

# Random field name, so that the input cannot spoof the wrapper object.
_SENTINEL = uuid.uuid4().hex


def parse_json_object(text: ColumnOrName, members: Iterable[str]) -> Column:
    """Parse ``members`` into a struct for ``get_typed_member``; null unless the text is one well-formed object."""
    members = list(members)
    fields = StructType(
        [
            StructField(name, StringType())
            for name in (_SENTINEL, *(_STRING_MARKER + name for name in members))
        ]
    )
    schema = StructType().add(_SENTINEL, ArrayType(fields)).add("fault", "string")
    marked = F.regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1')
    # Spark ignores trailing content after a complete value. Wrapping it in an array makes that a syntax error.
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), marked, F.lit(f',{{"{_SENTINEL}":1}}]}}')
    )

    def unwrap_object(parsed: Column) -> Column:
        value = F.get(parsed[_SENTINEL], 0)
        terminator = F.get(parsed[_SENTINEL], 1)
        well_formed = (
            parsed["fault"].isNull()
            & value.isNotNull()
            & terminator[_SENTINEL].isNotNull()
        )
        return F.when(
            well_formed,
            F.struct(*[value[_STRING_MARKER + name].alias(name) for name in members]),
        )

    # Bind the result through transform so the JSON is parsed once, however often it is referenced.
    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_object
    )[0]


def get_typed_member(member: Column, type_name: str) -> Column:
    """Return a ``parse_json_object`` member as ``string`` or ``bigint``, or null if its JSON type does not match."""
    if type_name == "string":
        return F.when(
            member.startswith(_STRING_MARKER),
            F.substr(member, F.lit(len(_STRING_MARKER) + 1)),
        )
    return F.when(member.rlike(r"\A-?\d+\z"), member.try_cast(type_name))
