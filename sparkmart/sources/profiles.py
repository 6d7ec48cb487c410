"""Parsing and deduplication of the provider's JSON company profile responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.json_members import parse_json_object, get_typed_member
from sparkmart.operators.projections import with_computed_once
from sparkmart.operators.ranking import deduplicate
from sparkmart.sources.layouts import BUSINESS_SUMMARY, PROFILE_FIELDS

_FIELDS = {field.column: field for field in (*PROFILE_FIELDS, BUSINESS_SUMMARY)}


def parse_responses(profile_feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the payload with the requested columns, dropping rows whose payload is not a valid JSON object.

    Fields that are missing, null or of the wrong type become null.
    """
    fields = [_FIELDS[column] for column in columns]
    parsed_df = with_computed_once(
        profile_feed, "answer", parse_json_object("payload", [f.label for f in fields])
    )
    field_exprs = {
        f.column: get_typed_member(F.col("answer")[f.label], f.type) for f in fields
    }
    return (
        parsed_df.filter(F.col("answer").isNotNull())
        .withColumns(field_exprs)
        .drop("payload", "answer")
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each symbol, breaking ties by the highest ``profile_id``."""
    return deduplicate(
        responses, "symbol", [F.desc("fetched_at"), F.desc("profile_id")]
    )
