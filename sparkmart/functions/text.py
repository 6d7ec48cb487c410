"""Surrogate key and slug generation."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.functions.columns import ColumnOrName, as_column, as_list

# The separator and null placeholder must match those used to hash keys already stored in warehouses.
KEY_SEPARATOR = "-"
KEY_NULL_TEXT = "_dbt_utils_surrogate_key_null_"

# (pattern, replacement) pairs, applied in order to lowercase text.
SLUG_RULES = (("[ -]+", "_"), ("[^a-z0-9_]+", ""), ("^(?=[0-9])", "_"))


def surrogate_key(
    columns: Sequence[ColumnOrName], nulls_as_empty: bool = False
) -> Column:
    """Return the MD5 hash of the columns cast to strings. The result is never null.

    ``nulls_as_empty`` reproduces legacy keys, which treat nulls as empty strings. Pass timestamps
    through ``instant_key`` first, so that the key does not depend on the session time zone.
    """
    null_placeholder = F.lit("" if nulls_as_empty else KEY_NULL_TEXT)
    fields = [
        F.coalesce(as_column(column).cast("string"), null_placeholder)
        for column in as_list(columns)
    ]
    if not fields:
        raise ValueError("a key needs at least one column")
    return F.md5(F.concat_ws(KEY_SEPARATOR, *fields))


def slugify(text: ColumnOrName) -> Column:
    """Text as a safe identifier: ``3D Grain & Seed`` becomes ``_3d_grain__seed``."""
    slug = F.lower(text)
    for pattern, replacement in SLUG_RULES:
        slug = F.regexp_replace(slug, pattern, replacement)
    return slug


def slugify_name(name: str) -> str:
    """Apply the ``slugify`` rules to a generated column name."""
    slug = name.lower()
    for pattern, replacement in SLUG_RULES:
        slug = re.sub(pattern, replacement, slug)
    return slug
