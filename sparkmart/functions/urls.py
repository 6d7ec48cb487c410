"""URL component extraction. Logged URLs often lack a scheme or are malformed, so they are not validated."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmart.functions.columns import ColumnOrName, as_column

# Scheme prefixes to strip, in this order, before splitting a URL.
HOST_SCHEMES = ("android-app://", "http://", "https://")
PATH_SCHEMES = ("http://", "https://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host and port: the text between the scheme and the first ``/`` or ``?``."""
    return F.regexp_extract(_strip_schemes(url, HOST_SCHEMES), "^[^/?]*", 0)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path between the first ``/`` and the next ``?``; empty for a bare host."""
    return F.regexp_extract(_strip_schemes(url, PATH_SCHEMES), "/([^?]*)", 1)


def url_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the first value of query parameter ``name`` without URL-decoding; null if missing or empty."""
    return F.nullif(
        F.regexp_extract(url, f"[?&]{re.escape(name)}=([^&#]*)", 1), F.lit("")
    )


def _strip_schemes(url: ColumnOrName, schemes: tuple[str, ...]) -> Column:
    stripped = as_column(url)
    for scheme in schemes:
        stripped = F.replace(stripped, F.lit(scheme))
    return stripped
