"""Column expressions. All use Spark's built-in functions and run inside the JVM."""

from sparkmart.functions.arithmetic import (
    safe_add,
    safe_divide,
    safe_subtract,
    width_bucket,
)
from sparkmart.functions.geo import haversine_distance
from sparkmart.functions.text import slugify, surrogate_key
from sparkmart.functions.times import instant_key, to_utc
from sparkmart.functions.urls import url_host, url_parameter, url_path

__all__ = [
    "haversine_distance",
    "instant_key",
    "safe_add",
    "safe_divide",
    "safe_subtract",
    "slugify",
    "surrogate_key",
    "to_utc",
    "url_host",
    "url_parameter",
    "url_path",
    "width_bucket",
]
