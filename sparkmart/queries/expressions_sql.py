"""DuckDB SQL equivalents of the queries in ``expressions``."""

from sparkmart.functions.text import KEY_NULL_TEXT
from sparkmart.queries.shared_sql import instant_key, haversine_miles_sql, url_host


def _slugify_sql(expr: str) -> str:
    slug_expr = f"regexp_replace(regexp_replace(lower({expr}), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g')"
    return rf"regexp_replace({slug_expr}, '^([0-9])', '_\1')"


def _url_parameter_sql(name: str) -> str:
    return f"nullif(regexp_extract(url, '[?&]{name}=([^&#]*)', 1), '')"


_ELAPSED_MS = "list_sum([0, queue_ms, connect_ms, read_ms])::BIGINT"

SAFE_ADD_SQL = f"SELECT request_id, {_ELAPSED_MS} AS spent_ms FROM fetch_log"

SAFE_SUBTRACT_SQL = f"SELECT request_id, coalesce(budget_ms, 0) - {_ELAPSED_MS} AS left_ms FROM fetch_log"

SAFE_DIVIDE_SQL = """
SELECT *, CASE WHEN open_price <> 0 THEN close_price / open_price END AS close_to_open FROM raw_stocks
"""

WIDTH_BUCKET_SQL = """
SELECT CASE WHEN close_price IS NOT NULL THEN len([1 FOR edge IN range(10, 211, 10) IF edge <= close_price]) END
           AS bucket,
       count(*) AS bar_count, min(close_price) AS lowest_price, max(close_price) AS highest_price
FROM raw_stocks GROUP BY 1
"""

HAVERSINE_DISTANCE_SQL = f"""
SELECT *, {haversine_miles_sql("lat", "lon", "40", "(-100)")} AS distance_mi, distance_mi * 1.60934 AS distance_km
FROM raw_locals
"""

SURROGATE_KEY_SQL = f"""
SELECT symbol, bar_time,
       md5(coalesce(symbol, '{KEY_NULL_TEXT}') || '-' || coalesce(instant, '{KEY_NULL_TEXT}')) AS bar_key,
       md5(concat(symbol, '-', instant)) AS legacy_key
FROM (SELECT *, {instant_key("bar_time")} AS instant FROM raw_stocks)
"""

SLUGIFY_SQL = f"""
SELECT symbol, short_name, industry, {_slugify_sql("short_name")} AS name_slug, {_slugify_sql("industry")} AS industry_slug
FROM raw_companies
"""

URL_HOST_SQL = f"SELECT request_id, {url_host('url')} AS host FROM fetch_log"

URL_PATH_SQL = """
SELECT request_id, string_split(if(slash = 0, '', substr(bare, slash + 1)), '?')[1] AS path
FROM (
    SELECT request_id, replace(replace(url, 'http://', ''), 'https://', '') AS bare, strpos(bare, '/') AS slash
    FROM fetch_log
)
"""

URL_PARAMETER_SQL = f"""
SELECT request_id, {_url_parameter_sql("period")} AS period_value, {_url_parameter_sql("interval")} AS interval_value
FROM fetch_log
"""
