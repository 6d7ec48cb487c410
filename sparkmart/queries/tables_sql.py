"""DuckDB reference SQL for the queries in ``tables``."""

UNION_RELATIONS_SQL = """
SELECT 'raw_stocks' AS source_relation, * FROM raw_stocks WHERE close_price > 0
UNION ALL BY NAME
SELECT 'price_feed' AS source_relation,
       * EXCLUDE (feed_id, request_id, fetched_at) REPLACE (volume::VARCHAR AS volume)
FROM price_feed WHERE close_price > 0
"""

CONCAT_FRAMES_SQL = (
    "SELECT * FROM raw_stocks UNION ALL BY NAME SELECT * FROM price_feed"
)

DEDUPLICATE_SQL = """
SELECT DISTINCT ON (symbol, bar_interval, bar_time) * FROM price_feed ORDER BY fetched_at DESC, feed_id DESC
"""

SELECT_EXCEPT_SQL = """
SELECT symbol AS src_symbol_v1, bar_interval AS src_bar_interval_v1, bar_time AS src_bar_time_v1,
       open_price AS src_open_price_v1, high_price AS src_high_price_v1, low_price AS src_low_price_v1,
       close_price AS src_close_price_v1, volume AS src_volume_v1
FROM price_feed
"""

BLANK_TO_NULL_SQL = """
SELECT nullif(short_name, '') AS short_name, nullif(city, '') AS city, nullif(state, '') AS state,
       nullif(zip, '') AS zip, nullif(country, '') AS country, nullif(industry, '') AS industry,
       enterprise_value, nullif(symbol, '') AS symbol
FROM raw_companies
"""

WITH_SCALAR_SQL = """
SELECT *, bar_time > loaded_until AS is_new
FROM (
    SELECT feed_id, bar_time, (SELECT max(bar_time) FROM raw_stocks) AS loaded_until,
           (SELECT coalesce(max(started_at), '2020-01-01') FROM fetch_log WHERE http_status = 403) AS last_refused_at
    FROM price_feed
)
"""

GENERATE_SERIES_SQL = "SELECT row_number() OVER () AS generated_number FROM raw_stocks"

DATE_SPINE_SQL = """
WITH starts AS (
    SELECT datepart, TIMESTAMP '2024-10-31' + (n || ' ' || datepart)::INTERVAL AS period_start
    FROM (SELECT n, unnest(['hour', 'day', 'month']) AS datepart FROM range(24 * 366) AS offsets (n))
    WHERE period_start < '2025-07-01'
), periods AS (
    SELECT *, lead(period_start, 1, '2025-07-01') OVER (PARTITION BY datepart ORDER BY period_start) AS period_end
    FROM starts
)
SELECT datepart, period_start, count(bar_time) AS bar_count
FROM periods LEFT JOIN raw_stocks ON bar_time >= period_start AND bar_time < period_end
GROUP BY ALL
"""

PIVOT_REQUEST_STATUSES_SQL = """
SELECT symbol,
       count(*) FILTER (http_status = 200) AS status_200, count(*) FILTER (http_status = 404) AS status_404,
       count(*) FILTER (http_status = 429) AS status_429, count(*) FILTER (http_status = 500) AS status_500,
       count(*) FILTER (http_status = 503) AS status_503,
       max(read_ms) FILTER (http_status = 200) AS slowest_200, max(read_ms) FILTER (http_status = 429) AS slowest_429
FROM fetch_log GROUP BY symbol
"""

UNPIVOT_BAR_FIELDS_SQL = """
SELECT feed_id, symbol, bar_time,
       unnest(['open_price', 'high_price', 'low_price', 'close_price', 'volume']) AS field_name,
       unnest([open_price, high_price, low_price, close_price, volume::DOUBLE]) AS value
FROM price_feed
"""

COLUMN_VALUES_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, symbol NULLS FIRST))::INTEGER AS position,
       symbol AS value, count(*) AS row_count
FROM raw_stocks WHERE close_price IS NOT NULL GROUP BY symbol QUALIFY position <= 50
"""

GROUP_BY_FIRST_SQL = """
SELECT symbol, bar_interval, count(*) AS row_count, count(DISTINCT bar_time) AS time_count,
       min(low_price) AS lowest_price, max(high_price) AS highest_price, sum(volume)::BIGINT AS total_volume
FROM price_feed GROUP BY 1, 2
"""
