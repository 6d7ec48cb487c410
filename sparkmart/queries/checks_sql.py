"""DuckDB SQL equivalents of the queries in ``checks``."""

from sparkmart.queries.mart_sql import FCT_STOCK_SQL
from sparkmart.sources.layouts import LAYOUTS, PRICES


def _check_result_sql(
    table: str,
    check_name: str,
    column: str,
    metric_sql: str,
    fail_condition: str = "> 0",
) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{check_name}' AS check_name, '{column}' AS column_name, measured,
           if(measured {fail_condition}, 'fail', 'pass') AS status
    FROM (SELECT ({metric_sql}) AS measured)
    """


def _duplicate_count_sql(table: str, column: str, condition: str = "true") -> str:
    duplicates_sql = f"SELECT 1 FROM {table} WHERE {condition} GROUP BY {column} HAVING count({column}) > 1"
    return f"SELECT count(*) FROM ({duplicates_sql})"


def _column_profile_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS missing_count, count(*) FILTER ({column}::VARCHAR = '') AS empty_count,
           count(DISTINCT {column}) AS distinct_count, ({_duplicate_count_sql(table, column)}) AS duplicate_count
    FROM {table}
    """


CHECK_SUITE_THRESHOLDS_SQL = f"""
WITH outcomes (table_name, check_name, failures) AS (
    SELECT 'raw_stocks', 'close_missing', count(symbol) FROM raw_stocks WHERE close_price IS NULL
    UNION ALL SELECT 'raw_stocks', 'symbol_unknown', count(symbol)
        FROM raw_stocks ANTI JOIN raw_companies USING (symbol)
    UNION ALL SELECT 'raw_companies', 'symbol_duplicate', ({_duplicate_count_sql("raw_companies", "symbol")})
    UNION ALL SELECT 'raw_locals', 'lat_invalid', count(*) FROM raw_locals WHERE abs(lat) > 90
    UNION ALL SELECT 'price_feed', 'delivery_duplicate',
        ({_duplicate_count_sql("price_feed", "feed_id", "bar_interval = 'live'")})
    UNION ALL SELECT 'price_feed', 'volume_negative', count(*) FROM price_feed WHERE volume < 0
)
SELECT *, CASE WHEN failures > 100 THEN 'fail' WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status
FROM outcomes
"""

CHECK_MISSING_COUNT_SQL = " UNION ALL ".join(
    _check_result_sql(
        "raw_stocks",
        "missing_count",
        column,
        f"SELECT count(*) FROM raw_stocks WHERE {column} IS NULL",
    )
    for column in PRICES.columns
)

CHECK_DUPLICATE_COUNT_SQL = " UNION ALL ".join(
    _check_result_sql(table, "duplicate_count", key, _duplicate_count_sql(table, key))
    for table, key in [
        ("raw_companies", "symbol"),
        ("raw_locals", "symbol"),
        ("tickers", "symbol"),
        ("price_feed", "feed_id"),
    ]
)

CHECK_INVALID_COUNT_SQL = " UNION ALL ".join(
    _check_result_sql(
        table,
        "invalid_count",
        column,
        f"SELECT count(*) FROM {table} WHERE {invalid_condition}",
    )
    for table, column, invalid_condition in [
        ("raw_locals", "lat", "abs(lat) > 90"),
        ("raw_locals", "lon", "abs(lon) > 180"),
        ("raw_stocks", "close_price", "close_price < 0"),
    ]
)

CHECK_MIN_SQL = " UNION ALL ".join(
    _check_result_sql(
        table, "min", column, f"SELECT min({column}) FROM {table}", "<= 0"
    )
    for table, column in [
        ("raw_companies", "enterprise_value"),
        ("price_feed", "volume"),
    ]
)

CHECK_SCHEMA_SQL = """
WITH expected (column_name, expected_type) AS (
    VALUES ('feed_id', 'bigint'), ('symbol', 'string'), ('bar_time', 'timestamp'), ('open_price', 'double'),
           ('close_price', 'double'), ('adj_close', 'double'), ('volume', 'int'), ('fetched_at', 'date')
), stored AS (
    SELECT lower(column_name) AS column_name, replace(lower(column_type), 'varchar', 'string') AS actual_type
    FROM (DESCRIBE price_feed)
)
SELECT *, CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'unexpected'
               WHEN expected_type <> actual_type THEN 'wrong_type' ELSE 'ok' END AS status
FROM expected FULL JOIN stored USING (column_name)
"""

CHECK_ACCEPTED_RANGE_SQL = (
    "SELECT * FROM price_feed WHERE close_price NOT BETWEEN low_price AND high_price"
)

CHECK_EXPRESSION_IS_TRUE_SQL = (
    "SELECT * FROM raw_stocks WHERE abs(close_price - open_price) > open_price / 4"
)

CHECK_ACCEPTED_VALUES_SQL = """
SELECT bar_interval AS value_field, count(*) AS row_count
FROM price_feed WHERE bar_interval NOT IN ('1d', 'live') GROUP BY ALL
"""

CHECK_NOT_ACCEPTED_VALUES_SQL = """
SELECT unnest(['Unknown', 'N/A', 'None', '']) AS value_field INTERSECT SELECT country FROM raw_companies
"""

CHECK_NOT_EMPTY_STRING_SQL = """
SELECT symbol, city, length(city) = 0 AS fails_untrimmed FROM raw_companies WHERE regexp_full_match(city, ' *')
"""

CHECK_FAILED_ROWS_SQL = (
    f"SELECT * EXCLUDE (datetime_id) FROM ({FCT_STOCK_SQL}) WHERE price < 0"
)

CHECK_AT_LEAST_ONE_SQL = """
SELECT symbol, count(*) AS row_count FROM price_feed GROUP BY symbol HAVING bool_and(volume IS NULL)
"""

CHECK_NOT_CONSTANT_SQL = """
SELECT symbol, any_value(close_price) AS constant_price
FROM raw_stocks GROUP BY symbol HAVING count(DISTINCT close_price) = 1
"""

CHECK_NOT_NULL_PROPORTION_SQL = """
SELECT symbol, count(close_price) / count(*) AS not_null_proportion
FROM raw_stocks GROUP BY symbol HAVING 20 * count(close_price) < 19 * count(*)
"""

CHECK_RECENCY_SQL = """
SELECT symbol, max(bar_time) AS most_recent, TIMESTAMP '2025-06-27 12:00:00' AS threshold,
       most_recent < '2025-06-27' AS stale_by_date
FROM price_feed GROUP BY symbol HAVING most_recent < threshold
"""

CHECK_UNIQUE_COMBINATION_SQL = """
SELECT symbol, bar_time, count(*) AS row_count FROM raw_stocks GROUP BY ALL HAVING row_count > 1
"""

CHECK_SEQUENTIAL_VALUES_SQL = """
SELECT symbol, bar_time, lag(bar_time) OVER (PARTITION BY symbol ORDER BY bar_time) AS previous_bar_time
FROM raw_stocks WHERE bar_time IS NOT NULL QUALIFY bar_time - previous_bar_time <> INTERVAL 24 HOURS
"""

CHECK_SEQUENTIAL_IDS_SQL = """
SELECT feed_id, lag(feed_id) OVER (ORDER BY feed_id) AS previous_feed_id
FROM price_feed QUALIFY feed_id::HUGEINT - previous_feed_id <> 1
"""

CHECK_MUTUALLY_EXCLUSIVE_RANGES_SQL = """
SELECT symbol, window_start AS lower_bound, window_end AS upper_bound, lead(window_start) OVER w AS next_lower_bound
FROM fetch_log WHERE http_status = 200
WINDOW w AS (PARTITION BY symbol ORDER BY window_start NULLS FIRST, window_end NULLS FIRST, request_id)
QUALIFY (lower_bound < upper_bound AND (lead(request_id) OVER w IS NULL OR upper_bound = next_lower_bound))
    IS NOT TRUE
"""

CHECK_REQUEST_OVERLAPS_SQL = """
SELECT started_at AS lower_bound, finished_at AS upper_bound,
       lead(started_at) OVER (ORDER BY started_at, finished_at NULLS FIRST) AS next_lower_bound
FROM fetch_log QUALIFY upper_bound IS NULL OR upper_bound < lower_bound OR upper_bound > next_lower_bound
"""

CHECK_RELATIONSHIPS_WHERE_SQL = """
SELECT symbol AS id
FROM raw_stocks ANTI JOIN (FROM raw_companies WHERE enterprise_value > 0) USING (symbol)
WHERE symbol IS NOT NULL AND close_price IS NOT NULL
"""

CHECK_EQUALITY_SQL = """
WITH delivered AS (SELECT bar_time, open_price, close_price, symbol FROM price_feed)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM raw_stocks EXCEPT FROM delivered)
UNION ALL SELECT 'b_minus_a', * FROM (FROM delivered EXCEPT FROM raw_stocks)
"""

CHECK_CARDINALITY_EQUALITY_SQL = """
WITH profiles AS (SELECT symbol, count(*) AS num_rows FROM raw_companies GROUP BY symbol),
positions AS (SELECT symbol, count(*) AS num_rows FROM raw_locals GROUP BY symbol)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM profiles EXCEPT FROM positions)
UNION ALL SELECT 'b_minus_a', * FROM (FROM positions EXCEPT FROM profiles)
"""

CHECK_EQUAL_ROWCOUNT_SQL = """
WITH loaded AS (
    SELECT symbol, date_trunc('month', bar_time)::DATE AS month_start, count(*) AS n FROM raw_stocks GROUP BY ALL
), delivered AS (
    SELECT symbol, date_trunc('month', bar_time)::DATE AS month_start, count(*) AS n FROM price_feed GROUP BY ALL
)
SELECT coalesce(loaded.symbol, delivered.symbol) AS symbol,
       coalesce(loaded.month_start, delivered.month_start) AS month_start,
       coalesce(loaded.n, 0) AS count_a, coalesce(delivered.n, 0) AS count_b, abs(count_a - count_b) AS diff_count
FROM loaded FULL JOIN delivered
  ON loaded.symbol IS NOT DISTINCT FROM delivered.symbol
 AND loaded.month_start IS NOT DISTINCT FROM delivered.month_start
"""

CHECK_FEWER_ROWS_THAN_SQL = f"""
SELECT symbol, sum(count_b)::BIGINT AS count_our_model, sum(count_a)::BIGINT AS count_comparison_model,
       if(count_our_model = count_comparison_model, 1, greatest(count_our_model - count_comparison_model, 0))
           AS row_count_delta
FROM ({CHECK_EQUAL_ROWCOUNT_SQL}) GROUP BY symbol
"""

RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(layout.table, column)
    for layout in LAYOUTS.values()
    for column in layout.columns
)
