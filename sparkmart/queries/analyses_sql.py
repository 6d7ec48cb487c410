"""DuckDB reference SQL for the exact (non-approximate) queries in ``analyses``."""

from sparkmart.queries.settings import WATCHED_SYMBOLS
from sparkmart.queries.shared_sql import (
    MISSING_SPANS_SQL,
    PARSED_ANSWERS_SQL,
    haversine_miles_sql,
    url_host,
)

_CLOSES = """
SELECT DISTINCT ON (symbol, price_date) symbol, bar_time::DATE AS price_date, close_price
FROM raw_stocks WHERE symbol IS NOT NULL AND bar_time IS NOT NULL AND close_price > 0
ORDER BY bar_time DESC, close_price DESC
"""

_RETURNS = f"""
SELECT symbol, price_date,
       close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY price_date) - 1 AS daily_return
FROM ({_CLOSES}) QUALIFY daily_return IS NOT NULL
"""

_OFFICES = """
SELECT DISTINCT ON (symbol) * FROM raw_locals
WHERE symbol IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 ORDER BY lat, lon
"""

PRICES_WITH_VALUATION_ASOF_SQL = f"""
WITH valuations AS (
    SELECT symbol, fetched_at AS valued_at, arg_max(enterprise_value, profile_id) AS valuation,
           lead(fetched_at, 1, 'infinity') OVER (PARTITION BY symbol ORDER BY fetched_at) AS replaced_at
    FROM ({PARSED_ANSWERS_SQL}) WHERE enterprise_value IS NOT NULL GROUP BY symbol, fetched_at
)
SELECT bars.symbol, bar_time, close_price, valuation, valued_at
FROM raw_stocks AS bars
LEFT JOIN valuations ON bars.symbol = valuations.symbol AND bar_time >= valued_at AND bar_time < replaced_at
"""

DAILY_CLOSE_FILLED_SQL = f"""
WITH closes AS ({_CLOSES}), calendar AS (
    SELECT symbol, unnest(generate_series(greatest(min(price_date), DATE '2024-11-01'),
                                          least(max(price_date), DATE '2025-06-30'), INTERVAL 1 DAY))::DATE AS day
    FROM closes GROUP BY symbol
)
SELECT calendar.symbol, day AS price_date, close_price, (day - closes.price_date)::INTEGER AS age_days
FROM calendar ASOF JOIN closes ON calendar.symbol = closes.symbol AND day >= closes.price_date
"""

PRICE_TRENDS_SQL = f"""
SELECT *, close_price / lag(close_price) OVER so_far - 1 AS daily_return,
       CASE WHEN count(*) OVER recent = 20 THEN avg(close_price) OVER recent END AS average_20,
       close_price / max(close_price) OVER so_far - 1 AS drawdown
FROM ({_CLOSES})
WINDOW so_far AS (PARTITION BY symbol ORDER BY price_date),
       recent AS (PARTITION BY symbol ORDER BY price_date ROWS 19 PRECEDING)
"""

MONTHLY_TOP_MOVERS_SQL = f"""
WITH monthly AS (
    SELECT date_trunc('month', price_date)::DATE AS month_start, symbol,
           arg_min(close_price, price_date) AS first_close, arg_max(close_price, price_date) AS last_close,
           last_close / first_close AS growth
    FROM ({_CLOSES}) GROUP BY 1, 2 HAVING count(*) >= 2
), ranked AS (
    SELECT 'best' AS direction, row_number() OVER (PARTITION BY month_start ORDER BY growth DESC, symbol) AS n, *
    FROM monthly
    UNION ALL SELECT 'worst', row_number() OVER (PARTITION BY month_start ORDER BY growth, symbol), * FROM monthly
)
SELECT month_start, direction, n::INTEGER AS position, symbol, first_close, last_close, growth
FROM ranked WHERE n <= 10
"""

PRICE_SPIKE_OUTLIERS_SQL = """
SELECT symbol, bar_time, close_price, median(close_price) OVER (PARTITION BY symbol) AS median_price
FROM raw_stocks WHERE symbol IS NOT NULL AND close_price > 0
QUALIFY close_price NOT BETWEEN median_price / 4 AND median_price * 4
"""

INDUSTRY_PRICE_INDEX_SQL = f"""
SELECT industry, price_date, count(*) AS symbol_count, median(daily_return) AS median_return,
       100 * product(1 + median_return) OVER (PARTITION BY industry ORDER BY price_date) AS index_level
FROM ({_RETURNS})
JOIN (SELECT symbol, min(industry) AS industry FROM raw_companies WHERE industry <> '' GROUP BY 1) USING (symbol)
GROUP BY industry, price_date
"""

WATCHLIST_CORRELATIONS_SQL = f"""
WITH returns AS ({_RETURNS})
SELECT watched.symbol AS watched_symbol, other.symbol, count(*) AS day_count,
       CASE WHEN count(DISTINCT watched.daily_return) > 1 AND count(DISTINCT other.daily_return) > 1
            THEN corr(watched.daily_return, other.daily_return) END AS correlation
FROM returns AS watched JOIN returns AS other USING (price_date)
WHERE watched.symbol IN {WATCHED_SYMBOLS} AND watched.symbol <> other.symbol
GROUP BY 1, 2 HAVING day_count >= 20
"""

MARKET_BETA_FIT_SQL = f"""
SELECT symbol, count(*) AS day_count,
       CASE WHEN count(DISTINCT market) > 1 THEN covar_pop(daily_return, market) / var_pop(market) END AS beta,
       avg(daily_return) - beta * avg(market) AS alpha
FROM (SELECT *, median(daily_return) OVER (PARTITION BY price_date) AS market FROM ({_RETURNS}))
GROUP BY symbol HAVING day_count >= 20
"""

VALUATION_ROLLUP_SQL = """
SELECT CASE grouping(country, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       country, industry, count(*) AS company_count, sum(enterprise_value)::DECIMAL(38, 0) AS total_valuation,
       first(symbol ORDER BY enterprise_value DESC, symbol) FILTER (enterprise_value IS NOT NULL) AS top_symbol
FROM (
    SELECT DISTINCT ON (symbol) * FROM raw_companies WHERE symbol IS NOT NULL
    ORDER BY enterprise_value DESC NULLS LAST, country NULLS LAST, industry NULLS LAST
)
GROUP BY ROLLUP (country, industry)
"""

NEARBY_COMPANY_PAIRS_SQL = f"""
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b,
       {haversine_miles_sql("a.lat", "a.lon", "b.lat", "b.lon")} * 1.60934 AS distance_km
FROM ({_OFFICES}) AS a JOIN ({_OFFICES}) AS b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02
WHERE a.symbol < b.symbol AND distance_km <= 2
"""

COMPANY_LOCATION_CLUSTERS_SQL = f"""
WITH RECURSIVE pairs AS ({NEARBY_COMPANY_PAIRS_SQL}),
links AS (SELECT symbol_a AS symbol, symbol_b AS neighbour FROM pairs UNION SELECT symbol_b, symbol_a FROM pairs),
reached (symbol, origin) AS (
    SELECT symbol, symbol FROM ({_OFFICES}) WHERE symbol NOT IN (SELECT symbol_b FROM pairs)
    UNION SELECT neighbour, origin FROM reached JOIN links USING (symbol) WHERE origin < neighbour
)
SELECT symbol, min(origin) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reached GROUP BY symbol
"""

RESOLVE_SYMBOL_RENAMES_SQL = """
WITH RECURSIVE renames AS (
    SELECT symbol AS name, min(renamed_to) AS successor FROM tickers WHERE renamed_to IS NOT NULL GROUP BY symbol
), walks (symbol, name, visited) AS (
    SELECT DISTINCT symbol, symbol, []::VARCHAR[] FROM tickers
    UNION ALL
    SELECT symbol, successor, list_append(visited, name) FROM walks JOIN renames USING (name)
    WHERE NOT list_contains(visited, name)
)
SELECT symbol, max(name) FILTER (successor IS NULL) AS current_symbol,
       max(len(visited)) FILTER (successor IS NULL) AS rename_count, current_symbol IS NULL AS is_looping
FROM walks LEFT JOIN renames USING (name) GROUP BY symbol
"""

FETCH_RECONCILIATION_SQL = f"""
SELECT *, bars_landed / nullif(bars_sent, 0) AS landed_share
FROM (
    SELECT started_at::DATE AS request_date, {url_host("url")} AS host, count(*) AS request_count,
           count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_count,
           coalesce(sum(bars_sent), 0)::BIGINT AS bars_sent, coalesce(sum(landed), 0)::BIGINT AS bars_landed
    FROM fetch_log
    LEFT JOIN (SELECT request_id, count(DISTINCT feed_id) AS landed FROM price_feed GROUP BY 1) USING (request_id)
    GROUP BY 1, 2
)
"""

UNFETCHED_WINDOWS_SQL = """
WITH requests AS (FROM fetch_log WHERE symbol IS NOT NULL AND window_start < window_end),
bounds AS (SELECT DISTINCT symbol, unnest([window_start, window_end]) AS opens FROM requests),
pieces AS (SELECT *, lead(opens) OVER (PARTITION BY symbol ORDER BY opens) AS closes FROM bounds),
lacking AS (
    SELECT symbol, opens, closes, lag(closes) OVER (PARTITION BY symbol ORDER BY opens) AS previous
    FROM pieces JOIN requests USING (symbol) WHERE window_start <= opens AND closes <= window_end
    GROUP BY symbol, opens, closes HAVING count(*) FILTER (http_status = 200) = 0
)
SELECT symbol, min(opens) AS window_start, max(closes) AS window_end
FROM (SELECT *, count(*) FILTER (previous < opens) OVER (PARTITION BY symbol ORDER BY opens) AS span FROM lacking)
GROUP BY symbol, span
"""

MISSING_TRADING_DAYS_SQL = f"""
SELECT symbol, min(exchange_code) AS exchange_code, trade_date FROM ({MISSING_SPANS_SQL}) GROUP BY symbol, trade_date
"""
