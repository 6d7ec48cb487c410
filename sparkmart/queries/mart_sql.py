"""DuckDB reference SQL for the queries in ``mart``."""

from sparkmart.queries.shared_sql import instant_key, price_report_sql

DIM_COMPANY_SQL = """
SELECT DISTINCT symbol AS company_id, short_name AS company_name, zip, country, industry, enterprise_value AS valuation
FROM raw_companies WHERE symbol IS NOT NULL
"""

DIM_LOCALS_SQL = "SELECT DISTINCT symbol AS company_id, lat, lon AS long FROM raw_locals WHERE symbol IS NOT NULL"

DIM_DATETIME_SQL = f"""
SELECT {instant_key("bar_time")} AS datetime_id, date_trunc('second', bar_time) AS datetime,
       strftime(bar_time, '%d') AS day, strftime(bar_time, '%m') AS month, strftime(bar_time, '%Y') AS year,
       strftime(bar_time, '%H') AS hour, strftime(bar_time, '%M') AS minute, dayofweek(bar_time) + 1 AS weekday
FROM raw_stocks WHERE bar_time IS NOT NULL GROUP BY bar_time
"""

FCT_STOCK_SQL = f"""
SELECT company_id, {instant_key("bar_time")} AS datetime_id, close_price AS price
FROM raw_stocks JOIN ({DIM_COMPANY_SQL}) ON symbol = company_id WHERE bar_time IS NOT NULL
"""

REPORT_TOP_COMPANIES_SQL = f"""
FROM (SELECT company_id, company_name, valuation FROM ({DIM_COMPANY_SQL})) AS report (symbol, name, value)
ORDER BY value DESC NULLS LAST
"""

REPORT_COMPANIES_LOCALIZATION_SQL = f"""
FROM ({REPORT_TOP_COMPANIES_SQL}) JOIN ({DIM_LOCALS_SQL}) AS positions (symbol, latitud, longitud) USING (symbol)
"""

REPORT_PRICES_BY_DATE_SQL = price_report_sql(FCT_STOCK_SQL)

SOURCE_GATE_SQL = """
WITH required (table_name, column_name, expected_type) AS (
    VALUES ('raw_stocks', 'bar_time', 'timestamp'), ('raw_stocks', 'open_price', 'double'),
           ('raw_stocks', 'close_price', 'double'), ('raw_stocks', 'symbol', 'string'),
           ('raw_companies', 'enterprise_value', 'bigint')
    UNION ALL
    SELECT 'raw_companies', unnest(['short_name', 'city', 'state', 'zip', 'country', 'industry', 'symbol']),
           'string'
), stored AS (
    SELECT table_name, lower(column_name) AS column_name,
           replace(lower(data_type), 'varchar', 'string') AS actual_type
    FROM information_schema.columns
)
SELECT *, CASE WHEN expected_type = actual_type THEN 'pass' ELSE 'fail' END AS status
FROM required LEFT JOIN stored USING (table_name, column_name)
"""

TRANSFORM_GATE_SQL = f"""
WITH companies AS ({DIM_COMPANY_SQL}), positions AS ({DIM_LOCALS_SQL}), instants AS ({DIM_DATETIME_SQL}),
facts AS ({FCT_STOCK_SQL}),
outcomes (table_name, check_name, column_name, measured) AS (
    SELECT unnest(['dim_company', 'dim_locals', 'dim_datetime', 'fct_stock']), 'schema', '*', 0
    UNION ALL SELECT 'dim_company', 'duplicate_count', 'company_id', count(*)
        FROM (SELECT 1 FROM companies GROUP BY company_id HAVING count(company_id) > 1)
    UNION ALL SELECT 'dim_locals', 'duplicate_count', 'company_id', count(*)
        FROM (SELECT 1 FROM positions GROUP BY company_id HAVING count(company_id) > 1)
    UNION ALL SELECT 'dim_datetime', 'duplicate_count', 'datetime_id', count(*)
        FROM (SELECT 1 FROM instants GROUP BY datetime_id HAVING count(datetime_id) > 1)
    UNION ALL SELECT 'dim_company', 'missing_count', 'company_id', count(*) - count(company_id) FROM companies
    UNION ALL SELECT 'dim_locals', 'missing_count', 'company_id', count(*) - count(company_id) FROM positions
    UNION ALL SELECT 'dim_locals', 'missing_count', 'lat', count(*) - count(lat) FROM positions
    UNION ALL SELECT 'dim_locals', 'missing_count', 'long', count(*) - count(long) FROM positions
    UNION ALL SELECT 'dim_datetime', 'missing_count', 'datetime_id', count(*) - count(datetime_id) FROM instants
    UNION ALL SELECT 'fct_stock', 'missing_count', 'company_id', count(*) - count(company_id) FROM facts
    UNION ALL SELECT 'dim_datetime', 'invalid_count', 'weekday', count(*) FROM instants WHERE weekday > 6
    UNION ALL SELECT 'fct_stock', 'failed_rows', 'price', count(*) FROM facts WHERE price < 0
)
SELECT *, CASE measured WHEN 0 THEN 'pass' ELSE 'fail' END AS status FROM outcomes
"""

REPORT_GATE_SQL = f"""
WITH ranking AS ({REPORT_TOP_COMPANIES_SQL}), places AS ({REPORT_COMPANIES_LOCALIZATION_SQL}),
prices AS ({REPORT_PRICES_BY_DATE_SQL}),
nulls (table_name, column_name, measured) AS (
    SELECT 'report_top_companies', 'symbol', count(*) - count(symbol) FROM ranking
    UNION ALL SELECT 'report_companies_localization', 'symbol', count(*) - count(symbol) FROM places
    UNION ALL SELECT 'report_companies_localization', 'value', count(*) - count(value) FROM places
    UNION ALL SELECT 'report_companies_localization', 'latitud', count(*) - count(latitud) FROM places
    UNION ALL SELECT 'report_companies_localization', 'longitud', count(*) - count(longitud) FROM places
    UNION ALL SELECT 'report_prices_by_date', 'date', count(*) - count(date) FROM prices
)
SELECT table_name, 'missing_count' AS check_name, column_name, measured, if(measured > 0, 'fail', 'pass') AS status
FROM nulls
UNION ALL SELECT 'report_top_companies', 'min', 'value', min(value), if(min(value) <= 0, 'fail', 'pass')
FROM ranking
"""

GATED_MART_BUILD_SQL = f"""
WITH models (stage, table_name, size) AS (
    SELECT 'transform', 'dim_company', count(*) FROM ({DIM_COMPANY_SQL})
    UNION ALL SELECT 'transform', 'dim_locals', count(*) FROM ({DIM_LOCALS_SQL})
    UNION ALL SELECT 'transform', 'dim_datetime', count(*) FROM ({DIM_DATETIME_SQL})
    UNION ALL SELECT 'transform', 'fct_stock', count(*) FROM ({FCT_STOCK_SQL})
    UNION ALL SELECT 'report', 'report_top_companies', count(*) FROM ({REPORT_TOP_COMPANIES_SQL})
    UNION ALL SELECT 'report', 'report_companies_localization', count(*) FROM ({REPORT_COMPANIES_LOCALIZATION_SQL})
    UNION ALL SELECT 'report', 'report_prices_by_date', count(*) FROM ({REPORT_PRICES_BY_DATE_SQL})
), screened AS (
    SELECT *, EXISTS (FROM ({SOURCE_GATE_SQL}) WHERE status = 'fail')
              OR stage = 'report' AND EXISTS (FROM ({TRANSFORM_GATE_SQL}) WHERE status = 'fail') AS blocked
    FROM models
)
SELECT stage, table_name, if(blocked, 'blocked', 'written') AS status, if(blocked, NULL, size) AS row_count
FROM screened
"""

QUARANTINE_AND_PUBLISH_SQL = f"""
WITH profiles AS (SELECT company_id AS symbol, count(*) AS versions FROM ({DIM_COMPANY_SQL}) GROUP BY ALL),
positions AS (SELECT company_id AS symbol, count(lat + long) AS versions FROM ({DIM_LOCALS_SQL}) GROUP BY ALL),
outcomes (table_name, outcome) AS (
    SELECT 'raw_companies', CASE WHEN symbol IS NULL THEN 'no_symbol' WHEN versions > 1 THEN 'conflict' END
    FROM raw_companies LEFT JOIN profiles USING (symbol)
    UNION ALL
    SELECT 'raw_locals', CASE WHEN symbol IS NULL THEN 'no_symbol' WHEN lat + lon IS NULL THEN 'no_position'
                              WHEN versions > 1 THEN 'conflict' END
    FROM raw_locals LEFT JOIN positions USING (symbol)
    UNION ALL
    SELECT 'raw_stocks', CASE WHEN symbol IS NULL THEN 'no_symbol' WHEN bar_time IS NULL THEN 'no_time'
                              WHEN dayname(bar_time) = 'Saturday' THEN 'saturday'
                              WHEN close_price < 0 THEN 'negative_price'
                              WHEN versions IS DISTINCT FROM 1 THEN 'no_company' END
    FROM raw_stocks LEFT JOIN profiles USING (symbol)
)
SELECT table_name, coalesce(outcome, 'kept') AS outcome, count(*) AS row_count FROM outcomes GROUP BY 1, 2
"""

GATE_FAILURE_AUDIT_SQL = f"""
WITH companies AS ({DIM_COMPANY_SQL}), positions AS ({DIM_LOCALS_SQL}), failures AS (
    SELECT ['dim_company', 'duplicate_count', 'company_id'] AS tag, * FROM companies
        QUALIFY count(*) OVER (PARTITION BY company_id) > 1
    UNION ALL BY NAME SELECT ['dim_locals', 'duplicate_count', 'company_id'] AS tag, * FROM positions
        QUALIFY count(*) OVER (PARTITION BY company_id) > 1
    UNION ALL BY NAME SELECT ['dim_locals', 'missing_count', 'lat'] AS tag, * FROM positions WHERE lat IS NULL
    UNION ALL BY NAME SELECT ['dim_locals', 'missing_count', 'long'] AS tag, * FROM positions WHERE long IS NULL
    UNION ALL BY NAME SELECT ['dim_datetime', 'invalid_count', 'weekday'] AS tag, * FROM ({DIM_DATETIME_SQL})
        WHERE weekday > 6
    UNION ALL BY NAME SELECT ['fct_stock', 'failed_rows', 'price'] AS tag, * FROM ({FCT_STOCK_SQL}) WHERE price < 0
)
SELECT tag[1] AS table_name, tag[2] AS check_name, tag[3] AS column_name, company_id, company_name, zip, country,
       industry, valuation, lat, long, datetime_id, weekday, price
FROM failures
"""

MODEL_FROM_SQL_RULES_SQL = """
SELECT symbol, bar_time::DATE AS price_date, feed_id, close_price,
       (high_price - low_price) / nullif((high_price + low_price) / 2, 0) AS range_share,
       CASE WHEN (volume > 0) IS NOT TRUE THEN 'skipped'
            WHEN close_price < coalesce(low_price, open_price) THEN 'fail'
            WHEN close_price > coalesce(high_price, open_price) THEN 'fail' ELSE 'pass' END AS range_status
FROM price_feed WHERE symbol IS NOT NULL AND bar_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY bar_time DESC, fetched_at DESC, feed_id DESC) = 1
"""
