"""DuckDB SQL equivalents of the queries in ``loads``."""

from sparkmart.queries.shared_sql import (
    PARSED_ANSWERS_SQL,
    instant_key,
    latest_deliveries_sql,
    price_report_sql,
)


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def _parse_double_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def _time(expr: str) -> str:
    pattern = (
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?[+-]\d\d:[0-5]\d"
    )
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        THEN make_timestamp(epoch_us(try_cast({expr} AS TIMESTAMPTZ))) END"""


# ISO-8859-1 maps each byte to the code point of the same value, so lines can be decoded byte by byte.
_SPLIT_LINES = """
SELECT dataset, file_name, line_no,
       [nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
FROM (
    SELECT *, coalesce(array_to_string(
        [chr(('0x' || pair)::INTEGER) FOR pair IN regexp_extract_all(hex(line_bytes), '..')], ''), '') AS line
    FROM staged_lines
)
WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
"""

_EQUITY_BARS = latest_deliveries_sql("""
    bar_interval = '1d' AND bar_time >= '2025-04-01' AND bar_time < '2025-07-01'
    AND symbol IN (SELECT symbol FROM tickers WHERE asset_class = 'equity')
""")

_FUTURE_BARS = latest_deliveries_sql("""
    bar_interval = '1d' AND bar_time >= '2025-06-23' AND bar_time < '2025-06-28'
    AND symbol IN (SELECT symbol FROM tickers WHERE asset_class = 'future')
""")

FETCH_PRICE_HISTORY_SQL = (
    f"SELECT bar_time, open_price, close_price, symbol FROM ({_EQUITY_BARS})"
)

FETCH_COMPANY_PROFILES_SQL = f"""
SELECT short_name, city, state, zip, country, industry, enterprise_value, symbol
FROM (SELECT DISTINCT symbol FROM tickers WHERE asset_class = 'equity')
LEFT JOIN ({PARSED_ANSWERS_SQL}) USING (symbol)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, profile_id DESC) = 1
"""

FUTURES_DATABASE_LOAD_SQL = f"SELECT bar_time AS date, close_price AS close, symbol AS simbolo FROM ({_FUTURE_BARS})"

STAGE_RAW_CSV_SQL = """
SELECT 'prices' AS dataset, nullif(symbol, '') AS symbol, bar_time, open_price, close_price FROM raw_stocks
UNION ALL BY NAME
SELECT 'companies' AS dataset, nullif(symbol, '') AS symbol, nullif(short_name, '') AS short_name,
       nullif(city, '') AS city, nullif(state, '') AS state, nullif(zip, '') AS zip,
       nullif(country, '') AS country, nullif(industry, '') AS industry, enterprise_value
FROM raw_companies
"""

LOAD_PRICES_CSV_SQL = f"""
SELECT {_time("f[1]")} AS bar_time, {_parse_double_sql("f[2]")} AS open_price, {_parse_double_sql("f[3]")} AS close_price,
       f[4] AS symbol
FROM ({_SPLIT_LINES})
WHERE dataset = 'prices' AND line_no > 1 AND len(f) = 4 AND (f[1] IS NULL) = (bar_time IS NULL)
  AND (f[2] IS NULL) = (open_price IS NULL) AND (f[3] IS NULL) = (close_price IS NULL)
"""

LOAD_COMPANIES_CSV_SQL = f"""
SELECT f[1] AS short_name, f[2] AS city, f[3] AS state, f[4] AS zip, f[5] AS country, f[6] AS industry,
       {_parse_integer_sql("f[7]")} AS enterprise_value, f[8] AS symbol
FROM ({_SPLIT_LINES})
WHERE dataset = 'companies' AND line_no > 1 AND len(f) = 8 AND (f[7] IS NULL) = (enterprise_value IS NULL)
"""

LOAD_LOCALS_CSV_SQL = f"""
SELECT f[1] AS symbol, {_parse_double_sql("f[2]")} AS lat, {_parse_double_sql("f[3]")} AS lon
FROM ({_SPLIT_LINES})
WHERE dataset = 'locals' AND line_no > 1 AND len(f) = 3
  AND (f[2] IS NULL) = (lat IS NULL) AND (f[3] IS NULL) = (lon IS NULL)
"""

INFER_STAGED_SCHEMAS_SQL = f"""
WITH cells AS (
    SELECT file_name, line_no, len(f) AS width, generate_subscripts(f, 1)::INTEGER AS position, unnest(f) AS cell
    FROM ({_SPLIT_LINES})
)
SELECT file_name, position, header.cell AS column_name, count(record.cell) AS filled_count,
       CASE count(record.cell)
           WHEN 0 THEN 'string'
           WHEN count({_parse_integer_sql("record.cell")}) THEN 'bigint'
           WHEN count({_parse_double_sql("record.cell")}) THEN 'double'
           WHEN count({_time("record.cell")}) THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type
FROM (FROM cells WHERE line_no = 1) AS header
LEFT JOIN (FROM cells WHERE line_no <> 1) AS record USING (file_name, width, position)
GROUP BY file_name, position, header.cell
"""

MARKET_DATA_LOAD_RESUME_SQL = f"""
SELECT symbol AS company_id, {instant_key("bar_time")} AS datetime_id, close_price AS price FROM ({_EQUITY_BARS})
"""

MARKET_DATA_FULL_LOAD_SQL = f"""
WITH positions AS (SELECT DISTINCT * FROM ({LOAD_LOCALS_CSV_SQL}) WHERE symbol IS NOT NULL)
SELECT * FROM ({price_report_sql(MARKET_DATA_LOAD_RESUME_SQL)})
WHERE NOT EXISTS (FROM ({_EQUITY_BARS}) WHERE close_price < 0 OR dayname(bar_time) = 'Saturday')
  AND NOT EXISTS (FROM positions WHERE lat IS NULL OR lon IS NULL)
  AND (SELECT count(*) = count(DISTINCT symbol) FROM positions)
"""
