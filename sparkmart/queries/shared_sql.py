"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from sparkmart.queries.settings import WATCH_LIST


def instant_key(timestamp: str) -> str:
    return rf"(regexp_replace(strftime({timestamp}, '%Y-%m-%d %H:%M:%S.%f'), '\.?0{{0,6}}$', '') || '+00')"


def url_host(url: str) -> str:
    without_scheme = f"replace(replace(replace({url}, 'android-app://', ''), 'http://', ''), 'https://', '')"
    return f"string_split(string_split({without_scheme}, '/')[1], '?')[1]"


def haversine_miles_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""(CASE WHEN {lat1} + {lon1} + {lat2} + {lon2} IS NOT NULL THEN 2 * 3961 * asin(sqrt(greatest(0, least(1,
        sin(radians({lat2} - {lat1}) / 2) ** 2
        + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2)))) END)"""


def price_report_sql(fact_sql: str) -> str:
    columns = [
        f"max(price) FILTER (company_id = '{symbol}') AS {label}"
        for symbol, label in WATCH_LIST.items()
    ]
    return f"SELECT datetime_id AS date, {', '.join(columns)} FROM ({fact_sql}) GROUP BY datetime_id"


def latest_deliveries_sql(condition: str) -> str:
    return f"""
    SELECT * FROM price_feed WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY fetched_at DESC, feed_id DESC) = 1
    """


def _json_string_field_sql(name: str) -> str:
    return f"CASE WHEN json_type(answer, '$.{name}') = 'VARCHAR' THEN answer ->> '$.{name}' END"


PARSED_ANSWERS_SQL = f"""
SELECT profile_id, symbol, fetched_at,
       {_json_string_field_sql("shortName")} AS short_name,
       {_json_string_field_sql("city")} AS city,
       {_json_string_field_sql("state")} AS state,
       {_json_string_field_sql("zip")} AS zip,
       {_json_string_field_sql("country")} AS country,
       {_json_string_field_sql("industry")} AS industry,
       CASE WHEN json_type(answer, '$.enterpriseValue') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(answer ->> '$.enterpriseValue' AS BIGINT) END AS enterprise_value
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS answer FROM profile_feed)
WHERE json_type(answer) = 'OBJECT'
"""

MISSING_SPANS_SQL = """
WITH due AS (
    SELECT DISTINCT symbol, exchange_code, trade_date, day_start, day_end
    FROM tickers JOIN exchange_calendar USING (exchange_code) WHERE day_kind = 'trading' AND day_start < day_end
), covered AS (
    SELECT DISTINCT symbol, trade_date
    FROM due JOIN raw_stocks USING (symbol) WHERE bar_time >= day_start AND bar_time < day_end
), lives AS (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date FROM covered GROUP BY symbol)
SELECT due.* FROM due JOIN lives USING (symbol) ANTI JOIN covered USING (symbol, trade_date)
WHERE trade_date BETWEEN first_date AND last_date
"""
