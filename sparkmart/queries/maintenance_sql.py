"""DuckDB SQL equivalents of the queries in ``maintenance``."""

from sparkmart.queries.shared_sql import (
    MISSING_SPANS_SQL,
    PARSED_ANSWERS_SQL,
    instant_key,
    latest_deliveries_sql,
)

_NON_NULL_KEY_FILTER = "symbol IS NOT NULL AND bar_time IS NOT NULL"
_BACKFILL_FILTER = "bar_time >= '2025-04-01' AND bar_time < '2025-07-01'"

UPSERT_PRICE_BARS_SQL = f"""
WITH stored AS (
    SELECT DISTINCT ON (symbol, bar_time) *, true AS present FROM raw_stocks WHERE {_NON_NULL_KEY_FILTER}
    ORDER BY close_price DESC NULLS LAST, open_price DESC NULLS LAST
), changes AS ({latest_deliveries_sql(_NON_NULL_KEY_FILTER)})
SELECT bar_time,
       if(feed_id IS NULL, stored.open_price, changes.open_price) AS open_price,
       if(feed_id IS NULL, stored.close_price, changes.close_price) AS close_price,
       symbol,
       CASE WHEN present IS NULL THEN 'inserted'
            WHEN feed_id IS NULL THEN 'unchanged'
            WHEN stored.open_price IS DISTINCT FROM changes.open_price THEN 'updated'
            WHEN stored.close_price IS DISTINCT FROM changes.close_price THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM stored FULL JOIN changes USING (symbol, bar_time)
"""

BACKFILL_PRICE_MONTHS_SQL = f"""
SELECT strftime(bar_time, '%Y-%m') AS bar_month, bar_time, open_price, close_price, symbol
FROM (
    (FROM raw_stocks WHERE {_NON_NULL_KEY_FILTER} AND NOT ({_BACKFILL_FILTER}))
    UNION ALL BY NAME ({latest_deliveries_sql(f"{_NON_NULL_KEY_FILTER} AND {_BACKFILL_FILTER}")})
)
"""


def _profile_history_sql(condition: str) -> str:
    return f"""
    WITH answers AS (
        SELECT DISTINCT ON (symbol, fetched_at) *, json_array(short_name, zip, industry, enterprise_value) AS profile
        FROM ({PARSED_ANSWERS_SQL}) AS parsed WHERE {condition} ORDER BY profile_id DESC
    ), changes AS (
        FROM answers QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY symbol ORDER BY fetched_at)
    )
    SELECT symbol, (row_number() OVER w)::INTEGER AS version_no, short_name, zip, industry, enterprise_value,
           fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
    FROM changes WINDOW w AS (PARTITION BY symbol ORDER BY fetched_at)
    """


def _facts_as_of_sql(as_of: str) -> str:
    return latest_deliveries_sql(f"""
        bar_interval = '1d' AND fetched_at < '{as_of}' AND bar_time >= DATE '{as_of}' - INTERVAL 3 MONTHS
        AND symbol IN (SELECT symbol FROM tickers WHERE asset_class = 'equity')
    """)


COMPANY_PROFILE_HISTORY_SQL = _profile_history_sql("true")

_ARRIVAL_TIME = "coalesce((SELECT min(arrived_at) FROM profile_arrivals WHERE profile_id = parsed.profile_id), fetched_at)"

PROFILE_HISTORY_LATE_ANSWERS_SQL = f"""
SELECT 1 AS run_no, * FROM ({_profile_history_sql(f"{_ARRIVAL_TIME} < '2025-01-01'")})
UNION ALL SELECT 2, * FROM ({_profile_history_sql(f"{_ARRIVAL_TIME} < '2025-04-01'")})
UNION ALL SELECT 3, * FROM ({COMPANY_PROFILE_HISTORY_SQL})
"""

INCREMENTAL_MART_REFRESH_SQL = f"""
SELECT symbol AS company_id, {instant_key("bar_time")} AS datetime_id, c.close_price AS price,
       CASE WHEN b.feed_id IS NULL OR b.close_price IS DISTINCT FROM c.close_price THEN DATE '2025-07-06'
            WHEN a.feed_id IS NULL OR a.close_price IS DISTINCT FROM b.close_price THEN DATE '2025-06-29'
            ELSE DATE '2025-06-22' END AS changed_on
FROM ({_facts_as_of_sql("2025-07-06")}) AS c
LEFT JOIN ({_facts_as_of_sql("2025-06-29")}) AS b USING (symbol, bar_time)
LEFT JOIN ({_facts_as_of_sql("2025-06-22")}) AS a USING (symbol, bar_time)
"""

REPAIR_PRICE_GAPS_SQL = f"""
SELECT holes.symbol, trade_date, if(feed_id IS NULL, 'unavailable', 'filled') AS status,
       bar_time, open_price, close_price
FROM ({MISSING_SPANS_SQL}) AS holes LEFT JOIN (FROM price_feed WHERE bar_interval = '1d') AS feed
  ON feed.symbol = holes.symbol AND bar_time >= day_start AND bar_time < day_end
QUALIFY row_number() OVER (
    PARTITION BY holes.symbol, trade_date ORDER BY bar_time DESC NULLS LAST, fetched_at DESC, feed_id DESC
) = 1
"""
