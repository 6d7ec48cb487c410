"""Detect gaps in each symbol's bars using its exchange calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import not_null
from sparkmart.functions.times import dates_in_range, utc_date
from sparkmart.operators.lookups import join_lookup
from sparkmart.runtime.scratch import spill


def find_missing_trading_days(
    raw_stocks: DataFrame, tickers: DataFrame, exchange_calendar: DataFrame
) -> DataFrame:
    """Return the trading days with no bar between each listed symbol's first and last covered trading day.

    A bar covers the exchange-local day containing its timestamp, even if it has no price. Trading days come
    only from the calendar, so an outage is detected regardless of how many symbols it affects, and bars
    outside the calendar are ignored. Returns ``symbol``, ``exchange_code`` and ``trade_date``. A symbol
    listed on several exchanges gets the lowest ``exchange_code`` among those that traded that day.
    """
    missing_by_day = find_missing_trading_intervals(
        raw_stocks, tickers, exchange_calendar
    ).groupBy("symbol", "trade_date")
    return missing_by_day.agg(F.min("exchange_code").alias("exchange_code")).select(
        "symbol", "exchange_code", "trade_date"
    )


def find_missing_trading_intervals(
    raw_stocks: DataFrame, tickers: DataFrame, exchange_calendar: DataFrame
) -> DataFrame:
    """Return each symbol's missing trading days, one row per calendar interval (``day_start``, ``day_end``)."""
    start = F.col("day_start")
    end = F.col("day_end")
    bar_time = F.col("bar_time")
    trading_days = exchange_calendar.filter(
        (F.col("day_kind") == "trading") & not_null("trade_date") & (start < end)
    )
    sessions = spill(
        trading_days.select(
            "exchange_code", "trade_date", "day_start", "day_end"
        ).distinct()
    )
    listings = spill(tickers.select("symbol", "exchange_code").distinct())

    bars = join_lookup(
        raw_stocks.select("symbol", "bar_time"), listings, "symbol"
    ).withColumn("date", utc_date(bar_time))
    sessions_by_date = sessions.withColumn(
        "date", F.explode(dates_in_range(start, end))
    )
    session_bars = join_lookup(
        bars, sessions_by_date, ["exchange_code", "date"]
    ).filter((start <= bar_time) & (bar_time < end))
    covered_days = spill(session_bars.select("symbol", "trade_date").distinct())

    date_ranges = covered_days.groupBy("symbol").agg(
        F.min("trade_date").alias("first"), F.max("trade_date").alias("last")
    )
    expected_days = join_lookup(
        listings.join(date_ranges, "symbol"), sessions, "exchange_code"
    )
    expected_days = expected_days.filter(
        F.col("trade_date").between(F.col("first"), F.col("last"))
    ).drop("first", "last")
    return expected_days.join(covered_days, ["symbol", "trade_date"], "left_anti")
