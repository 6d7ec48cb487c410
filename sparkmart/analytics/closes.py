"""Daily price series per symbol.

Bars are first aggregated to one close per symbol and day. This limits each symbol to one row per calendar
day regardless of polling frequency, so windows can safely be partitioned by symbol alone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparkmart.functions.columns import not_null
from sparkmart.functions.times import month_start, utc_date
from sparkmart.operators.ranking import top_per_group


def compute_daily_closes(raw_stocks: DataFrame) -> DataFrame:
    """Return each symbol's last positive ``close_price`` per UTC ``price_date``, taking the highest on ties."""
    bars = raw_stocks.filter(
        not_null("symbol", "bar_time") & (F.col("close_price") > 0)
    )
    last_close = F.max(F.struct("bar_time", "close_price"))["close_price"]
    return bars.groupBy("symbol", utc_date("bar_time").alias("price_date")).agg(
        last_close.alias("close_price")
    )


def compute_daily_returns(closes: DataFrame) -> DataFrame:
    """Compute ``daily_return`` from the previous available close, dropping each symbol's first row."""
    return closes.select("symbol", "price_date", _daily_return()).filter(
        F.col("daily_return").isNotNull()
    )


def compute_price_trends(closes: DataFrame, window_size: int = 20) -> DataFrame:
    """Add the daily return, moving average (null until the window is full) and drawdown from the running peak."""
    moving_window = _symbol_date_window().rowsBetween(
        1 - window_size, Window.currentRow
    )
    cumulative_window = _symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_window_full = F.row_number().over(_symbol_date_window()) >= window_size
    return closes.select(
        "*",
        _daily_return(),
        F.when(is_window_full, F.avg("close_price").over(moving_window)).alias(
            f"average_{window_size}"
        ),
        (F.col("close_price") / F.max("close_price").over(cumulative_window) - 1).alias(
            "drawdown"
        ),
    )


def forward_fill_closes(
    closes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forward-fill each close until the symbol's next close, and add ``age_days``.

    Each close is exploded into its own date range, which avoids joining symbols to a calendar.
    """
    day_before_next = F.date_sub(F.lead("price_date").over(_symbol_date_window()), 1)
    fill_ranges = closes.select(
        "symbol",
        "close_price",
        F.col("price_date").alias("closed_on"),
        F.greatest("price_date", F.lit(start_date)).alias("first_day"),
        F.least(F.coalesce(day_before_next, "price_date"), F.lit(end_date)).alias(
            "last_day"
        ),
    )
    return (
        fill_ranges.filter(F.col("first_day") <= F.col("last_day"))
        .withColumn("price_date", F.explode(F.sequence("first_day", "last_day")))
        .select(
            "symbol",
            "price_date",
            "close_price",
            F.datediff("price_date", "closed_on").alias("age_days"),
        )
    )


def rank_monthly_top_movers(closes: DataFrame, limit: int = 10) -> DataFrame:
    """Rank each month's ``best`` and ``worst`` symbols by last/first close, among those with at least two closes."""
    monthly = closes.groupBy(
        month_start("price_date").alias("month_start"), "symbol"
    ).agg(
        F.count("*").alias("close_count"),
        F.min_by("close_price", "price_date").alias("first_close"),
        F.max_by("close_price", "price_date").alias("last_close"),
    )
    candidates = (
        monthly.filter(F.col("close_count") >= 2)
        .withColumn("growth", F.col("last_close") / F.col("first_close"))
        .withColumn("direction", F.explode(F.lit(["best", "worst"])))
    )
    growth_sort_key = F.when(F.col("direction") == "best", -F.col("growth")).otherwise(
        F.col("growth")
    )
    top_movers = top_per_group(
        candidates, ["month_start", "direction"], [growth_sort_key, "symbol"], limit
    )
    return top_movers.select(
        "month_start",
        "direction",
        "position",
        "symbol",
        "first_close",
        "last_close",
        "growth",
    )


def _symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("price_date")


def _daily_return() -> Column:
    return (
        F.col("close_price") / F.lag("close_price").over(_symbol_date_window()) - 1
    ).alias("daily_return")
