"""Incremental updates to the stored price table, which is partitioned by month."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import not_null
from sparkmart.functions.times import add_months, in_time_range, period_label
from sparkmart.operators.ranking import deduplicate
from sparkmart.plans.progress import Progress
from sparkmart.sources.layouts import PRICES
from sparkmart.sources.providers import latest_deliveries
from sparkmart.sources.versioned import VersionedTable

MERGE_KEYS = ["symbol", "bar_time"]


def bar_month() -> Column:
    return period_label("bar_time", "month")


def deduplicate_bars(raw_stocks: DataFrame) -> DataFrame:
    """Deduplicate bars by merge key, keeping the highest close and breaking ties by the highest open."""
    return deduplicate(
        raw_stocks, MERGE_KEYS, [F.desc("close_price"), F.desc("open_price")]
    )


def overwrite_prices(table: VersionedTable, bars: DataFrame) -> None:
    """Overwrite the whole table with the bars that have a non-null symbol and timestamp."""
    table.replace(
        table.partitions(),
        bars.filter(not_null(*MERGE_KEYS)).select(*PRICES.columns, _unchanged_action()),
        bar_month(),
    )


def append_bars(table: VersionedTable, bars: DataFrame) -> DataFrame:
    """Append bars as is, including duplicates and nulls, and return all rows in the affected partitions."""
    month = F.coalesce(bar_month(), F.lit("undated"))
    months = {label for (label,) in bars.select(month).distinct().collect()}
    rows = bars.select(*PRICES.columns, F.lit("inserted").alias("merge_action"))
    if table.exists():
        rows = rows.union(
            table.read(months).select(*PRICES.columns, _unchanged_action())
        )
    table.replace(months, rows, month)
    return table.read(months)


def upsert_deliveries(table: VersionedTable, price_feed: DataFrame) -> DataFrame:
    """Upsert the latest delivery of each bar and return the full merged table.

    Only month partitions with deliveries are rewritten, and they are committed atomically.
    ``merge_action`` records whether this merge ``inserted`` or ``updated`` a row, or left it ``unchanged``.
    """
    deliveries = price_feed.filter(not_null(*MERGE_KEYS))
    months = {month for (month,) in deliveries.select(bar_month()).distinct().collect()}
    prices = F.struct("open_price", "close_price")
    existing = table.read(months).select(*MERGE_KEYS, prices.alias("stored"))
    updates = latest_deliveries(deliveries, MERGE_KEYS).select(
        *MERGE_KEYS, prices.alias("delivered")
    )
    action = F.when(F.col("stored").isNull(), "inserted").when(
        F.col("stored") != F.col("delivered"), "updated"
    )
    merged = existing.join(updates, MERGE_KEYS, "full").withColumn(
        "prices", F.coalesce("delivered", "stored")
    )
    rows = merged.select(
        "bar_time",
        "prices.*",
        "symbol",
        action.otherwise("unchanged").alias("merge_action"),
    )
    table.replace(months, rows, bar_month())

    unaffected_rows = table.read(set(table.partitions()) - months).select(
        *PRICES.columns, _unchanged_action()
    )
    return table.read(months).unionByName(unaffected_rows)


def backfill_months(
    table: VersionedTable,
    price_feed: DataFrame,
    months: Sequence[str],
    progress: Progress,
    stop_after: str | None = None,
) -> None:
    """Sequentially overwrite month partitions, such as ``2025-04``, with the feed's latest deliveries.

    Each completed month is checkpointed in ``progress`` and skipped on resume, whether the run failed or
    stopped at ``stop_after``. A month with no deliveries ends up empty. Files in all other partitions
    are left untouched.
    """
    month_starts = {month: datetime.strptime(month, "%Y-%m") for month in months}
    for month, start in month_starts.items():
        progress.run({month: partial(_replace_month, table, price_feed, start)})
        if month == stop_after:
            return
    progress.complete()


def _replace_month(
    table: VersionedTable, price_feed: DataFrame, start: datetime
) -> None:
    in_month = in_time_range("bar_time", start, add_months(start, 1))
    bars = latest_deliveries(
        price_feed.filter(not_null(*MERGE_KEYS)).filter(in_month), MERGE_KEYS
    )
    month = f"{start:%Y-%m}"
    table.replace(
        [month], bars.select(*PRICES.columns, _unchanged_action()), F.lit(month)
    )


def _unchanged_action() -> Column:
    return F.lit("unchanged").alias("merge_action")
