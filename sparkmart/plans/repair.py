"""Backfill trading days that are missing from a stored price table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.analytics.calendars import find_missing_trading_intervals
from sparkmart.functions.columns import not_null
from sparkmart.operators.ranking import deduplicate
from sparkmart.plans.price_table import MERGE_KEYS, append_bars
from sparkmart.runtime.scratch import Scratch
from sparkmart.sources.layouts import PRICES
from sparkmart.sources.providers import PriceProvider
from sparkmart.sources.versioned import VersionedTable
from sparkmart.sources.warehouse import Warehouse

UNAVAILABLE_TABLE = "unavailable_days"

_GAP_KEY_COLUMNS = ["symbol", "trade_date"]


def repair_gaps(
    table: VersionedTable,
    provider: PriceProvider,
    tickers: DataFrame,
    calendar: DataFrame,
    side_output: Warehouse,
) -> DataFrame:
    """Append the latest daily bar for each missing trading day, and report each as ``filled`` or ``unavailable``.

    Only missing days are requested, and prices are never imputed. The ``unavailable_days`` table is overwritten
    with the days the provider has no data for. Existing rows are never modified, and the repair is idempotent.
    """
    with Scratch() as scratch:
        missing_intervals = scratch.spill(
            find_missing_trading_intervals(table.read(), tickers, calendar)
        )
        requests = (
            missing_intervals.select("symbol", "day_start", "day_end")
            .toDF("symbol", "start", "end")
            .distinct()
        )
        responses = provider.price_spans(requests, "1d", ["open_price", "close_price"])
        responses = responses.withColumnsRenamed(
            {"start": "day_start", "end": "day_end"}
        )
        candidates = missing_intervals.join(
            responses, ["symbol", "day_start", "day_end"], "left"
        )
        gaps = scratch.keep(
            scratch.spill(
                deduplicate(candidates, _GAP_KEY_COLUMNS, F.desc_nulls_last("bar_time"))
            )
        )
    stored = append_bars(
        table, gaps.filter(not_null("bar_time")).select(*PRICES.columns).distinct()
    )
    unavailable = side_output.replace(
        UNAVAILABLE_TABLE, gaps.filter(F.isnull("bar_time")).select(*_GAP_KEY_COLUMNS)
    )
    filled = gaps.select(*_GAP_KEY_COLUMNS, "bar_time").join(stored, MERGE_KEYS)
    filled = filled.select(
        *_GAP_KEY_COLUMNS,
        F.lit("filled").alias("status"),
        "bar_time",
        "open_price",
        "close_price",
    )
    return filled.unionByName(
        unavailable.withColumn("status", F.lit("unavailable")), allowMissingColumns=True
    )
