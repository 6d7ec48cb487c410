"""Maintenance jobs that initialise a table at ``path`` and incrementally update it from the feeds."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.columns import as_constant
from sparkmart.operators import concat_frames
from sparkmart.plans import price_table
from sparkmart.plans.ingest import listed_symbols
from sparkmart.plans.profile_history import (
    merge_profile_snapshots,
    read_history,
    with_arrival_times,
)
from sparkmart.plans.progress import Progress
from sparkmart.plans.refresh import RollingMart
from sparkmart.plans.repair import repair_gaps
from sparkmart.queries.settings import WATCH_LIST
from sparkmart.runtime.scratch import Scratch, create_scratch_folder
from sparkmart.sources.folder import read_table, read_tables
from sparkmart.sources.layouts import PRICES
from sparkmart.sources.providers import PriceFeedProvider
from sparkmart.sources.versioned import VersionedTable
from sparkmart.sources.warehouse import Warehouse

BACKFILL_MONTHS = ("2025-04", "2025-05", "2025-06")
FIRST_HISTORY_RUN = datetime(2025, 4, 1)
ARRIVAL_DEADLINES = (datetime(2025, 1, 1), datetime(2025, 4, 1))
REFRESH_RUNS = (datetime(2025, 6, 22), datetime(2025, 6, 29), datetime(2025, 7, 6))


def upsert_price_bars(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the deduplicated raw prices, upsert the price feed, and return each row with its merge action."""
    stocks_df, feed_df = read_tables(
        spark, data_dir, "raw_stocks", "price_feed"
    ).values()
    table = VersionedTable(spark, path or create_scratch_folder(spark, "prices"))
    price_table.overwrite_prices(table, price_table.deduplicate_bars(stocks_df))
    return price_table.upsert_deliveries(table, feed_df)


def backfill_price_months(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the raw prices and backfill three months from the feed, stopping after the first and then resuming."""
    stocks_df, feed_df = read_tables(
        spark, data_dir, "raw_stocks", "price_feed"
    ).values()
    path = path or create_scratch_folder(spark, "prices")
    table = VersionedTable(spark, path)
    price_table.overwrite_prices(table, stocks_df)
    backfill = partial(price_table.backfill_months, table, feed_df, BACKFILL_MONTHS)
    backfill(Progress(spark, path, "backfill"), stop_after=BACKFILL_MONTHS[0])
    backfill(Progress(spark, path, "backfill", resume=True))
    return table.read().select(
        price_table.bar_month().alias("bar_month"), *PRICES.columns
    )


def company_profile_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 profile history from snapshots fetched before April 2025, then merge the later ones."""
    snapshots = read_table(spark, data_dir, "profile_feed")
    table = VersionedTable(
        spark, path or create_scratch_folder(spark, "profile_history")
    )
    in_first_run = F.col("fetched_at") < as_constant(FIRST_HISTORY_RUN)
    merge_profile_snapshots(table, snapshots.filter(in_first_run))
    merge_profile_snapshots(table, snapshots.filter(~in_first_run))
    return read_history(table)


def profile_history_late_answers(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Merge profile snapshots in three runs, batched by arrival time, and return the history after each run."""
    table = VersionedTable(
        spark, path or create_scratch_folder(spark, "profile_history")
    )
    arrival_run_no = 1 + sum(
        (F.col("arrived_at") >= as_constant(cutoff)).cast("int")
        for cutoff in ARRIVAL_DEADLINES
    )
    history_dfs = []
    with Scratch() as scratch:
        snapshots = scratch.spill(
            with_arrival_times(
                **read_tables(spark, data_dir, "profile_feed", "profile_arrivals")
            )
        )
        for run_no in range(1, len(ARRIVAL_DEADLINES) + 2):
            merge_profile_snapshots(table, snapshots.filter(arrival_run_no == run_no))
            history_dfs.append(
                read_history(table).select(F.lit(run_no).alias("run_no"), "*")
            )
    return concat_frames(history_dfs)


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Run three weekly refreshes of a rolling three-month window of all equities, and return the fact table."""
    tickers_df, feed_df = read_tables(spark, data_dir, "tickers", "price_feed").values()
    mart = RollingMart(
        spark,
        path or create_scratch_folder(spark, "rolling_mart"),
        watch_list=WATCH_LIST,
    )
    for as_of in REFRESH_RUNS:
        mart.refresh(feed_df, listed_symbols(tickers_df, "equity"), as_of)
    return mart.facts()


def repair_price_gaps(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Seed the price table if absent, backfill missing trading days from the feed, and return each gap's status."""
    table_names = "raw_stocks", "tickers", "exchange_calendar", "price_feed"
    stocks_df, tickers_df, calendar_df, feed_df = read_tables(
        spark, data_dir, *table_names
    ).values()
    warehouse = warehouse or Warehouse.scratch(spark)
    table = VersionedTable(spark, f"{warehouse.location}/prices")
    if not table.exists():
        price_table.append_bars(table, stocks_df)
    return repair_gaps(
        table, PriceFeedProvider(feed_df), tickers_df, calendar_df, warehouse
    )
