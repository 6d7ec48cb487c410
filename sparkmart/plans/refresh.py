"""Incrementally refresh the fact table, time dimension and price report over a rolling window.

All three are partitioned by bar date. A run rewrites only the partitions with new deliveries and the one
containing the window start. Older partitions expire without being read.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.columns import as_constant
from sparkmart.functions.times import instant_key, to_naive_utc, period_label
from sparkmart.operators.lookups import join_lookup
from sparkmart.plans import models
from sparkmart.plans.ingest import Symbols, distinct_symbols, look_back
from sparkmart.runtime.actions import run_concurrently
from sparkmart.runtime.files import HadoopPath
from sparkmart.runtime.scratch import Scratch
from sparkmart.sources.listings import ManifestStore
from sparkmart.sources.providers import latest_deliveries
from sparkmart.sources.versioned import VersionedTable

_KEY_COLUMNS = ["company_id", "bar_time"]


class RollingMart:
    """The fact table, time dimension and price report under ``path``, with a log of completed runs.

    The period, watch list and symbols must stay the same between runs. Create a new mart to change them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: str = "3mo",
        watch_list: Mapping[str, str] = models.DEFAULT_WATCH_LIST,
    ):
        self.period, self.watch_list = period, watch_list
        self.dim_datetime = VersionedTable(spark, f"{path}/dim_datetime")
        self.report_prices_by_date = VersionedTable(
            spark, f"{path}/report_prices_by_date"
        )
        self._facts = VersionedTable(spark, f"{path}/fct_stock")
        self._runs = ManifestStore(HadoopPath(spark, path) / "runs")

    def facts(self) -> DataFrame:
        """Read the fact table. ``changed_on`` is the date of the last run that inserted the row or updated its price."""
        return self._facts.read().select(
            "company_id", "datetime_id", "price", "changed_on"
        )

    def refresh(self, price_feed: DataFrame, symbols: Symbols, as_of: datetime) -> None:
        """Upsert daily bars fetched between the last completed run and ``as_of``, and expire bars older than the window.

        An interrupted run can be safely retried. Repeating the latest completed run is a no-op.
        """
        as_of = to_naive_utc(as_of)
        last_run = self._runs.newest()
        in_fetch_range = F.col("fetched_at") < as_constant(as_of)
        if "as_of" in last_run:
            watermark = datetime.fromisoformat(last_run["as_of"])
            if as_of == watermark:
                return
            if as_of < watermark:
                raise ValueError(f"the mart is already current as of {watermark}")
            in_fetch_range &= F.col("fetched_at") >= as_constant(watermark)
        window_start = look_back(as_of, self.period)
        in_window = F.col("bar_time") >= as_constant(window_start)
        first_day = window_start.date().isoformat()

        def overwrite_partitions(
            table: VersionedTable, df: DataFrame, key_column: str
        ) -> None:
            expired = {day for day in table.partitions() if day < first_day}
            table.replace(
                affected_days | expired, df, F.left(key_column, F.lit(len(first_day)))
            )

        with Scratch() as scratch:
            new_bars = price_feed.filter(
                (F.col("bar_interval") == "1d") & in_fetch_range & in_window
            )
            requested_bars = join_lookup(
                new_bars,
                distinct_symbols(symbols),
                "symbol",
                "left_semi",
                scratch=scratch,
            )
            latest_bars = scratch.spill(
                latest_deliveries(requested_bars).select(
                    "symbol", "bar_time", "close_price"
                )
            )
            delivered_days = (
                latest_bars.select(period_label("bar_time", "day")).distinct().collect()
            )
            affected_days = {first_day, *(day for (day,) in delivered_days)}
            overwrite_partitions(
                self._facts,
                self._merged(latest_bars, affected_days, as_of).filter(in_window),
                "datetime_id",
            )
        facts = self._facts.read(affected_days)
        downstream_updates = [
            (self.dim_datetime, models.dim_datetime(facts), "datetime_id"),
            (
                self.report_prices_by_date,
                models.report_prices_by_date(facts, self.watch_list),
                "date",
            ),
        ]
        run_concurrently(
            facts.sparkSession,
            [partial(overwrite_partitions, *update) for update in downstream_updates],
        )
        self._runs.publish(last_run, as_of=as_of.isoformat())

    def _merged(
        self, latest_bars: DataFrame, days: set[str], as_of: datetime
    ) -> DataFrame:
        """Return the facts for ``days`` merged with ``latest_bars``, updating existing rows only if the price changed."""
        version = F.struct(
            F.col("close_price").alias("price"), F.lit(as_of.date()).alias("changed_on")
        )
        rows = latest_bars.select("symbol", "bar_time", version).toDF(
            *_KEY_COLUMNS, "version"
        )
        if self._facts.exists():
            existing = self._facts.read(days).select(
                *_KEY_COLUMNS, F.struct("price", "changed_on").alias("stored")
            )
            unchanged_version = F.when(
                F.col("stored.price").eqNullSafe(F.col("version.price")),
                F.col("stored"),
            )
            rows = rows.join(existing, _KEY_COLUMNS, "full").withColumn(
                "version", F.coalesce(unchanged_version, "version", "stored")
            )
        return rows.select(
            *_KEY_COLUMNS, instant_key("bar_time").alias("datetime_id"), "version.*"
        )
