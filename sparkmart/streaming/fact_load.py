"""Streaming load of price deliveries into the fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.times import instant_key
from sparkmart.operators.lookups import fits_broadcast, join_lookup
from sparkmart.runtime.actions import run_concurrently
from sparkmart.runtime.scratch import spill
from sparkmart.streaming.deliveries import DeliveryJob


class FactLoad(DeliveryJob):
    """Writes each delivery exactly once, either to the fact table or to quarantine with a rejection reason.

    ``raw_companies`` is static: change it only between runs, after a clean shutdown.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        raw_companies: DataFrame,
        period: str = "day",
    ):
        super().__init__(spark, path, period)
        self._companies = spill(
            raw_companies.select("symbol", F.lit(True).alias("known")).distinct()
        )
        self._broadcast = fits_broadcast(self._companies)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        reason = (
            F.when(F.col("bar_time").isNull(), "no_time")
            .when(F.col("known").isNull(), "no_company")
            .when(F.col("close_price") < 0, "negative_price")
        )
        dimension_keys = F.col("symbol").alias("company_id"), instant_key(
            "bar_time"
        ).alias("datetime_id")
        tables = ["facts", "quarantine"]
        with self.first_deliveries(batch_df, batch_id, tables) as deduped_df:
            joined_df = join_lookup(
                deduped_df, self._companies, "symbol", "left", self._broadcast
            )
            valid_df = joined_df.filter(reason.isNull())
            facts_df = valid_df.select(
                "feed_id",
                *dimension_keys,
                F.col("close_price").alias("price"),
                "fetched_at",
            )
            rejected_df = joined_df.filter(reason.isNotNull()).select(
                *batch_df.columns, reason.alias("reason")
            )
            run_concurrently(
                self.spark,
                [
                    partial(self.record, *pair, batch_id)
                    for pair in zip(tables, [facts_df, rejected_df])
                ],
            )

    def result(self) -> DataFrame:
        return self.appended_table("facts").read().drop("fetched_at")

    def quarantined(self) -> DataFrame:
        """Return the rejected deliveries with all their original columns and the rejection ``reason``."""
        return self.appended_table("quarantine").read()
