"""Streaming job that tracks the latest price for each symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.functions.columns import not_null
from sparkmart.operators.ranking import deduplicate
from sparkmart.streaming.job import StreamJob


class LatestPrices(StreamJob):
    """Maintains one row per symbol. A revision replaces its bar; an older bar never replaces a newer one.

    Nearly every batch updates symbols across the whole table, so the job uses merge-on-read: each batch writes
    only its own latest prices, and reads deduplicate them. The table is compacted every ``compact_every`` batches.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 16):
        super().__init__(spark, path)
        self.compact_every = compact_every

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(not_null("symbol", "bar_time", "close_price"))
        return valid_df.select(
            "symbol", "bar_time", "close_price", "fetched_at", "feed_id"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions = self.merged_table("prices").partitions()
        to_compact = partitions if len(partitions) >= self.compact_every else []
        self.merge(
            "prices",
            to_compact,
            batch_df,
            _get_latest_prices,
            F.lit(batch_id),
            batch_id,
        )

    def result(self) -> DataFrame:
        return _get_latest_prices(self.merged_table("prices").read())


def _get_latest_prices(prices: DataFrame) -> DataFrame:
    return deduplicate(
        prices, "symbol", [F.desc("bar_time"), F.desc("fetched_at"), F.desc("feed_id")]
    )
