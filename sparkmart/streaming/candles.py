"""Hourly OHLCV candles aggregated from intraday bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.times import period_label, period_start
from sparkmart.streaming.deliveries import IntradayJob


class HourlyCandles(IntradayJob):
    """Maintains one candle per symbol and hour.

    Each bar becomes a single-bar candle, and candles for the same hour are merged, so a late bar updates
    the stored candle incrementally without rereading the hour's other bars.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = super().prepare(stream_df).filter(F.col("close_price") > 0)
        return valid_df.select(
            "feed_id", "fetched_at", "symbol", "bar_time", "close_price", "volume"
        )

    def fold(self, bars_df: DataFrame, batch_id: int) -> None:
        tick = F.struct("bar_time", "feed_id", "close_price")
        candles_df = bars_df.select(
            "symbol",
            period_start("bar_time", "hour").alias("hour_start"),
            tick.alias("first_tick"),
            tick.alias("last_tick"),
            F.col("close_price").alias("highest_price"),
            F.col("close_price").alias("lowest_price"),
            F.coalesce("volume", F.lit(0)).alias("total_volume"),
            F.lit(1).alias("bar_count"),
        )
        period_col = period_label("hour_start", self.period)
        self.merge(
            "candles",
            self.labels(candles_df, period_col),
            candles_df,
            _merge_candles,
            period_col,
            batch_id,
        )

    def result(self) -> DataFrame:
        candles_df = self.merged_table("candles").read()
        return candles_df.select(
            "symbol",
            "hour_start",
            F.col("first_tick.close_price").alias("first_price"),
            "highest_price",
            "lowest_price",
            F.col("last_tick.close_price").alias("last_price"),
            "total_volume",
            "bar_count",
        )


def _merge_candles(candles: DataFrame) -> DataFrame:
    return candles.groupBy("symbol", "hour_start").agg(
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        F.max("highest_price").alias("highest_price"),
        F.min("lowest_price").alias("lowest_price"),
        F.sum("total_volume").alias("total_volume"),
        F.sum("bar_count").alias("bar_count"),
    )
