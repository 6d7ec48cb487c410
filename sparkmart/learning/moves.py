"""Absolute open-to-close returns of price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_moves(raw_stocks: DataFrame) -> DataFrame:
    """Filter to bars with a symbol and positive open and close prices, and add the absolute return as ``move``."""
    open_price = F.col("open_price")
    close_price = F.col("close_price")
    valid_bars = raw_stocks.filter(
        F.col("symbol").isNotNull() & (open_price > 0) & (close_price > 0)
    )
    return valid_bars.withColumn("move", F.abs(close_price - open_price) / open_price)
