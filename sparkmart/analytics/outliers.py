"""Price outlier (bad tick) detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.operators.lookups import join_lookup
from sparkmart.operators.medians import exact_medians
from sparkmart.runtime.scratch import spill


def detect_price_spikes(raw_stocks: DataFrame, factor: float = 4) -> DataFrame:
    """Return positive closes that are more than ``factor`` times above or below their symbol's median."""
    close = F.col("close_price")
    median = F.col("median_price")
    bars = raw_stocks.filter(F.col("symbol").isNotNull() & (close > 0)).select(
        "symbol", "bar_time", close
    )
    medians = spill(exact_medians(bars, "symbol", median_price=close).drop("row_count"))
    return join_lookup(bars, medians, "symbol").filter(
        (close > median * factor) | (close < median / factor)
    )
