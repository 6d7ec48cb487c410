"""Streaming jobs that process every row exactly once and never drop late data."""

from sparkmart.streaming.candles import HourlyCandles
from sparkmart.streaming.fact_load import FactLoad
from sparkmart.streaming.inputs import read_feed_stream, read_file_stream
from sparkmart.streaming.latest_prices import LatestPrices
from sparkmart.streaming.quality_monitor import QualityMonitor
from sparkmart.streaming.sessions import FeedSessions
from sparkmart.streaming.staged_files import StagedFileLoad

__all__ = [
    "FactLoad",
    "FeedSessions",
    "HourlyCandles",
    "LatestPrices",
    "QualityMonitor",
    "StagedFileLoad",
    "read_feed_stream",
    "read_file_stream",
]
