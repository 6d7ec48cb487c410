"""Validated market-data marts on Spark: ingestion, star schema, quality gates, streaming and analytics."""

__version__ = "0.1.0"
