"""Analytical queries on prices, companies and the feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparkmart.analytics import (
    calendars,
    closes,
    comovement,
    companies,
    reconciliation,
    sketches,
)
from sparkmart.analytics.outliers import detect_price_spikes
from sparkmart.learning.industries import classify_industries
from sparkmart.learning.segments import compute_risk_segments
from sparkmart.learning.volatility import forecast_moves
from sparkmart.operators import nearby_pairs, proximity_clusters
from sparkmart.queries.settings import WATCHED_SYMBOLS
from sparkmart.sources.folder import read_table, read_tables

FIRST_CALENDAR_DAY = date(2024, 11, 1)
LAST_CALENDAR_DAY = date(2025, 6, 30)
HELD_OUT_MONTH = date(2025, 5, 1)
NEARBY_KM = 2.0


def prices_with_valuation_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each price bar to its company's latest valuation known at the bar time."""
    stocks, profile_responses = read_tables(
        spark, data_dir, "raw_stocks", "profile_feed"
    ).values()
    return companies.with_asof_valuation(
        stocks.select("symbol", "bar_time", "close_price"), profile_responses
    )


def daily_close_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's close for every calendar day, forward-filled over weekends and missing days."""
    return closes.forward_fill_closes(
        _load_daily_closes(spark, data_dir), FIRST_CALENDAR_DAY, LAST_CALENDAR_DAY
    )


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily return, 20-day moving average and drawdown."""
    return closes.compute_price_trends(_load_daily_closes(spark, data_dir))


def monthly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best and ten worst performing symbols of each month."""
    return closes.rank_monthly_top_movers(_load_daily_closes(spark, data_dir))


def price_spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closing prices above four times, or below a quarter of, their symbol's median."""
    return detect_price_spikes(read_table(spark, data_dir, "raw_stocks"))


def industry_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily price index per industry from the median return of its companies."""
    return comovement.compute_industry_price_index(
        _load_daily_returns(spark, data_dir),
        read_table(spark, data_dir, "raw_companies"),
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns between every symbol and each watchlist symbol."""
    return comovement.compute_watchlist_correlations(
        _load_daily_returns(spark, data_dir), WATCHED_SYMBOLS
    )


def market_beta_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's market beta from its daily returns."""
    return comovement.compute_market_betas(_load_daily_returns(spark, data_dir))


def valuation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up valuations by country and industry, with subtotals and each group's largest company."""
    return companies.compute_valuation_rollup(
        read_table(spark, data_dir, "raw_companies")
    )


def nearby_company_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of companies whose offices are within two kilometres of each other."""
    offices = companies.get_office_coordinates(
        read_table(spark, data_dir, "raw_locals")
    )
    return nearby_pairs(offices, NEARBY_KM).toDF("symbol_a", "symbol_b", "distance_km")


def company_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into business districts: connected components of offices up to two kilometres apart."""
    offices = companies.get_office_coordinates(
        read_table(spark, data_dir, "raw_locals")
    )
    return proximity_clusters(offices, NEARBY_KM).withColumnRenamed("id", "symbol")


def resolve_symbol_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed symbol to its current name, following any number of renames."""
    return companies.resolve_renames(read_table(spark, data_dir, "tickers"))


def fetch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed request counts and the proportion of sent bars received, per day and provider host."""
    return reconciliation.reconcile_fetches(
        **read_tables(spark, data_dir, "fetch_log", "price_feed")
    )


def unfetched_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's requested intervals that no successful request covers, for backfilling."""
    return reconciliation.find_unfetched_intervals(
        read_table(spark, data_dir, "fetch_log")
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's loaded history, excluding its exchange's weekends and holidays."""
    return calendars.find_missing_trading_days(
        **read_tables(spark, data_dir, "raw_stocks", "tickers", "exchange_calendar")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly closing price quantiles, for setting range check thresholds."""
    return sketches.estimate_monthly_price_quantiles(
        read_table(spark, data_dir, "raw_stocks")
    )


def approx_symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol counts per day and month, to detect loads with missing symbols."""
    return sketches.estimate_symbol_coverage(read_table(spark, data_dir, "raw_stocks"))


def approx_frequent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for at least 0.5% of feed records, with estimated counts."""
    return sketches.find_frequent_symbols(read_table(spark, data_dir, "price_feed"))


def price_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five risk segments by price level and volatility."""
    return compute_risk_segments(read_table(spark, data_dir, "raw_stocks"))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's forecast and actual median price move for May 2025, and log the holdout errors."""
    return forecast_moves(
        read_table(spark, data_dir, "raw_stocks"), HELD_OUT_MONTH
    ).symbols


def industry_from_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's industry from its business summary, and log the test accuracy."""
    return classify_industries(read_table(spark, data_dir, "profile_feed")).symbols


def _load_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return closes.compute_daily_closes(read_table(spark, data_dir, "raw_stocks"))


def _load_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return closes.compute_daily_returns(_load_daily_closes(spark, data_dir))
