"""Industry indices, market betas and pairwise correlations. All take the output of ``compute_daily_returns``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmart.operators.lookups import join_lookup
from sparkmart.operators.medians import exact_medians
from sparkmart.runtime.scratch import spill

INDEX_BASE = 100


def compute_industry_price_index(
    returns: DataFrame, raw_companies: DataFrame
) -> DataFrame:
    """Compound each industry's median daily return into a price index with base 100.

    A symbol with several industries is assigned to the one that sorts first. Symbols with none are excluded.
    """
    industries = (
        raw_companies.filter(F.col("industry") != "")
        .groupBy("symbol")
        .agg(F.min("industry").alias("industry"))
    )
    industry_returns = spill(returns.join(industries, "symbol").drop("symbol"))
    medians = exact_medians(
        industry_returns, ["industry", "price_date"], median_return="daily_return"
    )
    growth = F.product(1 + F.col("median_return")).over(
        Window.partitionBy("industry").orderBy("price_date")
    )
    return medians.withColumnRenamed("row_count", "symbol_count").withColumn(
        "index_level", INDEX_BASE * growth
    )


def compute_market_betas(returns: DataFrame, min_days: int = 20) -> DataFrame:
    """Fit each symbol's least-squares ``beta`` and ``alpha`` against the daily median return of all symbols."""
    returns = spill(returns)
    market = spill(exact_medians(returns, "price_date", market_return="daily_return"))
    symbol_return = F.col("daily_return")
    market_return = F.col("market_return")
    joined = join_lookup(returns, market, "price_date")
    coefficients = joined.groupBy("symbol").agg(
        F.count("*").alias("day_count"),
        F.when(
            _has_variance(market_return), F.regr_slope(symbol_return, market_return)
        ).alias("beta"),
        F.when(
            _has_variance(market_return), F.regr_intercept(symbol_return, market_return)
        ).alias("alpha"),
    )
    return coefficients.filter(F.col("day_count") >= min_days)


def compute_watchlist_correlations(
    returns: DataFrame, watched_symbols: Iterable[str], min_days: int = 20
) -> DataFrame:
    """Compute the correlation of each watched symbol with every other symbol over their overlapping dates."""
    column_mapping = {"symbol": "watched_symbol", "daily_return": "watched_return"}
    watched_returns = spill(
        returns.filter(F.col("symbol").isin(*watched_symbols)).withColumnsRenamed(
            column_mapping
        )
    )
    # Order the two series by symbol so that (A, B) and (B, A) give identical floating-point results.
    is_ordered = F.col("symbol") < F.col("watched_symbol")
    x = F.when(is_ordered, F.col("daily_return")).otherwise(F.col("watched_return"))
    y = F.when(is_ordered, F.col("watched_return")).otherwise(F.col("daily_return"))
    # Computed manually because ``corr`` raises an error on a constant series in ANSI mode.
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return (
        join_lookup(returns, watched_returns, "price_date")
        .filter(F.col("symbol") != F.col("watched_symbol"))
        .groupBy("watched_symbol", "symbol")
        .agg(
            F.count("*").alias("day_count"),
            F.when(_has_variance(x) & _has_variance(y), pearson).alias("correlation"),
        )
        .filter(F.col("day_count") >= min_days)
    )


def _has_variance(series: Column) -> Column:
    return F.min(series) < F.max(series)
