"""Forecasting of each symbol's monthly median move from the preceding months.

One month of bars is a noisy estimate of a symbol's volatility. A linear model, shared by all symbols,
learns how to weight the last month against the full history. Moves are square-root transformed to
stabilize the error variance across low- and high-volatility symbols.
"""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import as_constant
from sparkmart.functions.times import add_months, to_naive_utc, period_number
from sparkmart.learning.moves import with_moves
from sparkmart.operators.medians import exact_medians
from sparkmart.runtime.scratch import Scratch, spill

log = logging.getLogger(__name__)

# Month offsets relative to the held-out month.
_HELD_OUT, _TRAINING = 0, -1

_L2_PENALTY = 1e-6


class Forecast(NamedTuple):
    """``actual_move`` and ``predicted_move`` per symbol, and mean absolute errors on the held-out month."""

    symbols: DataFrame
    model_error: float | None
    repeat_last_month_error: float | None


def forecast_moves(
    raw_stocks: DataFrame,
    held_out_month: date,
    min_bars: int = 10,
    max_move: float | None = 0.25,
) -> Forecast:
    """Train on the months before ``held_out_month`` and evaluate on that month.

    Evaluation covers symbols with at least ``min_bars`` bars in both that month and the previous one. Moves
    are clipped to ``max_move`` in the features, but never in the targets, because a larger move is far
    more likely a bad tick than a trade. ``None`` disables clipping.
    """
    with Scratch() as scratch:
        symbol_features = _build_symbol_features(
            raw_stocks, held_out_month, min_bars, max_move, scratch
        )
        symbols = spill(symbol_features).filter(F.col("last_move").isNotNull())
    prediction = _fit(
        symbols.select("training_features", F.sqrt("last_move").alias("label"))
    )
    test_df = symbols.filter(F.col("actual_move").isNotNull()).withColumn(
        "predicted_move", prediction
    )
    mae_aggs = [
        F.avg(F.abs(F.col(column) - F.col("actual_move")))
        for column in ("predicted_move", "last_move")
    ]
    [(model_mae, baseline_mae)] = test_df.agg(*mae_aggs).collect()
    log.info(
        "held-out mean absolute error: %s; repeating the last month: %s",
        model_mae,
        baseline_mae,
    )
    return Forecast(
        test_df.select("symbol", "actual_move", "predicted_move"),
        model_mae,
        baseline_mae,
    )


def _build_symbol_features(
    raw_stocks: DataFrame,
    held_out_month: date,
    min_bars: int,
    max_move: float | None,
    scratch: Scratch,
) -> DataFrame:
    """Build one row per symbol with the medians of the last two months and the features available before each.

    A single scan aggregates by symbol and month, providing both the features and the row counts for the medians.
    """
    month = F.col("month")
    held_out_start = to_naive_utc(held_out_month.replace(day=1))
    bars = with_moves(raw_stocks).filter(
        F.col("bar_time") < as_constant(add_months(held_out_start, 1))
    )
    moves = bars.withColumn("month", period_number("bar_time", "month", held_out_start))
    sqrt_move = F.sqrt(F.least("move", F.lit(max_move)))
    monthly_stats = scratch.spill(
        moves.groupBy("symbol", "month").agg(
            F.count("*").alias("count"), F.sum(sqrt_move).alias("roots")
        )
    )

    def mean_sqrt_move(month_filter: Column) -> Column:
        return F.sum(F.when(month_filter, F.col("roots"))) / F.sum(
            F.when(month_filter, F.col("count"))
        )

    def features_before(target_month: int) -> Column:
        historical_mean = mean_sqrt_move(month < target_month)
        last_month_mean = F.coalesce(
            mean_sqrt_move(month == target_month - 1), historical_mean
        )
        return F.when(
            historical_mean.isNotNull(), F.array(last_month_mean, historical_mean)
        )

    def monthly_median(target_month: int) -> Column:
        return F.max(
            F.when(
                (month == target_month) & (F.col("row_count") >= min_bars),
                F.col("median"),
            )
        )

    features = monthly_stats.groupBy("symbol").agg(
        features_before(_TRAINING).alias("training_features"),
        features_before(_HELD_OUT).alias("features"),
    )
    recent_moves = moves.filter(
        F.col("bar_time") >= as_constant(add_months(held_out_start, _TRAINING))
    )
    medians = exact_medians(
        recent_moves,
        ["symbol", "month"],
        monthly_stats.filter(month >= _TRAINING),
        median="move",
    )
    targets = medians.groupBy("symbol").agg(
        monthly_median(_TRAINING).alias("last_move"),
        monthly_median(_HELD_OUT).alias("actual_move"),
    )
    return targets.join(features, "symbol")


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return it as an expression over ``features``, or ``last_move`` if there is no history."""
    train_df = examples.filter(F.col("training_features").isNotNull())
    if train_df.isEmpty():
        return F.col("last_move")
    vectors = train_df.select(
        array_to_vector(F.col("training_features")).alias("features"), "label"
    )
    model = LinearRegression(solver="normal", regParam=_L2_PENALTY).fit(vectors)
    terms = [
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    # Round to ten decimals to mask floating-point noise from summation order and keep reruns reproducible.
    return F.round(
        F.pow(F.greatest(sum(terms, F.lit(model.intercept)), F.lit(0.0)), 2), 10
    )
