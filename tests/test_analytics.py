from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkmart.analytics import closes, comovement, companies, sketches
from sparkmart.analytics.outliers import detect_price_spikes
from sparkmart.queries import analyses
from tests.builders import (
    PROFILE_FEED_SCHEMA,
    COMPANIES_SCHEMA,
    STOCKS_SCHEMA,
    answer,
    parse_ts,
    make_bar,
    make_company,
)
from tests.compare import assert_rows, rows

RETURNS_SCHEMA = "symbol string, price_date date, daily_return double"
CLOSES_SCHEMA = "symbol string, price_date date, close_price double"


def make_daily_series(symbol: str, values: list[float]) -> list[tuple]:
    return [
        (symbol, date(2025, 1, 1) + timedelta(day_offset), value)
        for day_offset, value in enumerate(values)
    ]


def test_daily_close_uses_latest_positive_price_and_highest_on_ties(frame):
    prices = [
        ("09:00", 9.0),
        ("10:00", 2.0),
        ("10:00", 3.0),
        ("11:00", 0.0),
        ("12:00", None),
    ]
    bars = [make_bar("A", f"2025-01-01 {time}", price) for time, price in prices] + [
        make_bar(None, "2025-01-01", 1.0)
    ]
    assert rows(closes.compute_daily_closes(frame(STOCKS_SCHEMA, bars))) == [
        ("A", date(2025, 1, 1), 3.0)
    ]


def test_forward_fill_uses_closes_outside_date_range(frame):
    bars = [
        make_bar("A", "2024-12-30", 1.0),
        make_bar("A", "2025-01-02", 2.0),
        make_bar("A", "2025-02-01", 3.0),
    ]
    bars += [make_bar("ended", "2024-12-31", 1.0), make_bar("once", "2025-01-02", 5.0)]
    filled_df = closes.forward_fill_closes(
        closes.compute_daily_closes(frame(STOCKS_SCHEMA, bars)),
        date(2025, 1, 1),
        date(2025, 1, 3),
    )
    expected = [
        ("A", 1, 1.0, 2),
        ("A", 2, 2.0, 0),
        ("A", 3, 2.0, 1),
        ("once", 2, 5.0, 0),
    ]
    assert_rows(
        filled_df,
        [(symbol, date(2025, 1, day), *rest) for symbol, day, *rest in expected],
    )


def test_moving_average_starts_at_twentieth_close(frame):
    trends = sorted(
        rows(
            closes.compute_price_trends(
                frame(
                    CLOSES_SCHEMA,
                    make_daily_series("A", [*map(float, range(1, 21)), 5.0]),
                )
            )
        )
    )
    assert trends[0][2:] == (1.0, None, None, 0.0) and trends[18][4] is None
    assert [row[2:] for row in trends[19:]] == [
        (20.0, pytest.approx(1 / 19), 10.5, 0.0),
        (5.0, -0.75, 10.7, -0.75),
    ]


def test_top_movers_break_ties_by_symbol_in_both_directions(frame):
    prices = (
        make_daily_series("C", [1.0, 2.0])
        + make_daily_series("B", [2.0, 9.0, 4.0])
        + make_daily_series("D", [4.0, 2.0])
        + make_daily_series("A", [7.0])
    )
    movers_df = closes.rank_monthly_top_movers(frame(CLOSES_SCHEMA, prices), limit=2)
    movers_df = movers_df.select("direction", "position", "symbol", "growth")
    assert_rows(
        movers_df,
        [
            ("best", 1, "B", 2.0),
            ("best", 2, "C", 2.0),
            ("worst", 1, "D", 0.5),
            ("worst", 2, "B", 2.0),
        ],
    )


def test_industry_index_compounds_interpolated_median_return(frame):
    returns = (
        make_daily_series("A", [0.25, -0.5])
        + make_daily_series("B", [0.75])
        + make_daily_series("C", [-0.9])
        + make_daily_series("D", [9.0])
    )
    companies_df = frame(
        COMPANIES_SCHEMA,
        [make_company(symbol, industry="X") for symbol in "AABCD"]
        + [make_company("A", industry="Y")],
    )
    index_df = comovement.compute_industry_price_index(
        frame(RETURNS_SCHEMA, returns + make_daily_series("unknown", [5.0])),
        companies_df,
    )
    assert_rows(
        index_df,
        [
            ("X", date(2025, 1, 1), 4, 0.5, 150.0),
            ("X", date(2025, 1, 2), 1, -0.5, 75.0),
        ],
    )


def test_price_at_threshold_is_not_a_spike(frame):
    bars = [
        make_bar("A", None, price)
        for price in (0.99, 1.0, 3.0, 5.0, 16.0, 16.01, -50.0)
    ]
    assert_rows(
        detect_price_spikes(frame(STOCKS_SCHEMA, bars)),
        [("A", None, 0.99, 4.0), ("A", None, 16.01, 4.0)],
    )


def test_correlation_is_null_for_constant_series(frame):
    returns = (
        make_daily_series("W", [0.1, 0.2, 0.4])
        + make_daily_series("mirror", [-0.1, -0.2, -0.4])
        + make_daily_series("flat", [0.1] * 3)
    )
    correlations_df = comovement.compute_watchlist_correlations(
        frame(RETURNS_SCHEMA, returns + make_daily_series("short", [1.0, 2.0])),
        ["W"],
        min_days=3,
    )
    assert sorted(rows(correlations_df)) == [
        ("W", "flat", 3, None),
        ("W", "mirror", 3, pytest.approx(-1)),
    ]


def test_market_betas_handle_zero_variance_symbol_and_market(frame):
    returns = (
        make_daily_series("frozen", [0.0, 0.0])
        + make_daily_series("market", [0.1, 0.2])
        + make_daily_series("double", [0.3, 0.5])
    )
    coefficients = {
        symbol: fit
        for symbol, _, *fit in rows(
            comovement.compute_market_betas(frame(RETURNS_SCHEMA, returns), min_days=2)
        )
    }
    assert coefficients == {
        "frozen": [0, 0],
        "market": pytest.approx([1, 0]),
        "double": pytest.approx([2, 0.1]),
    }
    assert rows(
        comovement.compute_market_betas(
            frame(RETURNS_SCHEMA, make_daily_series("A", [0.1] * 3)), min_days=2
        )
    ) == [("A", 3, None, None)]


def test_rollup_avoids_int64_overflow_and_distinguishes_null_groups_from_totals(frame):
    int64_max = 2**63 - 1
    profiles = [
        make_company(symbol, int64_max, country=None, industry=None) for symbol in "BA"
    ] + [make_company("A", 1)]
    expected = [
        (level, None, None, 2, Decimal(2 * int64_max), "A")
        for level in ("industry", "country", "total")
    ]
    assert_rows(
        companies.compute_valuation_rollup(frame(COMPANIES_SCHEMA, profiles)), expected
    )
    assert rows(companies.compute_valuation_rollup(frame(COMPANIES_SCHEMA, []))) == [
        ("total", None, None, 0, None, None)
    ]


def test_asof_join_ignores_responses_without_valuation(frame):
    responses = [
        answer(2, "A", "2025-01-02", enterpriseValue=5),
        answer(1, "A", "2025-01-02", enterpriseValue=9),
        answer(3, "A", "2025-01-03", enterpriseValue="N/A"),
    ]
    bars_df = frame(
        "symbol string, bar_time timestamp_ntz",
        [("A", parse_ts(f"2025-01-0{day}")) for day in (1, 2, 4)],
    )
    enriched_df = companies.with_asof_valuation(
        bars_df, frame(PROFILE_FEED_SCHEMA, responses)
    )
    assert_rows(
        enriched_df.select(F.day("bar_time"), "valuation"), [(1, None), (2, 5), (4, 5)]
    )


def test_renames_follow_alphabetically_first_successor(frame):
    renames = [
        ("A", "C"),
        ("A", "B"),
        ("A", None),
        ("B", "UNLISTED"),
        ("C", None),
        ("D", "D"),
        ("E", "D"),
    ]
    assert_rows(
        companies.resolve_renames(frame("symbol string, renamed_to string", renames)),
        [
            ("A", "UNLISTED", 2, False),
            ("B", "UNLISTED", 1, False),
            ("C", "C", 0, False),
            ("D", None, None, True),
            ("E", None, None, True),
        ],
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    bars_pdf = pd.read_parquet(f"{data_dir}/raw_stocks.parquet").dropna(
        subset=["bar_time", "close_price"]
    )
    bars_by_month = {
        month.start_time.date(): group
        for month, group in bars_pdf.groupby(bars_pdf.bar_time.dt.to_period("M"))
    }
    estimates = rows(analyses.approx_price_quantiles(spark, data_dir))
    assert sorted(row[0] for row in estimates) == sorted(bars_by_month)
    for month, count, *quantiles in estimates:
        prices = np.sort(bars_by_month[month].close_price)
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.01, 0.25, 0.5, 0.75, 0.99), quantiles):
            ranks = np.flatnonzero(prices == price) + 1
            assert np.abs(ranks - probability * count).min() <= 0.001 * count + 1


def test_approx_symbol_coverage_is_within_error_bound(spark, data_root):
    bars_pdf = pd.read_parquet(data_root / "sf0.1" / "raw_stocks.parquet").dropna(
        subset=["symbol", "bar_time"]
    )
    exact_counts = {
        (grain, period.start_time.date()): (len(symbols), symbols.nunique())
        for grain, freq in (("day", "D"), ("month", "M"))
        for period, symbols in bars_pdf.symbol.groupby(
            bars_pdf.bar_time.dt.to_period(freq)
        )
    }
    estimates = rows(analyses.approx_symbol_coverage(spark, str(data_root / "sf0.1")))
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for grain, period_start, row_count, estimate in estimates:
        exact_row_count, exact_symbol_count = exact_counts[grain, period_start]
        assert row_count == exact_row_count and abs(
            estimate - exact_symbol_count
        ) <= max(2, 0.03 * exact_symbol_count)


def test_approx_frequent_symbols_are_within_error_bound(spark, data_dir):
    counts = Counter(pd.read_parquet(f"{data_dir}/price_feed.parquet").symbol.dropna())
    estimates = dict(rows(analyses.approx_frequent_symbols(spark, data_dir)))
    total = counts.total()
    assert {
        symbol for symbol, count in counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for symbol, estimate in estimates.items():
        assert (
            counts[symbol] >= 0.003 * total
            and abs(estimate - counts[symbol]) <= 0.001 * total + 1
        )


def test_finds_frequent_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    symbol = (
        F.when(row_id % 200 == 0, "frequent")
        .when(row_id % 400 == 1, "too rare")
        .otherwise(row_id.cast("string"))
    )
    [(name, estimate)] = rows(
        sketches.find_frequent_symbols(
            spark.range(400_000).select(symbol.alias("symbol"))
        )
    )
    assert name == "frequent" and abs(estimate - 2_000) <= 200
