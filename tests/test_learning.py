import hashlib
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkmart.learning.industries import classify_industries
from sparkmart.learning.kmeans import fit_centroids
from sparkmart.learning.segments import compute_risk_segments
from sparkmart.learning.volatility import forecast_moves
from sparkmart.queries import analyses
from sparkmart.sources.folder import read_table
from tests.builders import PROFILE_FEED_SCHEMA, STOCKS_SCHEMA, answer, make_bar
from tests.compare import assert_rows, rows

MAY = date(2025, 5, 1)


@pytest.fixture(scope="module")
def moves(data_dir) -> pd.DataFrame:
    bars_pdf = pd.read_parquet(f"{data_dir}/raw_stocks.parquet").query(
        "open_price > 0 and close_price > 0"
    )
    return bars_pdf.assign(
        move=(bars_pdf.close_price - bars_pdf.open_price).abs() / bars_pdf.open_price
    )


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_risk_segments_are_near_optimal_and_deterministic(
    spark, data_dir, moves, configure
):
    segments_pdf = (
        analyses.price_risk_segments(spark, data_dir)
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    expected_pdf = moves.groupby("symbol")[["close_price", "move"]].median()
    np.testing.assert_allclose(
        segments_pdf[["median_price", "median_move"]], expected_pdf, rtol=1e-12
    )

    points = np.column_stack(
        [np.log(segments_pdf.median_price), segments_pdf.median_move]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = squared_distances(points, segments_pdf.segment.to_numpy())
    assert sorted(set(segments_pdf.segment)) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.98

    def compute_reference_inertia(seed: int) -> float:
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(100):
            labels = squared_distances(points, labels).argmin(axis=1)
        return squared_distances(points, labels).min(axis=1).sum()

    assert distances[np.arange(len(points)), segments_pdf.segment].sum() <= 1.05 * min(
        map(compute_reference_inertia, range(10))
    )

    configure("spark.sql.shuffle.partitions", 3)
    rerun_df = compute_risk_segments(
        read_table(spark, data_dir, "raw_stocks").repartition(5)
    )
    assert_rows(rerun_df.select("symbol", "segment"), segments_pdf.segment.items())


@pytest.mark.parametrize(
    "prices, used",
    [([], 0), ([2, 2], 1), ([1, 2, 2, 3], 3), ([1, 1.01, 1.02, 1.03, 1e9], 5)],
)
def test_risk_segments_with_few_symbols(frame, prices, used):
    bars = [
        make_bar(f"S{index}", None, float(price), float(price))
        for index, price in enumerate(prices)
    ]
    assert {
        row.segment
        for row in compute_risk_segments(frame(STOCKS_SCHEMA, bars)).collect()
    } == set(range(used))


def test_forecast_beats_naive_baseline_without_data_leakage(spark, data_dir, moves):
    stocks_df = read_table(spark, data_dir, "raw_stocks")
    forecast = forecast_moves(stocks_df, MAY)
    predictions_pdf = forecast.symbols.toPandas().set_index("symbol").sort_index()

    monthly_pdf = moves.groupby(
        [moves.bar_time.dt.strftime("%Y-%m"), "symbol"]
    ).move.agg(["median", "size"])
    expected_pdf = (
        monthly_pdf.query("size >= 10")["median"]
        .unstack(0)[["2025-04", "2025-05"]]
        .dropna()
        .sort_index()
    )
    assert list(predictions_pdf.index) == list(expected_pdf.index)
    np.testing.assert_allclose(
        predictions_pdf.actual_move, expected_pdf["2025-05"], rtol=1e-12
    )
    assert forecast.model_error == pytest.approx(
        (predictions_pdf.predicted_move - predictions_pdf.actual_move).abs().mean()
    )
    assert forecast.repeat_last_month_error == pytest.approx(
        (expected_pdf["2025-04"] - expected_pdf["2025-05"]).abs().mean()
    )
    assert forecast.model_error <= 0.95 * forecast.repeat_last_month_error
    assert (predictions_pdf.predicted_move >= 0).all()

    perturbed_df = stocks_df.withColumn(
        "close_price", F.expr("close_price * if(bar_time >= '2025-05-01', 0.5, 1)")
    )
    assert_rows(
        forecast_moves(perturbed_df, MAY).symbols.drop("actual_move"),
        predictions_pdf.predicted_move.items(),
    )


@pytest.mark.parametrize(
    "months", [(4, 5), (3, 4, 5)], ids=["no history", "one example"]
)
def test_forecast_for_single_symbol_with_constant_volatility(frame, months):
    bars = [make_bar("A", f"2025-0{month}-15", 1.125) for month in months] * 10
    assert rows(forecast_moves(frame(STOCKS_SCHEMA, bars), MAY).symbols) == [
        ("A", 0.125, pytest.approx(0.125))
    ]


def test_industry_classifier_beats_majority_class_baseline(spark, data_root):
    result = classify_industries(
        read_table(spark, str(data_root / "sf0.1"), "profile_feed")
    )
    predictions_pdf = result.symbols.toPandas()
    is_held_out = predictions_pdf.symbol.map(
        lambda symbol: hashlib.md5(symbol.encode()).hexdigest()[0] in "012"
    )
    assert (
        predictions_pdf.split
        == np.select(
            [predictions_pdf.known_industry.isna(), is_held_out],
            ["unlabelled", "test"],
            "train",
        )
    ).all()
    assert set(predictions_pdf.predicted_industry) <= set(
        predictions_pdf.query("split == 'train'").known_industry
    )
    test_pdf = predictions_pdf.query("split == 'test'")
    assert result.accuracy == pytest.approx(
        (test_pdf.known_industry == test_pdf.predicted_industry).mean()
    )
    assert result.accuracy >= 0.6 > result.commonest_industry_accuracy


def test_holdout_labels_are_excluded_from_training(frame):
    # The MD5 digest of C starts with 0, so C is held out; A, B and D are not.
    profiles = [
        answer(
            1, "A", "2025-01-01", industry="Mining", longBusinessSummary="Digs ore."
        ),
        answer(2, "A", "2025-01-02", industry="Ignored", longBusinessSummary=""),
        answer(
            3, "B", "2025-01-01", industry="Farming", longBusinessSummary="Grows grain."
        ),
        answer(
            4,
            "C",
            "2025-01-01",
            industry="Secret",
            longBusinessSummary="filler " * 20_000 + "ORE",
        ),
        answer(5, "D", "2025-01-01", industry="", longBusinessSummary="grain"),
    ]
    assert_rows(
        classify_industries(frame(PROFILE_FEED_SCHEMA, profiles)).symbols,
        [
            ("A", "train", "Mining", "Mining"),
            ("B", "train", "Farming", "Farming"),
            ("C", "test", "Secret", "Mining"),
            ("D", "unlabelled", None, "Farming"),
        ],
    )
    assert rows(
        classify_industries(frame(PROFILE_FEED_SCHEMA, profiles[3:4])).symbols
    ) == [("C", "test", "Secret", None)]


def test_industry_classifier_with_single_class_and_empty_vocabulary(frame):
    profiles = [
        answer(1, "A", "2025-01-01", industry="Mining", longBusinessSummary="...")
    ]
    assert rows(classify_industries(frame(PROFILE_FEED_SCHEMA, profiles)).symbols) == [
        ("A", "train", "Mining", "Mining")
    ]


def test_rare_term_determines_prediction_in_large_vocabulary(frame):
    common_terms = " ".join(f"w{index}" for index in range(70_000))
    summaries = [
        ("A", "Banks", f"{common_terms} vault"),
        ("B", "Mines", f"{common_terms} shaft"),
        ("X", None, "w1 shaft"),
    ]
    summaries += [("Y", None, "w1 vault"), ("Z", None, "unheard")]
    profiles = [
        answer(i, symbol, "2025-01-01", industry=label, longBusinessSummary=text)
        for i, (symbol, label, text) in enumerate(summaries)
    ]
    predictions_df = classify_industries(
        frame(PROFILE_FEED_SCHEMA, profiles)
    ).symbols.where("split = 'unlabelled'")
    assert_rows(
        predictions_df.select("symbol", "predicted_industry"),
        [("X", "Mines"), ("Y", "Banks"), ("Z", "Banks")],
    )


def test_kmeans_raises_when_not_converged(frame):
    with pytest.raises(RuntimeError, match="not converged"):
        fit_centroids(
            frame("x double, y double", [(0.0, 0.0), (1.0, 1.0)]), 2, max_passes=1
        )
