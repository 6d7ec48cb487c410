import itertools
import random

import pytest

from sparkmart.plans import price_table
from sparkmart.plans.profile_history import merge_profile_snapshots, read_history
from sparkmart.plans.progress import Progress
from sparkmart.sources.layouts import PRICE_FEED_SCHEMA
from sparkmart.sources.versioned import VersionedTable
from tests.builders import (
    PROFILE_FEED_SCHEMA,
    STOCKS_SCHEMA,
    answer,
    parse_ts,
    make_bar,
    make_delivery,
)
from tests.compare import assert_rows


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path))


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(frame, table):
    existing_bars = [
        make_bar("A", day, 1.0) for day in ("2025-01-01", "2025-02-01", "2025-02-02")
    ] + [make_bar("A", "2025-02-03", None)]
    price_table.overwrite_prices(
        table, frame(STOCKS_SCHEMA, [*existing_bars, make_bar(None, "2025-02-01", 1.0)])
    )
    january_files = table.read(["2025-01"]).inputFiles()
    deliveries = [
        make_delivery(1, "A", "2025-02-02", 5.0),
        make_delivery(2, "A", "2025-02-02", None),
        make_delivery(3, "A", "2025-02-03", None),
        make_delivery(4, "B", "2025-03-01", 4.0),
        make_delivery(5, "B", None, 4.0),
    ]
    expected = [
        *[(*existing_bars[index], "unchanged") for index in (0, 1, 3)],
        (*make_bar("A", "2025-02-02", None), "updated"),
        (*make_bar("B", "2025-03-01", 4.0), "inserted"),
    ]
    assert_rows(
        price_table.upsert_deliveries(table, frame(PRICE_FEED_SCHEMA, deliveries)),
        expected,
    )
    assert table.read(["2025-01"]).inputFiles() == january_files
    for replayed_batch in (deliveries[:3], []):
        merged_df = price_table.upsert_deliveries(
            table, frame(PRICE_FEED_SCHEMA, replayed_batch)
        )
        assert_rows(merged_df, [(*row[:-1], "unchanged") for row in expected])


def test_resumed_backfill_skips_completed_months(spark, frame, table, tmp_path):
    retained_bars = [make_bar("A", "2024-10-31 23:59", 1.0)] * 2
    stale_bars = [
        make_bar("OLD", time, 1.0)
        for time in ("2024-11-01", "2024-12-31 23:59", "2025-01-15")
    ]
    price_table.overwrite_prices(
        table, frame(STOCKS_SCHEMA, retained_bars + stale_bars)
    )
    october_files = table.read(["2024-10"]).inputFiles()

    def run_backfill(close, stop_after=None):
        timestamps = ["2024-10-05", "2024-11-05", "2024-12-31 23:59", "2025-02-01"]
        feed_df = frame(
            PRICE_FEED_SCHEMA,
            [
                make_delivery(feed_id, "A", time, close)
                for feed_id, time in enumerate(timestamps)
            ],
        )
        progress = Progress(spark, str(tmp_path), "job", resume=True)
        price_table.backfill_months(
            table, feed_df, ["2024-11", "2024-12", "2025-01"], progress, stop_after
        )

    run_backfill(2.0, stop_after="2024-11")
    run_backfill(3.0)
    backfilled_bars = [
        make_bar("A", "2024-11-05", 2.0),
        make_bar("A", "2024-12-31 23:59", 3.0),
    ]
    assert_rows(table.read().drop("merge_action"), retained_bars + backfilled_bars)
    assert table.read(["2024-10"]).inputFiles() == october_files


def reference_profile_history(snapshots: list[tuple]) -> list[tuple]:
    """Build the expected SCD Type 2 history from (profile_id, symbol, day, valuation) snapshots."""
    history = []
    for symbol in {row[1] for row in snapshots}:
        value_by_day = {
            day: value
            for _, row_symbol, day, value in sorted(snapshots)
            if row_symbol == symbol
        }
        changes = [
            next(group)
            for _, group in itertools.groupby(
                sorted(value_by_day.items()), key=lambda item: item[1]
            )
        ]
        end_dates = [day for day, _ in changes[1:]] + [None]
        for version, ((day, value), end_date) in enumerate(zip(changes, end_dates), 1):
            history.append(
                (
                    symbol,
                    version,
                    None,
                    None,
                    None,
                    value,
                    parse_ts(day),
                    parse_ts(end_date),
                )
            )
    return history


@pytest.mark.parametrize("arrival", ["in order", "a little late", "any order"])
def test_incremental_profile_history_matches_full_recompute(
    frame, table, as_if_huge, arrival
):
    rng = random.Random(4)
    days = [
        f"2025-{month:02d}-{day:02d}" for month in range(1, 13) for day in (1, 10, 20)
    ]
    snapshots = [
        (profile_id, rng.choice("AAABC"), rng.choice(days), rng.choice([1, 1, 2, None]))
        for profile_id in range(120)
    ]
    max_delay = {"in order": 0, "a little late": 9, "any order": 1_000}[arrival]
    snapshots.sort(key=lambda row: days.index(row[2]) + rng.uniform(0, max_delay))
    for batch in (snapshots[:50], snapshots[45:90], snapshots[90:]):
        feed_rows = [
            answer(profile_id, symbol, day, enterpriseValue=value)
            for profile_id, symbol, day, value in batch
        ]
        merge_profile_snapshots(
            table,
            frame(
                PROFILE_FEED_SCHEMA,
                [*feed_rows, (999, "A", parse_ts("2025-12-31"), "[]")],
            ),
        )
    assert_rows(read_history(table), reference_profile_history(snapshots))
