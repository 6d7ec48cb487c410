"""Tests for detecting gaps in the price feed and reconciling fetch requests."""

from datetime import date

import pytest

from sparkmart.analytics.calendars import find_missing_trading_days
from sparkmart.analytics.reconciliation import (
    reconcile_fetches,
    find_unfetched_intervals,
)
from sparkmart.plans.price_table import append_bars
from tests.builders import (
    CALENDAR_SCHEMA,
    STOCKS_SCHEMA,
    TICKERS_SCHEMA,
    parse_ts,
    make_bar,
    make_exchange_day,
)
from tests.compare import assert_rows, rows


def january(day: int) -> str:
    return f"2025-01-{day:02d}"


@pytest.fixture
def missing(frame):
    """Return a function that lists the missing (symbol, day) pairs for the given bars.

    The calendar covers Monday, January 6 to Friday, January 10. The "home" exchange has a holiday on Thursday,
    and the "east" exchange is at UTC+9.
    """
    week = [
        make_exchange_day("home", january(day), "holiday" if day == 9 else "trading")
        for day in range(6, 11)
    ]
    week += [
        make_exchange_day("east", january(day), hours_east=9) for day in range(6, 11)
    ]
    calendar_df = frame(
        CALENDAR_SCHEMA, week + week[:3] + [("home", None, "trading", None, None)]
    )
    tickers_df = frame(
        TICKERS_SCHEMA, [*((symbol, "home") for symbol in "AABCDE"), ("T", "east")]
    )

    def get_missing_days(bars):
        missing_rows = find_missing_trading_days(
            frame(STOCKS_SCHEMA, bars), tickers_df, calendar_df
        ).collect()
        return sorted((row.symbol, row.trade_date.day) for row in missing_rows)

    return get_missing_days


def test_missing_days_include_widespread_outage_but_not_holidays(missing):
    bars = [
        make_bar(symbol, january(day), None)
        for symbol in ["unlisted", *"ABCDE"]
        for day in (6, 7, 10)
    ]
    assert missing(bars + [make_bar(symbol, january(8), 1.0) for symbol in "DE"]) == [
        ("A", 8),
        ("B", 8),
        ("C", 8),
    ]


def test_outlier_timestamp_does_not_create_gaps_before_listing(missing):
    assert (
        missing(
            [
                make_bar("A", time, 1.0)
                for time in ("1970-01-01", None, january(8), january(10))
            ]
        )
        == []
    )


def test_missing_days_use_exchange_local_date(missing):
    assert missing(
        [make_bar("T", f"{january(day)} 15:00", 1.0) for day in (5, 6, 8)]
    ) == [("T", 8)]


def test_unfetched_intervals_subtract_successful_windows_from_failed_windows(
    frame, as_if_huge
):
    requests = [
        ("inside", 3, 4, 500),
        ("inside", 1, 9, 200),
        ("tiled", 1, 9, None),
        ("tiled", 1, 5, 200),
    ]
    requests += [
        ("tiled", 5, 9, 200),
        ("cut", 1, 9, 429),
        ("cut", 3, 4, 200),
        ("cut", 9, 12, None),
        ("cut", 10, 11, 500),
    ]
    requests += [("cut", 20, 21, 500), ("reversed", 9, 1, 500), (None, 1, 9, 500)]
    fetch_log_df = frame(
        "symbol string, window_start timestamp_ntz, window_end timestamp_ntz, http_status int",
        [
            (symbol, parse_ts(january(start)), parse_ts(january(end)), status)
            for symbol, start, end, status in requests
        ],
    )
    expected_gaps = [(1, 3), (4, 12), (20, 21)]
    assert_rows(
        find_unfetched_intervals(fetch_log_df),
        [
            ("cut", parse_ts(january(start)), parse_ts(january(end)))
            for start, end in expected_gaps
        ],
    )


def test_reconciliation_deduplicates_redeliveries_and_keeps_null_host(frame):
    requests = [(1, "https://h/x", 200, 4), (2, "h?y", None, None), (3, None, 500, 0)]
    fetch_log_df = frame(
        "request_id bigint, url string, http_status int, bars_sent int, started_at timestamp_ntz",
        [(*request, parse_ts("2025-01-06 23:59")) for request in requests],
    )
    feed_df = frame(
        "feed_id bigint, request_id bigint",
        [(1, 1), (1, 1), (2, 1), (3, 2), (4, None), (5, 99)],
    )
    day = date(2025, 1, 6)
    assert_rows(
        reconcile_fetches(fetch_log_df, feed_df),
        [(day, "h", 2, 1, 4, 3, 0.75), (day, None, 1, 1, 0, 0, None)],
    )
