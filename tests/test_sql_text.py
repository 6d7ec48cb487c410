"""Tests for passing SQL expression strings as columns, sort orders and filter conditions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from sparkmart import functions, operators, quality
from sparkmart.plans.declared import build_model
from sparkmart.queries.settings import DAILY_RANGES
from sparkmart.sources.layouts import PRICE_FEED_SCHEMA
from tests.builders import parse_ts
from tests.compare import assert_rows, rows


@pytest.mark.parametrize(
    "order_by, version",
    [
        ("version desc", 3),
        ("version DESC NULLS FIRST", None),
        ("version nulls last", 1),
        ("replace(event, ',', ')') desc, coalesce(version, 9) asc", 2),
        (["length(event)", "-version"], None),
    ],
)
def test_deduplicate_accepts_sql_expressions(frame, order_by, version):
    events_df = frame(
        "id int, event string, version int",
        [(1, "a", 1), (1, "b", 2), (-1, "b", 3), (1, "a", None)],
    )
    assert rows(
        operators.deduplicate(events_df, "abs(id), length(event)", order_by).select(
            "version"
        )
    ) == [(version,)]


@pytest.mark.parametrize(
    "order_by, values", [("count(*) desc", "bac"), ("max(n) desc", "cab")]
)
def test_column_values_orders_by_sql_aggregate(frame, order_by, values):
    df = frame("v string, n int", [("a", 5), ("b", 1), ("b", 2), ("c", 9)])
    assert (
        "".join(
            row.value for row in operators.column_values(df, "v", order_by).collect()
        )
        == values
    )


def test_safe_divide_accepts_sql_for_both_operands(frame):
    df = frame("a int, `b c` int", [(3, 2), (3, 1)])
    assert rows(df.select(functions.safe_divide("a * `b c`", "`b c` - 1"))) == [
        (6.0,),
        (None,),
    ]


def test_checks_accept_expressions_as_bounds_and_filters(frame):
    ranges_df = frame("opens int, closes int", [(1, 2), (2, None), (-5, 7)])
    assert quality.check_mutually_exclusive_ranges(
        ranges_df, "opens", "coalesce(closes, 99)", where="opens > 0"
    ).isEmpty()
    assert rows(
        quality.check_accepted_range(ranges_df, "opens", "-9", "coalesce(closes, 0)")
    ) == [(2, None)]
    assert (
        rows(quality.check_not_null(ranges_df, "closes", where=F.col("opens") < 2))
        == []
    )


def test_builds_declarative_model(frame, warehouse):
    def make_feed_row(feed_id, symbol, time, high, low, close, volume=1):
        return (
            feed_id,
            None,
            symbol,
            "1d",
            parse_ts(time),
            5.0,
            high,
            low,
            close,
            volume,
            parse_ts("2025-07-01"),
        )

    feed_rows = [
        make_feed_row(1, "A", "2025-01-06 12:00", 3.0, 1.0, 2.0),
        make_feed_row(2, "A", "2025-01-06 09:00", 3.0, 1.0, 9.0),
        make_feed_row(3, "B", "2025-01-06", 9.0, None, 4.0),
        make_feed_row(4, "B", "2025-01-07", 1.0, -1.0, 4.0, volume=None),
        make_feed_row(5, None, "2025-01-07", 3.0, 1.0, 2.0),
    ]
    expected = [
        ("A", date(2025, 1, 6), 1, 2.0, 1.0, "pass"),
        ("B", date(2025, 1, 6), 3, 4.0, None, "fail"),
        ("B", date(2025, 1, 7), 4, 4.0, None, "skipped"),
    ]
    assert_rows(
        build_model(
            frame(PRICE_FEED_SCHEMA, feed_rows + feed_rows), DAILY_RANGES, warehouse
        ),
        expected,
    )
    assert_rows(warehouse.table("daily_ranges_values"), [("B", 2), ("A", 1)])
