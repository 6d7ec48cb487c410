from datetime import date

import pytest

from sparkmart.plans.refresh import RollingMart
from sparkmart.sources.layouts import PRICE_FEED_SCHEMA
from tests.builders import parse_ts, make_delivery
from tests.compare import assert_rows


def test_refresh_upserts_and_expires_bars_after_interrupted_run(
    spark, frame, tmp_path, monkeypatch
):
    initial_prices = [
        ("06-02", 1.0),
        ("06-05 11:00", 1.0),
        ("06-05 12:00", 2.0),
        ("06-06", 3.0),
        ("06-07", None),
        ("06-08", 4.0),
    ]
    new_prices = [("06-02", 9.0), ("06-07", None), ("06-08", 5.0), ("06-11", 6.0)]
    first_batch = [
        make_delivery(feed_id, "A", f"2025-{time}", close, "2025-06-09")
        for feed_id, (time, close) in enumerate(initial_prices)
    ]
    second_batch = [
        make_delivery(feed_id, "A", f"2025-{time}", close, "2025-06-10")
        for feed_id, (time, close) in enumerate(new_prices, 10)
    ]
    ignored_rows = [make_delivery(20, "A", "2025-06-12", 9.0, "2025-06-15 12:00")]
    ignored_rows += [make_delivery(21, "B", "2025-06-11", 9.0, "2025-06-12")]
    feed_df = frame(PRICE_FEED_SCHEMA, first_batch + second_batch + ignored_rows)
    as_of = parse_ts("2025-06-15 12:00")

    def open_mart():
        return RollingMart(spark, str(tmp_path), "10d", {"A": "a"})

    open_mart().refresh(feed_df, ["A"], parse_ts("2025-06-10"))
    unchanged_files = {
        path for path in open_mart().facts().inputFiles() if "2025-06-06" in path
    }
    failing_mart = open_mart()
    monkeypatch.setattr(failing_mart.dim_datetime, "replace", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_mart.refresh(feed_df, ["A"], as_of)
    open_mart().refresh(feed_df, ["A"], as_of)
    open_mart().refresh(None, ["A"], as_of)

    retained_bars = [
        ("05 12", 2.0, 10),
        ("06 00", 3.0, 10),
        ("07 00", None, 10),
        ("08 00", 5.0, 15),
        ("11 00", 6.0, 15),
    ]
    expected_facts = [
        ("A", f"2025-06-{time}:00:00+00", price, date(2025, 6, updated_day))
        for time, price, updated_day in retained_bars
    ]
    assert_rows(open_mart().facts(), expected_facts)
    assert_rows(
        open_mart().report_prices_by_date.read(), [fact[1:3] for fact in expected_facts]
    )
    assert_rows(
        open_mart().dim_datetime.read().select("datetime_id"),
        [fact[1:2] for fact in expected_facts],
    )
    assert unchanged_files and unchanged_files < set(open_mart().facts().inputFiles())
    with pytest.raises(ValueError, match="already current"):
        open_mart().refresh(feed_df, ["A"], parse_ts("2025-06-10"))
