"""Schemas and row builders for test data."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

STOCKS_SCHEMA = (
    "bar_time timestamp_ntz, open_price double, close_price double, symbol string"
)
COMPANIES_SCHEMA = (
    "short_name string, city string, state string, zip string, country string, industry string, "
    "enterprise_value bigint, symbol string"
)
LOCALS_SCHEMA = "symbol string, lat double, lon double"
PROFILE_FEED_SCHEMA = (
    "profile_id bigint, symbol string, fetched_at timestamp_ntz, payload string"
)
TICKERS_SCHEMA = "symbol string, exchange_code string"
CALENDAR_SCHEMA = "exchange_code string, trade_date date, day_kind string, day_start timestamp_ntz, day_end timestamp_ntz"
LINES_SCHEMA = "file_name string, line_no int, line_bytes binary"


def parse_ts(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def make_bar(symbol, bar_time, close_price, open_price=1.0) -> tuple:
    return (parse_ts(bar_time), open_price, close_price, symbol)


def make_company(
    symbol,
    enterprise_value=100,
    name="Name",
    city="City",
    country="Country",
    industry="Industry",
) -> tuple:
    return (name, city, None, "01234", country, industry, enterprise_value, symbol)


def make_delivery(
    feed_id,
    symbol,
    bar_time,
    close_price,
    fetched="2025-07-01",
    interval="1d",
    volume=1,
) -> tuple:
    return (
        feed_id,
        None,
        symbol,
        interval,
        parse_ts(bar_time),
        1.0,
        None,
        None,
        close_price,
        volume,
        parse_ts(fetched),
    )


def answer(profile_id, symbol, fetched, **payload) -> tuple:
    return (profile_id, symbol, parse_ts(fetched), json.dumps(payload))


def make_file_lines(file_name: str, *lines: str) -> list[tuple]:
    return [
        (file_name, line_no, line.encode("latin-1"))
        for line_no, line in enumerate(lines, 1)
    ]


def make_exchange_day(
    exchange_code, trade_date, day_kind="trading", hours_east=0
) -> tuple:
    day_start = parse_ts(trade_date) - timedelta(hours=hours_east)
    return (
        exchange_code,
        parse_ts(trade_date).date(),
        day_kind,
        day_start,
        day_start + timedelta(1),
    )
