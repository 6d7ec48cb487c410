"""Parameters and declarative model definitions for the built-in queries."""

from sparkmart.plans.declared import ModelRules, RangeRule

WATCHED_SYMBOLS = (
    "QXZA",
    "QXZB",
    "QXZC",
    "QXZD",
    "QXZE",
    "QXZF",
    "QXZG",
    "QXZH",
    "QXZI",
    "QXZJ",
    "QXZK",
)

WATCH_LIST = {symbol: symbol.lower() for symbol in WATCHED_SYMBOLS}

DAILY_RANGES = ModelRules(
    name="daily_ranges",
    where="symbol is not null and bar_time is not null",
    keys={"symbol": "symbol", "price_date": "cast(bar_time as date)"},
    order_by="bar_time desc, fetched_at desc, feed_id desc",
    columns=["feed_id", "close_price"],
    ratios={"range_share": ("high_price - low_price", "(high_price + low_price) / 2")},
    range_rule=RangeRule(
        "close_price",
        min_value="coalesce(low_price, open_price)",
        max_value="coalesce(high_price, open_price)",
        where="volume > 0",
    ),
    listing_order="count(*) desc",
)
