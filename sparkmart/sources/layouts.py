"""Raw table schemas and the layouts of their source CSV files and feeds."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple


class Field(NamedTuple):
    """Maps a field's ``label`` in files and provider responses to its table ``column`` and ``type``."""

    label: str
    column: str
    type: str


@dataclass(frozen=True)
class Layout:
    """Maps a staged dataset to its target raw table."""

    dataset: str
    table: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def rejects_table(self) -> str:
        return f"{self.table}_rejected"


SYMBOL = Field("symbol", "symbol", "string")

# Fields extracted from a provider's profile response, in the column order of the staged files.
PROFILE_FIELDS = (
    Field("shortName", "short_name", "string"),
    Field("city", "city", "string"),
    Field("state", "state", "string"),
    Field("zip", "zip", "string"),
    Field("country", "country", "string"),
    Field("industry", "industry", "string"),
    Field("enterpriseValue", "enterprise_value", "bigint"),
)
BUSINESS_SUMMARY = Field("longBusinessSummary", "summary", "string")

PRICES = Layout(
    "prices",
    "raw_stocks",
    (
        Field("Date", "bar_time", "timestamp"),
        Field("Open", "open_price", "double"),
        Field("Close", "close_price", "double"),
        SYMBOL,
    ),
)
COMPANIES = Layout("companies", "raw_companies", (*PROFILE_FIELDS, SYMBOL))
LOCALS = Layout(
    "locals",
    "raw_locals",
    (SYMBOL, Field("lat", "lat", "double"), Field("long", "lon", "double")),
)

LAYOUTS = {layout.dataset: layout for layout in (PRICES, COMPANIES, LOCALS)}

PRICE_FEED_SCHEMA = (
    "feed_id bigint, request_id bigint, symbol string, bar_interval string, bar_time timestamp_ntz, "
    "open_price double, high_price double, low_price double, close_price double, volume bigint, "
    "fetched_at timestamp_ntz"
)
