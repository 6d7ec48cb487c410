"""Fake market data clients for tests, defined in their own module so that executors can import them."""

import threading

import pandas as pd


class FlakyClient:
    """Fails the first history request for each symbol, and returns data only for the symbol ``A``."""

    def __init__(self):
        self.asked = set()

    def history(self, symbol, start, end, interval):
        if symbol not in self.asked:
            self.asked.add(symbol)
            raise ConnectionError("try again")
        if symbol != "A":
            return pd.DataFrame()
        dates = pd.DatetimeIndex(
            ["2025-06-23", "2025-06-24"], tz="America/New_York", name="Date"
        )
        return pd.DataFrame(
            {"Open": [1.0, 2.0], "Close": [1.5, None], "Volume": [10, 20]}, index=dates
        )

    def profile(self, symbol):
        return (
            {"shortName": "Aé", "zip": 1234, "enterpriseValue": 2**40, "staff": []}
            if symbol == "A"
            else None
        )


class FaultyClient(FlakyClient):
    """A flaky client that also hangs for symbols starting with ``HANG`` and raises ``KeyError`` for ``BAD``."""

    def history(self, symbol, start, end, interval):
        if symbol.startswith("HANG"):
            threading.Event().wait()
        if symbol == "BAD":
            raise KeyError(symbol)
        return super().history(symbol, start, end, interval)
