"""Asking a service from inside a task, with retries and a time limit."""

from __future__ import annotations

import sys
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from typing import Any, NamedTuple

from pyspark import cloudpickle

# This code travels with the job, so that executors need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RequestResult(NamedTuple):
    """How a request went: ``fetched`` with an answer, or ``failed`` or ``timed_out`` with an error."""

    request: dict
    status: str
    answer: Any = None
    error: Exception | None = None

    def answer_or_raise(self) -> Any:
        if self.error is not None:
            raise self.error
        return self.answer


class RequestExecutor(NamedTuple):
    """Works through requests with several clients at a time, each used by one request at a time."""

    connect: Callable[[], Any]
    clients: int
    attempts: int
    first_pause_seconds: float
    time_limit_seconds: float

    def ask(
        self, requests: Iterable[dict], call: Callable[[Any, dict], Any]
    ) -> Iterator[RequestResult]:
        """A reply for each request, in the order in which they end."""
        slot = threading.local()
        with ThreadPoolExecutor(self.clients) as pool:
            running = set()
            for request in requests:
                running.add(pool.submit(self._in_time, slot, request, call))
                if len(running) == self.clients:
                    ended, running = wait(running, return_when=FIRST_COMPLETED)
                    yield from (future.result() for future in ended)
            yield from (future.result() for future in running)

    def _in_time(
        self, slot: threading.local, request: dict, call: Callable[[Any, dict], Any]
    ) -> RequestResult:
        """A call cannot be interrupted, so one that is overdue is left behind with its thread and its client."""
        connected = vars(slot).pop("connected", [])
        replies = []

        def attempt() -> Any:
            if not connected:
                connected.append(self.connect())
            return call(connected[0], request)

        def run() -> None:
            try:
                replies.append(
                    RequestResult(request, "fetched", self._patiently(attempt))
                )
            except Exception as error:
                replies.append(RequestResult(request, "failed", error=error))

        thread = threading.Thread(target=run, daemon=True)
        thread.start()
        thread.join(self.time_limit_seconds)
        if not replies:
            overdue = TimeoutError(
                f"no answer for {request['symbol']} within {self.time_limit_seconds} s"
            )
            return RequestResult(request, "timed_out", error=overdue)
        slot.connected = connected
        return replies[0]

    def _patiently(self, attempt: Callable[[], Any]) -> Any:
        for retry in range(self.attempts - 1):
            try:
                return attempt()
            except OSError:
                time.sleep(self.first_pause_seconds * 2**retry)
        return attempt()
