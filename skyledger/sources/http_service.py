"""HTTP client for the live weather service. Requests run on executors, which must be able to import this package."""

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import HTTPRedirectHandler, build_opener

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources.service import ANSWER_SCHEMA, SUCCESS_STATUSES, RetryPolicy

_QUERY_FIELDS = ("latitude", "longitude", "start_date", "end_date", "daily", "timezone")


class ServiceResponse(NamedTuple):
    status: int
    body: str | None


class _NoRedirectHandler(HTTPRedirectHandler):
    def redirect_request(self, *_args: Any) -> None:
        return None


def http_get(url: str, timeout_seconds: float) -> ServiceResponse:
    """Send one GET without following redirects. Raises ``OSError`` or ``HTTPException`` if there is no response."""
    try:
        with build_opener(_NoRedirectHandler).open(
            url, timeout=timeout_seconds
        ) as response:
            return ServiceResponse(
                response.status, response.read().decode(errors="replace")
            )
    except HTTPError as http_error:
        http_error.close()
        return ServiceResponse(http_error.code, None)


@dataclass
class RateLimiter:
    """Enforces a global rate limit across parallel senders by restricting each to its own time slots.

    Slots are ``interval`` seconds long and assigned round-robin. Senders need synchronised clocks
    but no other coordination, and a retried task resumes the same slot schedule.
    """

    sender: int
    senders: int
    interval: float
    clock: Callable[[], float] = time.time
    sleep: Callable[[float], None] = time.sleep
    _last_turn: int = -1

    def wait_for_turn(self) -> None:
        now = self.clock()
        earliest_slot = max(math.ceil(now / self.interval), self._last_turn + 1)
        self._last_turn = earliest_slot + (self.sender - earliest_slot) % self.senders
        self.sleep(max(0.0, self._last_turn * self.interval - now))


@dataclass(frozen=True)
class HttpService:
    """Fetches from ``url`` using ``senders`` parallel tasks. The rate limit is global and includes retries.

    Every action on the result of ``fetch`` resends the requests. ``fetch_waves`` persists responses in batches of
    ``wave_size``, so losing an executor repeats only its share of one batch. Speculative execution must be disabled.
    """

    url: str
    timeout_seconds: float = 30.0
    requests_per_second: float = 1.0
    senders: int = 8
    wave_size: int = 2_000
    retries: RetryPolicy = RetryPolicy()
    get: Callable[[str, float], ServiceResponse] = http_get
    sleep: Callable[[float], None] = time.sleep

    def fetch(self, requests: DataFrame) -> DataFrame:
        schema = StructType([*requests.schema, *StructType.fromDDL(ANSWER_SCHEMA)])
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            limiter = RateLimiter(
                TaskContext.get().partitionId(),
                self.senders,
                1 / self.requests_per_second,
                sleep=self.sleep,
            )
            for batch in batches:
                for request in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        [request | self._answer(request, limiter)], arrow_schema
                    )

        return requests.repartition(self.senders).mapInArrow(fetch_partition, schema)

    def _answer(self, request: dict[str, Any], limiter: RateLimiter) -> dict[str, Any]:
        query = urlencode({name: request[name] for name in _QUERY_FIELDS})
        url = f"{self.url}{'&' if '?' in self.url else '?'}{query}"
        for attempt in range(1, self.retries.max_tries + 1):
            if attempt > 1:
                self.sleep(self.retries.pause_after(attempt - 1))
            limiter.wait_for_turn()
            status, body, error_message = self._try(url)
            if not error_message:
                break
        return {
            "tries": attempt,
            "wait_seconds": self.retries.total_pause(attempt),
            "last_status": status,
            "succeeded": not error_message,
            "body": body,
            "error": (
                f"gave up after {attempt} tries: {error_message}"
                if error_message
                else None
            ),
        }

    def _try(self, url: str) -> tuple[int | None, str | None, str | None]:
        """Send one request and return the status, the body (on success) and an error message (on failure)."""
        try:
            status, body = self.get(url, self.timeout_seconds)
        except (OSError, HTTPException) as error:
            return None, None, f"no answer ({error})"
        return (
            (status, body, None)
            if status in SUCCESS_STATUSES
            else (status, None, f"HTTP status {status}")
        )
