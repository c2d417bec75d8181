"""Tests for HTTP retries and rate limiting. URLs and responses are fake, so no test accesses the network."""

import io
import json
from dataclasses import replace
from datetime import date
from itertools import pairwise
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.request import OpenerDirector

import pytest

from skyledger import schemas
from skyledger.functions.dates import DateRange
from skyledger.plans import fetching
from skyledger.sources.http_service import (
    HttpService,
    RateLimiter,
    ServiceResponse,
    http_get,
)
from tests.support import (
    make_location_entry,
    get_single_run_dir,
    collect_sorted_rows,
    write_data_dir,
)

PERIOD = DateRange(date(2024, 1, 1), date(2024, 1, 8))

# HTTP status codes for each city's successive attempts; None simulates a timeout.
RESPONSE_SEQUENCES = {
    "At once": [200, 500],
    "Fifth try": [429, None, 301, 500, 204],
    "Never": [500, 500, 500, 500, 503, 200],
    "Silent": [500, None, None, None, None],
}
LOCATION_ENTRIES = [
    make_location_entry(10 * index, city, latitude=float(index))
    for index, city in enumerate(RESPONSE_SEQUENCES)
]
EXPECTED_OUTCOMES = [
    ("At once", 1, 0, 200, True),
    ("Fifth try", 5, 30, 204, True),
    ("Never", 5, 30, 503, False),
    ("Silent", 5, 30, None, False),
]


class FakeHttpGet:
    """Fake HTTP GET that replays ``RESPONSE_SEQUENCES`` and echoes the request parameters in the response body."""

    def __init__(self):
        self.remaining = {
            city: list(statuses) for city, statuses in RESPONSE_SEQUENCES.items()
        }

    def __call__(self, url, timeout_seconds):
        query_params = dict(parse_qsl(urlsplit(url).query))
        status = self.remaining[
            list(RESPONSE_SEQUENCES)[int(float(query_params["latitude"]))]
        ].pop(0)
        if status is None:
            raise TimeoutError("timed out")
        return ServiceResponse(
            status, json.dumps(query_params | {"timeout": timeout_seconds})
        )


def skip_sleep(_seconds):
    return None


@pytest.fixture
def live():
    url = "https://weather.invalid/daily?plan=test"
    return HttpService(url, senders=3, wave_size=2, get=FakeHttpGet(), sleep=skip_sleep)


def test_live_fetch_writes_responses_and_failures_as_payloads(
    spark, tmp_path, live, monkeypatch
):
    monkeypatch.setattr(fetching, "HttpService", lambda url: replace(live, url=url))
    data_dir = write_data_dir(tmp_path / "in", location_list=LOCATION_ENTRIES)

    fetching.fetch_from_live_service(
        spark, data_dir, "https://weather.invalid", output_dir=str(tmp_path / "out")
    )

    payloads_df = spark.read.schema(schemas.WEATHER_PAYLOADS).parquet(
        str(get_single_run_dir(tmp_path / "out"))
    )
    assert collect_sorted_rows(payloads_df, "city", "error") == [
        ("At once", None),
        ("Fifth try", None),
        ("Never", "gave up after 5 tries: HTTP status 503"),
        ("Silent", "gave up after 5 tries: no answer (timed out)"),
    ]


def test_rate_limiter_enforces_min_interval_across_senders():
    def simulate_send_times(sender_id, seconds_per_request):
        clock_times = [100.25]
        limiter = RateLimiter(
            sender_id,
            3,
            1.0,
            clock=lambda: clock_times[-1],
            sleep=lambda seconds: clock_times.append(clock_times[-1] + seconds),
        )
        for _ in range(20):
            limiter.wait_for_turn()
            yield clock_times[-1]
            clock_times.append(clock_times[-1] + seconds_per_request)

    send_times = sorted(
        time
        for sender_id, latency in enumerate([0.0, 0.4, 7.3])
        for time in simulate_send_times(sender_id, latency)
    )

    assert min(later - earlier for earlier, later in pairwise(send_times)) >= 1.0 - 1e-9


def test_http_get_returns_response_for_error_status(monkeypatch):
    def raise_http_error(_opener, url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO())

    monkeypatch.setattr(OpenerDirector, "open", raise_http_error)

    assert http_get("https://weather.invalid", 1.0) == ServiceResponse(429, None)
