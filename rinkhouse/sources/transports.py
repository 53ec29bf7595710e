"""Transports that turn a DataFrame of requests into a DataFrame of responses."""

import sys
import time
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPConnection, HTTPException, HTTPMessage, HTTPSConnection
from typing import Protocol
from urllib.parse import urljoin, urlsplit, urlunsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

HTTP_OK = 200

_REDIRECT_STATUSES = (301, 302, 303, 307, 308)
_HEADERS = {"Accept": "application/json", "User-Agent": "rinkhouse"}

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Transport(Protocol):
    requests_per_job: int | None
    """Number of requests to send before saving progress, or None if they are cheap to repeat."""

    def send(self, requests_df: DataFrame) -> DataFrame:
        """Add ``http_status`` and ``body`` to rows that have a ``url`` and an ``attempt``.

        Both are null if no response was received. Every action on the result resends the requests,
        so materialize it before use.
        """


@dataclass(frozen=True)
class RecordedTransport:
    """Replays responses from a table with one recorded response per ``key`` and ``attempt``."""

    replies: DataFrame
    key: str = "game_id"
    requests_per_job: int | None = None

    def send(self, requests_df: DataFrame) -> DataFrame:
        recorded_df = self.replies.select(self.key, "attempt", "http_status", "body")
        for column in (self.key, "attempt"):
            low, high = (
                requests_df.agg(agg_fn(column)).scalar() for agg_fn in (F.min, F.max)
            )
            recorded_df = recorded_df.filter(col(column).between(low, high))
        # Force a sort-merge join: JSON compresses well enough to trigger an oversized broadcast.
        return requests_df.join(
            recorded_df.hint("merge"), [self.key, "attempt"], "left"
        )


def open_connection(scheme: str, host: str, timeout: float) -> HTTPConnection:
    return (HTTPConnection if scheme == "http" else HTTPSConnection)(
        host, timeout=timeout
    )


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests from ``connections`` tasks, splitting the rate limit evenly among them.

    Requests are range-partitioned and sorted by all columns, and each task sends its partition in
    order. Tasks reuse their connections between requests and honor ``Retry-After``.
    Disable ``spark.speculation``, since a speculative task would send duplicate requests.
    """

    requests_per_second: float | None = 2.0
    requests_per_job: int | None = 400
    connections: int = 4
    timeout_seconds: float = 30.0
    connect: Callable[[str, str, float], HTTPConnection] = open_connection
    max_redirects: int = 5

    def __post_init__(self):
        if self.connections < 1:
            raise ValueError("There must be at least one connection.")
        if self.requests_per_second is not None and self.requests_per_second <= 0:
            raise ValueError("The rate must be positive, or None for no limit.")

    def send(self, requests_df: DataFrame) -> DataFrame:
        schema = (
            StructType(list(requests_df.schema))
            .add("http_status", "long")
            .add("body", "string")
        )
        partitioned_df = requests_df.repartitionByRange(
            self.connections, *requests_df.columns
        )
        return partitioned_df.sortWithinPartitions(*requests_df.columns).mapInArrow(
            self._send_queue, schema
        )

    def _send_queue(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with closing(_RateLimitedClient(self)) as client:
            for batch in batches:
                for index, url in enumerate(batch["url"].to_pylist()):
                    status, body = client.get(url)
                    response_row = batch.slice(index, 1)
                    response_row = response_row.append_column(
                        "http_status", pa.array([status], pa.int64())
                    )
                    yield response_row.append_column(
                        "body", pa.array([body], batch["url"].type)
                    )


class _RateLimitedClient:
    """A per-task HTTP client that reuses connections and enforces its share of the rate limit."""

    def __init__(self, transport: HttpTransport):
        rate = transport.requests_per_second
        self._transport = transport
        self._interval = transport.connections / rate if rate else 0.0
        self._open: dict[tuple[str, str], HTTPConnection] = {}

    def get(self, url: str) -> tuple[int | None, str | None]:
        """Return the status and body after following redirects; both None if there is no response."""
        for _ in range(self._transport.max_redirects + 1):
            next_request_at = time.monotonic() + self._interval
            status, headers, body = self._request(url)
            # Sleep after the last request too, so that the rate limit holds across jobs.
            time.sleep(
                max(_parse_retry_after(headers), next_request_at - time.monotonic())
            )
            if status not in _REDIRECT_STATUSES or "Location" not in headers:
                break
            url = urljoin(url, headers["Location"])
        return status, body

    def close(self) -> None:
        while self._open:
            self._open.popitem()[1].close()

    def _request(self, url: str) -> tuple[int | None, HTTPMessage, str | None]:
        scheme, host, path, query, _ = urlsplit(url)
        try:
            if (scheme, host) not in self._open:
                timeout = self._transport.timeout_seconds
                self._open[scheme, host] = self._transport.connect(
                    scheme, host, timeout
                )
            connection = self._open[scheme, host]
            target = urlunsplit(("", "", path or "/", query, ""))
            connection.request("GET", target, headers=_HEADERS)
            response = connection.getresponse()
            body = response.read().decode("utf-8-sig", errors="replace")
            return response.status, response.headers, body
        except (OSError, HTTPException):
            self.close()
            return None, HTTPMessage(), None


def _parse_retry_after(headers: HTTPMessage) -> float:
    """Return the ``Retry-After`` delay in seconds. The header may be a number or an HTTP date."""
    retry_after = headers.get("Retry-After", "").strip()
    if retry_after.isdecimal():
        return int(retry_after)
    retry_date = parsedate_tz(retry_after)
    return max(mktime_tz(retry_date) - time.time(), 0) if retry_date else 0
