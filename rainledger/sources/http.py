"""Call the weather service from the executors.

Fetching is a side effect that Spark repeats whenever it recomputes the DataFrame, so jobs persist the
responses with a single action and work from the stored copy.

The rate limit applies to the whole job. Connections use staggered wall-clock time slots, so they need
no coordination. Adding connections helps with slow responses but does not raise the rate limit.
"""

import datetime
import email.utils
import http.client
import json
import math
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainledger.session import register_pickle_by_value
from rainledger.sources import service
from rainledger.sources.service import (
    EXCHANGE_COLUMNS,
    MIN_HTTP_ERROR_STATUS,
    HTTP_OK,
    FetchPolicy,
)


class Reply(NamedTuple):
    """An HTTP status and body, with the ``Retry-After`` delay in seconds."""

    status: int
    body: str
    retry_after: float = 0.0


# (url, headers, timeout in seconds) -> the fields of an Reply. Raises OSError if there is no response.
Transport = Callable[[str, Mapping[str, str], float], tuple]

KEY_PLACEHOLDER = "{api_key}"
DEFAULT_CONNECTIONS = 4

_RESPONSE_SCHEMA = "attempt int, fetched_at timestamp, status int, body string"
_RESPONSE_ARROW_TYPES = {
    "attempt": pa.int32(),
    "fetched_at": pa.timestamp("us", "UTC"),
    "status": pa.int32(),
    "body": pa.string(),
}
_MAX_BUFFERED_RESPONSES = 128


def _parse_retry_after(headers: Mapping[str, str] | None) -> float:
    """Return the delay in seconds from the ``Retry-After`` header, which holds either seconds or a date."""
    value = (headers or {}).get("Retry-After", "").strip()
    if value.isdecimal():
        return float(value)
    retry_date = email.utils.parsedate_tz(value)
    return (
        max(email.utils.mktime_tz(retry_date) - time.time(), 0.0) if retry_date else 0.0
    )


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> Reply:
    """Send a GET request with urllib. This is the default transport."""
    if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
        raise OSError("Only http and https URLs are fetched.")
    try:
        with urllib.request.urlopen(
            urllib.request.Request(url, headers=dict(headers)), timeout=timeout
        ) as response:
            return Reply(
                response.status, response.read().decode("utf-8", errors="replace")
            )
    except urllib.error.HTTPError as error:
        return Reply(error.code, "", _parse_retry_after(error.headers))


def _refuse_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _is_json(body: str) -> bool:
    try:
        json.loads(body, parse_constant=_refuse_constant)
    except (ValueError, RecursionError):
        return False
    return True


@dataclass
class _Connection:
    """Allocates a connection's request slots: every ``cycle`` seconds from ``first_turn``, never before ``free_at``."""

    first_turn: float = 0.0
    cycle: float = 0.0
    free_at: float = 0.0

    def take_turn(self, not_before: float) -> float:
        slot_time = max(not_before, self.free_at, self.first_turn)
        if self.cycle:
            slot_time = self.first_turn + self.cycle * math.ceil(
                round((slot_time - self.first_turn) / self.cycle, 4)
            )
        self.free_at = slot_time + self.cycle
        return slot_time


@dataclass(frozen=True)
class HttpService:
    """Fetches the ``url`` of every request, using ``connections`` parallel tasks.

    A request with a ``due_ms`` is not sent until that many milliseconds after the start.
    ``token`` is sent as a header. ``access_key`` replaces ``{api_key}`` in the URL at request
    time. Neither secret ever appears in a column, a query plan or a log.
    """

    policy: FetchPolicy
    connections: int = DEFAULT_CONNECTIONS
    token: str | None = field(default=None, repr=False)
    access_key: str | None = field(default=None, repr=False)
    transport: Transport = http_get
    sleep: Callable[[float], None] = time.sleep
    clock: Callable[[], float] = time.time

    @classmethod
    def from_environment(
        cls, policy: FetchPolicy, connections: int = DEFAULT_CONNECTIONS
    ) -> "HttpService":
        """Create a service that authenticates with the WEATHER_TOKEN environment variable, if set."""
        return cls(policy, connections, token=os.environ.get("WEATHER_TOKEN"))

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        schema = StructType(
            [*requests_df.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)]
        )
        partitioned_df = requests_df.repartition(self.connections)
        if "due_ms" in requests_df.columns and self.policy.pause_seconds:
            slot = F.floor(F.col("due_ms") / (1000 * self.policy.pause_seconds))
            partitioned_df = requests_df.repartitionById(
                self.connections, (slot % self.connections).cast("int")
            )
            partitioned_df = partitioned_df.sortWithinPartitions("due_ms")
        start_time = self.clock() + self.policy.pause_seconds
        fetched_df = partitioned_df.mapInArrow(
            lambda batches: self._fetch_partition(batches, start_time), schema
        )
        responses_df = fetched_df.withColumn(
            "response_id", F.xxhash64(*requests_df.columns, "fetched_at")
        )
        return responses_df.select(*requests_df.columns, *EXCHANGE_COLUMNS)

    def fetch(self, url: str, limiter: _Connection | None = None) -> dict:
        """Fetch one URL, retrying until the policy accepts the response or its attempts are exhausted."""
        limiter = limiter or _Connection()
        if self.access_key:
            url = url.replace(
                KEY_PLACEHOLDER, urllib.parse.quote(self.access_key, safe="")
            )
        attempt = 1
        status, body = self._call(url, limiter, delay=0.0)
        while body is None and attempt < self.policy.attempts:
            attempt += 1
            status, body = self._call(url, limiter, self.policy.retry_delay_seconds)
        return {
            "attempt": attempt,
            "fetched_at": datetime.datetime.now(datetime.UTC),
            "status": status,
            "body": body,
        }

    def _call(
        self, url: str, limiter: _Connection, delay: float
    ) -> tuple[int | None, str | None]:
        now = self.clock()
        if (wait_seconds := limiter.take_turn(now + delay) - now) > 0:
            self.sleep(wait_seconds)
        headers = {"token": self.token} if self.token else {}
        try:
            status, body, retry_after = Reply(
                *self.transport(url, headers, self.policy.timeout_seconds)
            )
        except (OSError, ValueError, http.client.HTTPException):
            return None, None
        limiter.free_at = max(limiter.free_at, self.clock() + retry_after)
        is_accepted = (
            status == HTTP_OK and _is_json(body)
            if self.policy.strict
            else status < MIN_HTTP_ERROR_STATUS
        )
        return status, body if is_accepted else None

    def _fetch_partition(
        self, batches: Iterator[pa.RecordBatch], start_time: float
    ) -> Iterator[pa.RecordBatch]:
        pause = self.policy.pause_seconds
        limiter = _Connection(
            start_time + TaskContext.get().partitionId() * pause,
            self.connections * pause,
        )
        for batch in batches:
            for offset in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
                chunk = batch.slice(offset, _MAX_BUFFERED_RESPONSES)
                responses = []
                for request in chunk.to_pylist():
                    limiter.free_at = max(
                        limiter.free_at, start_time + request.get("due_ms", 0) / 1000
                    )
                    responses.append(self.fetch(request["url"], limiter))
                for name, arrow_type in _RESPONSE_ARROW_TYPES.items():
                    chunk = chunk.append_column(
                        name,
                        pa.array(
                            [response[name] for response in responses], arrow_type
                        ),
                    )
                yield chunk


register_pickle_by_value(__name__)
register_pickle_by_value(service.__name__)
