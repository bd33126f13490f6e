"""The weather service interface shared by the live and replay implementations.

A service takes a DataFrame of requests and returns each with its final response: ``response_id``,
``attempt``, ``fetched_at``, ``status`` and ``body``. A timeout has a null status. Only accepted responses
keep their body, so error pages, which may echo an access key, never propagate downstream.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Service = Callable[[DataFrame], DataFrame]

EXCHANGE_COLUMNS = {
    "response_id": "bigint",
    "attempt": "int",
    "fetched_at": "timestamp",
    "status": "int",
    "body": "string",
}

HTTP_OK = 200
MIN_HTTP_ERROR_STATUS = 400


@dataclass(frozen=True)
class FetchPolicy:
    """Timeout, rate limit and retry settings. Strict policies accept only HTTP 200 with JSON; others any non-error."""

    timeout_seconds: float
    pause_seconds: float
    attempts: int = 1
    retry_delay_seconds: float = 0.0
    strict: bool = True


DAILY_POLICY = FetchPolicy(
    timeout_seconds=30, pause_seconds=1.0, attempts=3, retry_delay_seconds=5.0
)
BACKFILL_POLICY = FetchPolicy(timeout_seconds=60, pause_seconds=0.5, strict=False)
ADHOC_POLICY = FetchPolicy(timeout_seconds=30, pause_seconds=1.0)


def unsent(requests: DataFrame) -> DataFrame:
    """Return the requests with null response columns, for use when no service is available."""
    return requests.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in EXCHANGE_COLUMNS.items()
        }
    )
