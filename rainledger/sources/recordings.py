"""Services that replay recorded responses, for reprocessing history without calling the weather API.

Recorded responses are filtered to the relevant attempts before being joined to the requests, so a
request with many recorded responses does not skew the join.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.json_text import is_json
from rainledger.operators.frames import first_per_key
from rainledger.operators.payloads import parse_payloads
from rainledger.operators.requests import BACKFILL_REQUEST_KEY, DAILY_REQUEST_KEY
from rainledger.sources.service import (
    ADHOC_POLICY,
    BACKFILL_POLICY,
    DAILY_POLICY,
    EXCHANGE_COLUMNS,
    MIN_HTTP_ERROR_STATUS,
    HTTP_OK,
    FetchPolicy,
    Service,
)


def _accepted_body(policy: FetchPolicy) -> Column:
    status, body = F.col("status"), F.col("body")
    return F.when(
        (
            (status == HTTP_OK) & is_json(body)
            if policy.strict
            else status < MIN_HTTP_ERROR_STATUS
        ),
        body,
    )


def replay_daily(
    responses_df: DataFrame, policy: FetchPolicy = DAILY_POLICY
) -> Service:
    """Replay each request's first accepted attempt, or else its last. Unrecorded requests are dropped as never made."""
    within_limit = F.col("attempt").between(1, policy.attempts)
    attempts_df = responses_df.withColumns(
        {
            "status": F.when(within_limit, F.col("status")),
            "body": F.when(within_limit, _accepted_body(policy)),
        }
    )
    is_failed = F.col("body").isNull()
    order_by = [
        is_failed,
        ~within_limit,
        F.when(is_failed, F.col("attempt")).desc(),
        "attempt",
        "response_id",
    ]
    final_df = first_per_key(attempts_df, DAILY_REQUEST_KEY, order_by).select(
        *DAILY_REQUEST_KEY, *EXCHANGE_COLUMNS
    )
    # Force a sort-merge join: Spark estimates the requests' size from the locations table and would broadcast them.
    return lambda requests_df: requests_df.join(
        final_df.hint("merge"), list(DAILY_REQUEST_KEY)
    )


def replay_backfill(responses_df: DataFrame, attempts: range = range(1, 2)) -> Service:
    """Replay each request's ``try_no``-th recorded response, for the given range of attempts.

    A first attempt with no response counts as unsent and gets nulls; a later one is dropped as never made.
    If the range covers several attempts, they are replayed until one returns a valid payload.
    """
    join_keys = list(BACKFILL_REQUEST_KEY)
    window = Window.partitionBy(*join_keys).orderBy("fetched_at", "response_id")
    ranked_df = responses_df.withColumn("number", F.row_number().over(window)).filter(
        F.col("number") < attempts.stop
    )
    replay_df = ranked_df.filter(F.col("number") >= attempts.start).withColumns(
        {
            "attempt": F.col("number") - attempts.start + 1,
            "body": _accepted_body(BACKFILL_POLICY),
        }
    )
    if len(attempts) > 1:
        prior_successes = F.count_if(F.col("defect").isNull()).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        replay_df = (
            parse_payloads(replay_df)
            .withColumn("loaded", prior_successes)
            .filter("loaded = 0")
        )
    replay_df, join_type = replay_df.select(*join_keys, *EXCHANGE_COLUMNS), (
        "left" if attempts.start == 1 else "inner"
    )
    return lambda requests_df: requests_df.filter(
        F.col("try_no") == attempts.start
    ).join(replay_df, join_keys, join_type)


def replay_restarts(
    responses_df: DataFrame, single_tries: int = 4
) -> Iterator[Service]:
    """Yield a service for each backfill restart until the recorded responses are exhausted.

    The first ``single_tries`` attempts take one pass each. After that, each restart doubles the total number
    of attempts, so a request with many recorded responses does not need one restart per response.
    """
    max_attempts = (
        responses_df.groupBy(*BACKFILL_REQUEST_KEY)
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )
    attempts_made = 1
    while attempts_made < max_attempts:
        end_attempt = (
            attempts_made + 1 if attempts_made < single_tries else 2 * attempts_made
        )
        yield replay_backfill(responses_df, range(attempts_made + 1, end_attempt + 1))
        attempts_made = end_attempt


def adhoc_exchanges(responses_df: DataFrame) -> DataFrame:
    """Convert recorded ad hoc responses to the output format of a live fetch. Each row is a separate request."""
    replay_df = responses_df.withColumns(
        {"attempt": F.lit(1), "body": _accepted_body(ADHOC_POLICY)}
    )
    return replay_df.select("url", *EXCHANGE_COLUMNS)
