"""Backfill historical data into bronze in monthly chunks. Failed chunks are skipped and remain pending.

A call's requests are planned once and persisted, so resuming on a later day requests the same chunks.
Each run puts the pending requests in one rate-limited queue and processes it in batches called waves. A
wave's responses are staged, then appended to bronze with the wave number as a checkpoint, then recorded in
the ledger. After an interruption, the next run keeps the committed waves and completes the last one from its
staged responses, so no chunk is loaded twice. Silver and gold are not rebuilt.
"""

import datetime
import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.feeds import backfill_source
from rainledger.functions.urls import DEFAULT_ENDPOINT, Endpoint
from rainledger.operators.frames import (
    null_safe_join,
    create_literal_df,
    union_by_name,
    semi_join,
    anti_join,
)
from rainledger.operators.payloads import (
    append_payloads,
    explode_payloads,
    parse_payloads,
)
from rainledger.operators.requests import (
    BACKFILL_REQUEST_KEY,
    build_backfill_requests,
    find_unknown_names,
    with_date_range,
)
from rainledger.operators.series import with_running_sums
from rainledger.plans.compaction import compact_if_needed
from rainledger.plans.report import LoadReport, build_load_report
from rainledger.session import materialize
from rainledger.sources.dataset import SCHEMAS
from rainledger.sources.service import MIN_HTTP_ERROR_STATUS, Service
from rainledger.sources.stored import PARTITION_COLUMN, StoredTable
from rainledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CHUNK_PAUSE_MS = 500
LOCATION_PAUSE_MS = 1000
WAVE_SECONDS = 600

_CALL_KEY = ["backfill_id"]
_ARGUMENTS = ("data_inicio", "data_fim", "localidades")
_QUEUE_ORDER = ("try_no", "backfill_id", "location_id", "start_date")


def classify_chunks(
    responses: DataFrame, keep_new_variables: bool = False
) -> DataFrame:
    """Add each request's ``outcome``, with a ``reason`` on failure or the parsed payload on success."""
    status = F.col("status")
    outcome = (
        F.when(F.col("response_id").isNull(), "not_sent")
        .when(status.isNull(), "timeout")
        .when(status >= MIN_HTTP_ERROR_STATUS, "http_error")
        .when(F.col("defect").isNotNull(), "bad_body")
        .otherwise("loaded")
    )
    reason = (
        F.when(status.isNull(), "no answer")
        .when(
            status >= MIN_HTTP_ERROR_STATUS,
            F.concat(F.lit("HTTP "), status.cast("string")),
        )
        .otherwise(F.col("defect"))
    )
    classified = parse_payloads(responses, keep_new_variables).withColumns(
        {"outcome": outcome, "reason": reason}
    )
    return classified.drop("url", "body", "defect")


def chunks_to_bronze_rows(chunks: DataFrame) -> DataFrame:
    """Explode the successful chunks from :func:`classify_chunks` into bronze rows."""
    return explode_payloads(chunks, backfill_source(F.col("nome")), F.col("fetched_at"))


def _request_delay() -> Column:
    """Return the delay in ms before an attempt: short between a location's chunks, longer between locations."""
    location_window = Window.partitionBy(
        "try_no", "backfill_id", "location_id"
    ).orderBy("start_date")
    return F.when(F.row_number().over(location_window) > 1, CHUNK_PAUSE_MS).otherwise(
        LOCATION_PAUSE_MS
    )


class Backfill:
    """Runs backfill calls and persists all progress in the warehouse.

    ``audit.backfill_calls`` records each call with its resolved dates, ``audit.unknown_locations`` every
    unmatched name, and ``audit.backfill_ledger`` every attempt. Each wave covers ``wave_seconds`` of the queue.
    ``None`` processes each run as one wave without rate limiting, which suits replaying recorded responses.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        wave_seconds: int | None = WAVE_SECONDS,
        keep_new_variables: bool = False,
    ):
        self.warehouse = warehouse
        self.calls = warehouse.table("audit", "backfill_calls")
        self.unknown = warehouse.table("audit", "unknown_locations")
        self.ledger = warehouse.table("audit", "backfill_ledger")
        self._plan = warehouse.state("backfill_plan")
        self._wave_seconds = wave_seconds
        self._keep_new_variables = keep_new_variables

    def register(
        self,
        calls: DataFrame,
        locations: DataFrame,
        endpoint: Endpoint = DEFAULT_ENDPOINT,
    ) -> None:
        """Store new calls with their requests. A known call keeps its own, and must not name other arguments."""
        if self.calls.exists:
            existing_calls = self.calls.read().select(
                *_CALL_KEY, F.struct(*_ARGUMENTS).alias("stored")
            )
            conflict_sql = " OR ".join(
                f"({name} != '' AND {name} IS DISTINCT FROM stored.{name})"
                for name in _ARGUMENTS
            )
            if (
                conflict := calls.join(existing_calls, _CALL_KEY)
                .filter(conflict_sql)
                .first()
            ):
                raise ValueError(
                    f"Backfill {conflict.backfill_id} was started with other arguments: {conflict.stored}"
                )
            calls = anti_join(calls, existing_calls, _CALL_KEY)
            if calls.isEmpty():
                return
        # Commit the calls last, so that a retry before then overwrites the partitions written by this attempt.
        batch_id = str(self.calls.version + 1)
        self._plan.replace_parts(
            build_backfill_requests(calls, locations, endpoint).withColumn(
                PARTITION_COLUMN, F.lit(batch_id)
            ),
            [batch_id],
        )
        self.unknown.replace_parts(
            find_unknown_names(calls, locations).withColumn(
                PARTITION_COLUMN, F.lit(batch_id)
            ),
            [batch_id],
        )
        self.calls.append(with_date_range(calls))
        if batch_id in self.unknown.parts:
            log.warning(
                "Ignoring unknown locations; %s lists them",
                self.unknown.entry.identifier,
            )

    def run(self, service: Service, calls: DataFrame | None = None) -> LoadReport:
        """Attempt each pending chunk once for the given calls, or for all registered calls by default."""
        first_wave = min(self.waves(service, calls))
        attempts = self.ledger.read().filter(F.col("wave_no") >= first_wave)
        rows_loaded, failed_count = attempts.agg(
            F.zeroifnull(F.sum("rows_loaded")), F.count_if(F.col("outcome") != "loaded")
        ).first()
        return build_load_report("Backfill", self.warehouse, rows_loaded, failed_count)

    def waves(self, service: Service, calls: DataFrame | None = None) -> Iterator[int]:
        """Run the backfill one wave at a time, yielding each wave number once it is committed."""
        if self._answers(self.ledger.version + 1).exists:
            self._settle(self.ledger.version + 1)
        for requests in self._cut_into_waves(self.owed(calls)):
            wave_no = self.ledger.version + 1
            self._answers(wave_no).replace(
                classify_chunks(service(requests), self._keep_new_variables)
            )
            self._settle(wave_no)
            yield wave_no

    def owed(self, calls: DataFrame | None = None) -> DataFrame:
        """Return the pending requests, each with its next attempt number as ``try_no``."""
        requests = (
            self._plan.read()
            if calls is None
            else semi_join(self._plan.read(), calls, _CALL_KEY)
        )
        if not self.ledger.exists:
            return requests.withColumn("try_no", F.lit(1))
        pending_requests = null_safe_join(
            requests, self._progress(), BACKFILL_REQUEST_KEY, "left"
        ).filter("loaded_on IS NULL")
        return pending_requests.select(
            *requests.columns, (F.zeroifnull("tries") + 1).alias("try_no")
        )

    def account(self) -> DataFrame:
        """Write pending requests to ``audit.backfill_owed`` and return a progress summary for each call."""
        pending_table = self.warehouse.table("audit", "backfill_owed")
        pending_table.replace(self.owed())
        combined = union_by_name(
            [
                self.calls.read().select(*_CALL_KEY),
                self._progress(),
                pending_table.read().select(*_CALL_KEY, "try_no"),
            ]
        )
        return combined.groupBy(*_CALL_KEY).agg(
            (F.count("loaded_on") + F.count("try_no")).alias("planned"),
            F.count_if(F.col("loaded_on") == 1).alias("loaded_first"),
            F.count_if(F.col("loaded_on") > 1).alias("loaded_on_restart"),
            F.count("try_no").alias("still_owed"),
            F.zeroifnull(F.sum("rows_loaded")).alias("rows_loaded"),
        )

    def queues(self) -> DataFrame:
        """Return the ledger as one queue per run date, with each attempt's ``due_ms`` and cumulative ``rows_so_far``."""
        attempts = self.ledger.read().withColumns(
            {"due_ms": _request_delay(), "rows_so_far": F.col("rows_loaded")}
        )
        cumulative = with_running_sums(
            attempts, ["run_date"], _QUEUE_ORDER, ["due_ms", "rows_so_far"]
        )
        return cumulative.withColumn("due_ms", F.col("due_ms") - LOCATION_PAUSE_MS)

    def _progress(self) -> DataFrame:
        return (
            self.ledger.read()
            .groupBy(*BACKFILL_REQUEST_KEY)
            .agg(
                F.max("try_no").alias("tries"),
                F.max(F.when(F.col("outcome") == "loaded", F.col("try_no"))).alias(
                    "loaded_on"
                ),
                F.sum("rows_loaded").alias("rows_loaded"),
            )
        )

    def _cut_into_waves(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Split the queue into waves in run date order. Each ``due_ms`` is relative to the start of its wave."""
        if self._wave_seconds is None:
            yield requests
            return
        order_cols = ["run_date", *_QUEUE_ORDER]
        due_ms = F.col("due_ms") - LOCATION_PAUSE_MS
        wave_ms = self._wave_seconds * 1000
        queue = with_running_sums(
            requests.withColumn("due_ms", _request_delay()), [], order_cols, ["due_ms"]
        )
        queue = materialize(
            queue.withColumns(
                {"wave": F.floor(due_ms / wave_ms), "due_ms": due_ms % wave_ms}
            )
        )
        for wave in range((queue.agg(F.max("wave")).first()[0] or 0) + 1):
            yield queue.filter(F.col("wave") == wave).drop("wave")

    def _answers(self, wave_no: int) -> StoredTable:
        return self.warehouse.state(f"backfill_waves/{wave_no}")

    def _settle(self, wave_no: int) -> None:
        chunks = self._answers(wave_no).read()
        bronze = self.warehouse.bronze
        if bronze.marks.get("backfill_wave", 0) < wave_no:
            compact_if_needed(bronze)
            append_payloads(
                bronze,
                chunks,
                backfill_source(F.col("nome")),
                marks={"backfill_wave": wave_no},
            )
        self.ledger.append(
            chunks.select(
                "run_date",
                *BACKFILL_REQUEST_KEY,
                (F.col("try_no") + F.coalesce("attempt", F.lit(1)) - 1).alias("try_no"),
                "response_id",
                "status",
                "outcome",
                F.col("hours").cast("bigint").alias("rows_loaded"),
                "reason",
                F.lit(wave_no).alias("wave_no"),
            )
        )


def run_backfill(
    warehouse: Warehouse,
    locations: DataFrame,
    service: Service,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
    names: str | None = None,
    *,
    today: datetime.date | None = None,
    backfill_id: int | None = None,
    endpoint: Endpoint = DEFAULT_ENDPOINT,
    keep_new_variables: bool = False,
) -> LoadReport:
    """Backfill a date range for the comma-separated ``names``, by default all locations for two years up to yesterday.

    To resume a call and fetch its pending chunks, pass just the logged ``backfill_id``.
    """
    now = datetime.datetime.now()
    backfill_id = int(now.timestamp() * 1000) if backfill_id is None else backfill_id
    log.info("Running backfill %d", backfill_id)
    call_row = (backfill_id, today or now.date(), start, end, names)
    calls = create_literal_df(warehouse.spark, [call_row], SCHEMAS["backfill_runs"])
    backfill = Backfill(warehouse, keep_new_variables=keep_new_variables)
    backfill.register(calls, locations, endpoint)
    return backfill.run(service, calls)
