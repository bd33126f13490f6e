"""Scheduled daily job: fetch yesterday and today for every location, append to bronze, rebuild the layers.

Each run is loaded into bronze atomically. It adds no rows if any of its requests failed or any of its
payloads is missing or invalid. A failed run does not block other runs.
"""

import datetime
import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.feeds import daily_source
from rainledger.functions.json_text import is_falsy_json, record_count
from rainledger.functions.urls import DEFAULT_ENDPOINT, Endpoint
from rainledger.operators.frames import create_literal_df
from rainledger.operators.payloads import append_payloads, parse_payloads
from rainledger.operators.requests import DAILY_REQUEST_KEY, daily_requests
from rainledger.operators.series import running_totals
from rainledger.plans.layers import DERIVED_MODELS, Layers
from rainledger.plans.report import LoadReport, build_load_report
from rainledger.schema import BRONZE_SCHEMA
from rainledger.session import materialize
from rainledger.sources.service import Service
from rainledger.sources.stored import PARTITION_COLUMN
from rainledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
FETCH_FAILED = "fetch_failed"
LOAD_FAILED = "load_failed"

_BATCH_PREFIX = "daily-"
_DATE_BITS = datetime.date.max.toordinal().bit_length()
_RUN_VALIDATION_SCHEMA = "run_date date, state string, reason string, row_count bigint"


class RunValidation(NamedTuple):
    """Validation result for a run: its state, one failure reason if it failed, and the number of rows it adds."""

    run_date: datetime.date
    state: str
    reason: str | None
    row_count: int


def classify_responses(exchanges: DataFrame) -> DataFrame:
    """Add each request's ``outcome`` (failed, empty or landed) and the number of ``records`` in its response."""
    body = F.col("body")
    outcome = (
        F.when(body.isNull(), "failed")
        .when(is_falsy_json(body), "empty")
        .otherwise("landed")
    )
    records = F.when(F.col("outcome") == "landed", record_count(body)).otherwise(0)
    return exchanges.withColumn("outcome", outcome).withColumn("records", records)


def validate_requests(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join classified requests to their parsed payloads and add a ``problem`` column, null for valid requests."""
    is_failed = F.col("outcome") == "failed"
    problem = (
        F.when(
            is_failed,
            F.coalesce(
                F.concat(F.lit("HTTP "), F.col("status").cast("string")),
                F.lit("timeout"),
            ),
        )
        .when((F.col("outcome") == "landed") & F.col("hours").isNull(), "missing file")
        .otherwise(F.col("defect"))
    )
    joined = requests.join(
        payloads.select(*DAILY_REQUEST_KEY, "defect", "hours"),
        list(DAILY_REQUEST_KEY),
        "left",
    )
    return joined.select(
        *DAILY_REQUEST_KEY, "outcome", "hours", problem.alias("problem")
    )


def validate_runs(validated_requests: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`validate_requests` into one :class:`RunValidation` row per run."""
    error_message = F.concat(
        F.lit("location "), F.col("location_id").cast("string"), F.lit(": "), "problem"
    )
    runs = validated_requests.groupBy("run_date").agg(
        F.min(F.when(F.col("outcome") == "failed", error_message)).alias(
            "fetch_problem"
        ),
        F.min(error_message).alias("any_problem"),
        F.zeroifnull(F.sum("hours")).alias("hours"),
    )
    is_valid = F.col("any_problem").isNull()
    return runs.select(
        "run_date",
        F.when(is_valid, LOADED)
        .when(F.col("fetch_problem").isNull(), LOAD_FAILED)
        .otherwise(FETCH_FAILED)
        .alias("state"),
        F.coalesce("fetch_problem", "any_problem").alias("reason"),
        F.when(is_valid, F.col("hours")).otherwise(0).alias("row_count"),
    )


def _batch_name() -> Column:
    return F.concat(F.lit(_BATCH_PREFIX), F.col("run_date").cast("string"))


class DailyLoad:
    """Loads daily runs into bronze. All state is persisted, so any step can be safely rerun.

    ``audit.daily_requests`` stores every request with its last HTTP status, ``audit.daily_runs`` the latest
    validation result for every run, and ``audit.daily_problems`` every error that prevented a run from loading.
    """

    def __init__(self, warehouse: Warehouse, keep_new_variables: bool = False):
        run_partition = F.col("run_date").cast("string")
        self.warehouse = warehouse
        self.landing = warehouse.landing("daily", run_partition)
        self.requests = warehouse.table("audit", "daily_requests", run_partition)
        self.finished = warehouse.table("audit", "daily_runs")
        self.problems = warehouse.table("audit", "daily_problems")
        self._keep_new_variables = keep_new_variables

    def run(
        self,
        locations: DataFrame,
        service: Service,
        run_dates: Collection[datetime.date],
        endpoint: Endpoint = DEFAULT_ENDPOINT,
        retry_failed: bool = False,
    ) -> LoadReport:
        """Extract and load pending runs. With ``retry_failed``, also refetch failed runs."""
        states = self.finished.marks
        extracted = self.requests.parts
        appended = self.warehouse.bronze.marks
        retry_dates = {
            day for day, state in states.items() if retry_failed and state != LOADED
        }
        refetch_dates = {
            day for day in retry_dates if _BATCH_PREFIX + day not in appended
        }
        pending_dates = [
            day
            for day in run_dates
            if str(day) not in states or str(day) in retry_dates
        ]
        if fetch_dates := [
            day
            for day in pending_dates
            if str(day) not in extracted or str(day) in refetch_dates
        ]:
            self.extract(locations, service, fetch_dates, endpoint)
        validations, rows_loaded = [], 0
        if pending_dates:
            payloads = self.read_back(pending_dates)
            validations = self.judge(pending_dates, payloads)
            rows_loaded = self.append(validations, payloads)
        self.warehouse.bronze.create_if_absent(BRONZE_SCHEMA)
        self.record(validations)
        return build_load_report(
            "Daily",
            self.warehouse,
            rows_loaded,
            sum(run.state != LOADED for run in validations),
        )

    def extract(
        self,
        locations: DataFrame,
        service: Service,
        run_dates: Collection[datetime.date],
        endpoint: Endpoint = DEFAULT_ENDPOINT,
    ) -> None:
        """Fetch the runs, write non-empty responses to the landing zone and store each request's outcome and status."""
        partitions = [str(day) for day in run_dates]
        responses = materialize(
            classify_responses(
                service(daily_requests(locations, run_dates, endpoint))
            ).drop("url")
        )
        landed = responses.filter("outcome = 'landed'").select(
            *DAILY_REQUEST_KEY, "nome", "fetched_at", "body"
        )
        self.landing.replace_parts(landed, partitions)
        self.requests.replace_parts(responses.drop("body"), partitions)

    def read_back(self, run_dates: Collection[datetime.date]) -> DataFrame:
        """Parse the runs' landed files and materialize the result for reuse in validation and loading."""
        partitions = {str(day) for day in run_dates}
        landed = self.landing.read(partitions - self.landing.lost_parts(partitions))
        return materialize(
            parse_payloads(landed, self._keep_new_variables).drop("body")
        )

    def judge(
        self, run_dates: Collection[datetime.date], payloads: DataFrame
    ) -> list[RunValidation]:
        """Validate each extracted run, store its errors and return the results in date order."""
        validated_requests = validate_requests(
            self.requests.read([str(day) for day in run_dates]), payloads
        )
        validations = sorted(
            RunValidation(*row) for row in validate_runs(validated_requests).collect()
        )
        if self.problems.exists or any(run.reason for run in validations):
            problems = validated_requests.filter("problem IS NOT NULL").select(
                *DAILY_REQUEST_KEY, "problem"
            )
            self.problems.upsert(
                problems,
                ["run_date"],
                scope=validated_requests.select("run_date").distinct(),
            )
        return validations

    def append(self, validations: Sequence[RunValidation], payloads: DataFrame) -> int:
        """Append the valid runs that are not yet in bronze, and return the number of new rows.

        A run's batch name is committed with its rows, so a crash before :meth:`record` cannot cause duplicates.
        """
        bronze = self.warehouse.bronze
        committed = bronze.marks
        pending_runs = [
            run
            for run in validations
            if run.state == LOADED and f"{_BATCH_PREFIX}{run.run_date}" not in committed
        ]
        if pending_runs:
            valid_payloads = payloads.filter(
                F.col("run_date").isin([run.run_date for run in pending_runs])
            )
            metadata = {
                f"{_BATCH_PREFIX}{run.run_date}": run.row_count for run in pending_runs
            }
            append_payloads(
                bronze,
                valid_payloads,
                daily_source(F.col("nome")),
                _batch_name().alias(PARTITION_COLUMN),
                marks=metadata,
            )
        return sum(run.row_count for run in pending_runs)

    def record(self, validations: Sequence[RunValidation]) -> None:
        """Record the runs as finished, whether they loaded or failed."""
        for run in validations:
            if run.state != LOADED:
                log.warning(
                    "Run %s added nothing: %s (%s)", run.run_date, run.state, run.reason
                )
        if states := {str(run.run_date): run.state for run in validations}:
            self.finished.upsert(
                create_literal_df(
                    self.warehouse.spark, validations, _RUN_VALIDATION_SCHEMA
                ),
                ["run_date"],
                states,
            )
        self.finished.create_if_absent(_RUN_VALIDATION_SCHEMA)

    def extract_report(self) -> DataFrame:
        """Return every stored request with its outcome and ``run_ok``, which is true if no request in its run failed."""
        requests = self.requests.read()
        is_failed = F.col("outcome") == "failed"
        failures = (
            requests.filter(is_failed).groupBy("run_date", "status").count().collect()
        )
        for run_date, status, count in failures:
            log.warning(
                "Run %s: %d requests failed, last HTTP status %s",
                run_date,
                count,
                status,
            )
        return requests.select(
            *DAILY_REQUEST_KEY,
            "start_date",
            "end_date",
            "outcome",
            F.when(~is_failed, F.col("response_id")).alias("response_id"),
            F.when(~is_failed, F.col("attempt")).alias("attempt"),
            "records",
            (~F.col("run_date").isin({failure.run_date for failure in failures})).alias(
                "run_ok"
            ),
        )

    def stored_runs(self) -> DataFrame:
        """Return each finished run with its bronze row count and the cumulative bronze row count through that run.

        Rows are attributed to a run by partition, so after compaction they count as earlier history.
        """
        runs = self.finished.read().select(
            "run_date", "state", _batch_name().alias("part")
        )
        # Rows that belong to no run get position 0, so they sort before every date.
        position = F.zeroifnull(F.datediff("run_date", F.lit("0001-01-01")) + 1).cast(
            "bigint"
        )
        partition_counts = materialize(
            runs.join(self.warehouse.bronze.rows_per_part(), "part", "full").select(
                "run_date",
                "state",
                F.zeroifnull("row_count").alias("rows_stored"),
                position.alias("position"),
            )
        )
        totals = running_totals(
            partition_counts.groupBy("position").agg(
                F.sum("rows_stored").alias("amount")
            ),
            _DATE_BITS,
        )
        run_counts = partition_counts.filter("run_date IS NOT NULL").join(
            totals, "position"
        )
        return run_counts.select(
            "run_date", "state", "rows_stored", F.col("total").alias("bronze_total")
        ).sort("run_date")


def run_daily(
    warehouse: Warehouse,
    locations: DataFrame,
    service: Service,
    run_dates: Collection[datetime.date],
    endpoint: Endpoint = DEFAULT_ENDPOINT,
    retry_failed: bool = False,
    count_reloads: bool = True,
    keep_new_variables: bool = False,
) -> LoadReport:
    """Load the runs into the warehouse, then rebuild and validate silver and gold from the full bronze table."""
    report = DailyLoad(warehouse, keep_new_variables).run(
        locations, service, run_dates, endpoint, retry_failed
    )
    Layers(warehouse, locations, count_reloads=count_reloads).build(DERIVED_MODELS)
    return report
