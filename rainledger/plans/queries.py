"""Entry points that run the jobs against a directory of input tables.

Each call uses a new scratch warehouse in the shared directory, so the input is never modified. Recorded
responses are replayed in place of the weather service.
"""

import datetime
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.functions.urls import Endpoint
from rainledger.operators.requests import (
    BACKFILL_REQUEST_KEY,
    build_backfill_requests,
    daily_requests,
    summarise_calls,
    find_unknown_names,
)
from rainledger.plans import compaction, maintenance
from rainledger.plans.adhoc import AdhocIngestion
from rainledger.plans.backfill import Backfill, chunks_to_bronze_rows, classify_chunks
from rainledger.plans.daily import LOADED, DailyLoad, run_daily
from rainledger.plans.incremental import DailyTable, HourlyTable, MonthlyReport
from rainledger.plans.rollback import Rollback, find_invalid_loads
from rainledger.quality.profiles import profile_variables
from rainledger.sources.dataset import (
    read_bronze,
    read_locations,
    read_table,
    table_path,
)
from rainledger.sources.http import HttpService
from rainledger.sources.recordings import (
    adhoc_exchanges,
    replay_backfill,
    replay_daily,
    replay_restarts,
)
from rainledger.sources.service import BACKFILL_POLICY, Service, unsent
from rainledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# By default, incremental jobs are seeded with the loads before this timestamp and then merge the rest.
DEFAULT_CUTOFF = datetime.datetime(2024, 2, 15, tzinfo=datetime.UTC)

# Replays never send the access key, so a placeholder is enough.
_REPLAY_KEY = "replay"


def _warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.scratch(spark, bronze_path=table_path(data_dir, "raw_hourly"))


def _recorded_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Service, list[datetime.date]]:
    responses = read_table(spark, data_dir, "daily_responses")
    run_dates = responses.agg(F.sort_array(F.collect_set("run_date"))).first()[0]
    return read_locations(spark, data_dir), replay_daily(responses), run_dates


def _backfill_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = build_backfill_requests(
        read_table(spark, data_dir, "backfill_runs"), read_locations(spark, data_dir)
    )
    return replay_backfill(read_table(spark, data_dir, "backfill_responses"))(
        requests.withColumn("try_no", F.lit(1))
    )


def _recorded_backfill(
    spark: SparkSession, data_dir: str, warehouse: Warehouse, **options: bool
) -> Backfill:
    backfill = Backfill(warehouse, wave_seconds=None, **options)
    backfill.register(
        read_table(spark, data_dir, "backfill_runs"), read_locations(spark, data_dir)
    )
    backfill.run(replay_backfill(read_table(spark, data_dir, "backfill_responses")))
    return backfill


def daily_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request URL for each recorded run date and location."""
    locations, _, run_dates = _recorded_runs(spark, data_dir)
    return daily_requests(locations, run_dates).drop("nome")


def daily_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the daily responses as JSON and return each request's outcome after retries."""
    load = DailyLoad(Warehouse.scratch(spark))
    load.extract(*_recorded_runs(spark, data_dir))
    return load.extract_report()


def daily_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows added by the daily runs. A run with any failure adds no rows."""
    warehouse = Warehouse.scratch(spark)
    DailyLoad(warehouse).run(*_recorded_runs(spark, data_dir))
    return warehouse.bronze.read()


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze row counts for each run after a simulated crash and recovery.

    The job is interrupted at the worst point: after appending a run but before recording it. It is then
    restarted twice, using only persisted state.
    """
    warehouse = _warehouse_with_history(spark, data_dir)
    locations, service, run_dates = _recorded_runs(spark, data_dir)
    interrupted_load = DailyLoad(warehouse)
    interrupted_load.extract(locations, service, run_dates)
    payloads = interrupted_load.read_back(run_dates)
    interrupted_load.append(
        [
            run
            for run in interrupted_load.judge(run_dates, payloads)
            if run.state == LOADED
        ][:1],
        payloads,
    )

    DailyLoad(warehouse).run(locations, service, run_dates)
    noop_load = DailyLoad(warehouse)
    noop_load.run(locations, service, run_dates)
    return noop_load.stored_runs()


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one request URL per backfill call, selected location and monthly chunk."""
    calls = read_table(spark, data_dir, "backfill_runs")
    locations = read_locations(spark, data_dir)
    return build_backfill_requests(calls, locations).drop("run_date", "nome")


def backfill_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and request count for each backfill call, without sending any requests."""
    return summarise_calls(
        read_table(spark, data_dir, "backfill_runs"), read_locations(spark, data_dir)
    )


def unknown_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names in backfill calls that match no configured location."""
    return find_unknown_names(
        read_table(spark, data_dir, "backfill_runs"), read_locations(spark, data_dir)
    )


def live_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every planned backfill request to WEATHER_URL and return the outcomes. Responses are stored, not loaded.

    If WEATHER_URL is not set, every request is reported as not sent.
    """
    if os.environ.get("WEATHER_URL"):
        service = HttpService.from_environment(BACKFILL_POLICY)
        endpoint = Endpoint.from_environment()
    else:
        log.warning("WEATHER_URL is not set, so no request is sent")
        service, endpoint = unsent, Endpoint()
    calls = read_table(spark, data_dir, "backfill_runs")
    locations = read_locations(spark, data_dir)
    requests = build_backfill_requests(calls, locations, endpoint)
    exchanges = Warehouse.scratch(spark).table("bronze", "backfill_exchanges")
    exchanges.replace(service(requests))
    return classify_chunks(exchanges.read()).select(
        *BACKFILL_REQUEST_KEY, "status", "outcome", "reason", "hours"
    )


def backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze rows added by one pass over all backfill calls."""
    return _recorded_backfill(
        spark, data_dir, Warehouse.scratch(spark)
    ).warehouse.bronze.read()


def backfill_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger of one backfill pass, with each request's status, outcome and loaded row count."""
    ledger = _recorded_backfill(spark, data_dir, Warehouse.scratch(spark)).ledger.read()
    return ledger.select(
        *BACKFILL_REQUEST_KEY, "response_id", "status", "outcome", "rows_loaded"
    )


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each backfill call after restarts have retried its pending chunks."""
    backfill = _recorded_backfill(spark, data_dir, Warehouse.scratch(spark))
    for restart_service in replay_restarts(
        read_table(spark, data_dir, "backfill_responses")
    ):
        backfill.run(restart_service)
    return backfill.account()


def paced_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attempt in each day's backfill queue with its scheduled time, after a simulated crash and recovery.

    The job is interrupted after its first wave, which is sized to end partway through the first attempts. It is
    then resumed and restarted, using only persisted state.
    """
    warehouse = Warehouse.scratch(spark)
    responses = read_table(spark, data_dir, "backfill_responses")
    backfill = Backfill(warehouse)
    backfill.register(
        read_table(spark, data_dir, "backfill_runs"), read_locations(spark, data_dir)
    )
    request_count = backfill.owed().count()
    next(
        Backfill(warehouse, wave_seconds=request_count // 4 + 1).waves(
            replay_backfill(responses)
        )
    )
    Backfill(warehouse, wave_seconds=request_count + 1).run(replay_backfill(responses))
    for restart_service in replay_restarts(responses):
        Backfill(warehouse, wave_seconds=None).run(restart_service)
    outcome_columns = ("response_id", "outcome", "rows_loaded", "rows_so_far")
    return (
        Backfill(warehouse)
        .queues()
        .select("run_date", *BACKFILL_REQUEST_KEY, "try_no", "due_ms", *outcome_columns)
    )


def adhoc_ingest(
    spark: SparkSession, data_dir: str, access_key: str | None = _REPLAY_KEY
) -> DataFrame:
    """Return the bronze rows loaded from the recorded ad hoc calls."""
    warehouse = Warehouse.scratch(spark)
    AdhocIngestion(warehouse, access_key).load(
        adhoc_exchanges(read_table(spark, data_dir, "adhoc_responses"))
    )
    return warehouse.bronze.read()


def bronze_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts per source before and after rebuilding bronze from all recorded payloads."""
    locations, daily_service, run_dates = _recorded_runs(spark, data_dir)
    rows = maintenance.rebuild_bronze_rows(
        daily=daily_service(daily_requests(locations, run_dates)),
        backfill=_backfill_exchanges(spark, data_dir),
        adhoc=adhoc_exchanges(read_table(spark, data_dir, "adhoc_responses")),
    )
    return maintenance.replace_bronze(
        _warehouse_with_history(spark, data_dir).bronze, rows
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze and return a summary of each monthly partition."""
    bronze = _warehouse_with_history(spark, data_dir).bronze
    compaction.compact(bronze)
    return compaction.describe_months(bronze.read())


def hourly_upsert(
    spark: SparkSession, data_dir: str, cutoff: datetime.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge the loads at or after ``cutoff`` and return the hourly table with each row's change type."""
    bronze = read_bronze(spark, data_dir)
    hourly = HourlyTable(Warehouse.scratch(spark))
    hourly.merge(bronze.filter(F.col("_loaded_at") < cutoff))
    starting_version = hourly.table.version
    hourly.merge(bronze.filter(F.col("_loaded_at") >= cutoff))
    return hourly.read(changes_after_version=starting_version)


def daily_climate_incremental(
    spark: SparkSession, data_dir: str, cutoff: datetime.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Refresh the daily table with the loads at or after ``cutoff`` and return it with each row's change type."""
    warehouse = Warehouse.scratch(spark)
    is_incremental = (F.col("_loaded_at") >= cutoff).eqNullSafe(True)
    daily = DailyTable(warehouse, read_locations(spark, data_dir))
    for batch_filter in (~is_incremental, is_incremental):
        warehouse.bronze.append(read_bronze(spark, data_dir).filter(batch_filter))
        daily.refresh(warehouse.bronze)
    return daily.changes_since(cutoff)


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly report rows that the recorded backfills insert or update."""
    report = MonthlyReport(Warehouse.scratch(spark), read_locations(spark, data_dir))
    report.days.add(read_bronze(spark, data_dir))
    report.rebuild()
    late_rows = chunks_to_bronze_rows(
        classify_chunks(_backfill_exchanges(spark, data_dir))
    )
    return report.restate(report.days.add(late_rows))
