"""Test incremental batch and streaming tables with late-arriving data."""

import dataclasses

import pyarrow.parquet as pq
import pytest

from rainledger.history.versions import snapshot_as_of, build_versions
from rainledger.plans.compaction import compact
from rainledger.plans.incremental import DailyTable, HourlyTable, MonthlyReport
from rainledger.schema import BRONZE_SCHEMA
from rainledger.sources.dataset import SCHEMAS, default_locations
from rainledger.streaming.alerts import DroughtAlerts, HeavyRainAlerts
from rainledger.streaming.feeds import FeedSessions
from rainledger.streaming.ingest import BronzeIngestion
from rainledger.streaming.live import read_file_stream
from rainledger.streaming.weather import CurrentConditions, DailyClimate
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_bronze_df,
    instant,
    make_hourly_bronze_rows,
    make_bronze_row,
    stop,
    collect_tuples,
)

EARLY = instant("2024-02-01T06:00")
LATE = instant("2024-03-01T06:00")


def append_to_bronze(warehouse, rows):
    warehouse.bronze.append(make_bronze_df(warehouse.spark, rows))
    return warehouse.bronze


def test_single_site_backfill_rewrites_only_its_bucket(spark, warehouse):
    hourly = HourlyTable(warehouse)
    hourly.merge(
        make_bronze_df(
            spark, [make_bronze_row(latitude=float(site)) for site in range(40)]
        )
    )
    files_before = set(hourly.table.read().inputFiles())
    reopened = HourlyTable(dataclasses.replace(warehouse, buckets=99))
    reopened.merge(
        make_bronze_df(
            spark, make_hourly_bronze_rows("2024-01-01", [{}] * 24, latitude=7.0)
        )
    )
    assert (
        len(files_before) == warehouse.buckets
        and len(files_before - set(hourly.table.read().inputFiles())) == 1
    )
    assert hourly.read().count() == 63


def test_hourly_merge_is_idempotent_and_order_independent(spark, warehouse):
    hourly = HourlyTable(warehouse)
    older_df = make_bronze_df(
        spark,
        make_hourly_bronze_rows(
            "2024-01-31T21:00", [{"precipitation": 1.0}] * 3, _loaded_at=EARLY
        ),
    )
    newer_df = make_bronze_df(
        spark,
        make_hourly_bronze_rows(
            "2024-01-31T22:00", [{"precipitation": 1.0}, {}, {}], _loaded_at=LATE
        ),
    )
    for batch_df in (older_df, newer_df, newer_df, older_df):
        hourly.merge(batch_df)
    changes_df = (
        hourly.read(changes_after_version=1)
        .orderBy("medido_em")
        .select("chuva_mm", "change")
    )
    assert collect_tuples(changes_df) == [
        (1, "untouched"),
        (1, "reloaded"),
        (None, "updated"),
        (None, "inserted"),
    ]
    assert (
        hourly.read(changes_after_version=2).filter("change != 'untouched'").isEmpty()
    )


def test_refresh_rewrites_only_affected_quarters_and_is_idempotent(spark, warehouse):
    daily = DailyTable(warehouse, default_locations(spark))
    rows = [
        make_bronze_row(time, temperature_2m=20.0, _loaded_at=EARLY)
        for time in ("2021-01-01T00:00", "2024-01-01T00:00")
    ]
    daily.refresh(append_to_bronze(warehouse, rows))
    [unchanged_file] = [
        path for path in daily.table.read().inputFiles() if "2024-Q1" in path
    ]
    daily.refresh(
        append_to_bronze(
            warehouse,
            [make_bronze_row("2021-01-01T01:00", temperature_2m=20.1, _loaded_at=LATE)],
        )
    )
    daily.refresh(warehouse.bronze)
    assert (
        daily.table.version == 2 and unchanged_file in daily.table.read().inputFiles()
    )
    changes_df = daily.changes_since(LATE).selectExpr(
        "string(temperatura_media_c)", "horas_com_dados", "change"
    )
    assert sorted(collect_tuples(changes_df)) == [
        ("20.0", 1, "untouched"),
        ("20.1", 2, "updated"),
    ]


def test_restatement_updates_later_months_and_matches_full_rebuild(spark, warehouse):
    report = MonthlyReport(warehouse, default_locations(spark))
    rows = [
        make_bronze_row(f"{month}-01T00:00", precipitation=50.0)
        for month in ("2023-10", "2024-01")
    ]
    report.days.add(make_bronze_df(spark, [*rows, make_bronze_row(latitude=9.0)]))
    report.rebuild()
    restated_df = report.restate(
        report.days.add(
            make_bronze_df(
                spark, [make_bronze_row("2023-12-01T00:00", precipitation=9.0)]
            )
        )
    )
    assert collect_tuples(
        restated_df.orderBy("mes").select("chuva_acum_3m_mm", "change")
    ) == [(59, "inserted"), (109, "updated")]
    upserted_df = report.table.read()
    report.rebuild()
    assert_same_rows(upserted_df, report.table.read())
    with pytest.raises(RuntimeError, match="count those rows again"):
        report.refresh(append_to_bronze(warehouse, rows))


def test_refresh_recovers_from_crash_between_daily_and_monthly_updates(
    spark, warehouse
):
    report = MonthlyReport(warehouse, default_locations(spark))
    rows = [
        make_bronze_row(precipitation=50.0, _loaded_at=EARLY),
        make_bronze_row(precipitation=40.0, _loaded_at=LATE),
    ]
    assert report.refresh(append_to_bronze(warehouse, rows[:1])).isEmpty()
    report.days.refresh(append_to_bronze(warehouse, rows[1:]))
    restated_df = report.refresh(warehouse.bronze)
    assert collect_tuples(
        restated_df.select("old_status_hidrico", "status_hidrico")
    ) == [("CRÍTICO", "ATENÇÃO")]


def test_snapshot_as_of_returns_point_in_time_values(spark):
    rows = [
        make_bronze_row(precipitation=1.0, _loaded_at=EARLY),
        make_bronze_row(precipitation=2.0, _loaded_at=LATE),
    ]
    versions_df = build_versions(make_bronze_df(spark, rows))
    snapshots = [
        collect_tuples(snapshot_as_of(versions_df, ts).select("chuva_mm"))
        for ts in (instant("2024-01-01T00:00"), EARLY, LATE)
    ]
    assert snapshots == [[], [(1,)], [(2,)]]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes any given rows to Parquet and runs the stream from its checkpoint until idle."""

    def run(live_table, rows=()):
        if rows:
            pq.write_table(
                make_arrow_table(rows, BRONZE_SCHEMA),
                tmp_path / f"{len(list(tmp_path.iterdir()))}.parquet",
            )
        live_table.start(
            read_file_stream(spark, str(tmp_path), BRONZE_SCHEMA)
        ).awaitTermination()
        return live_table.read()

    return run


def deliver_and_crash_after_write(deliver, live_table, rows):
    original_apply = live_table.apply
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(
            live_table,
            "apply",
            lambda changes, markers: stop(original_apply(changes, markers)),
        )
        deliver(live_table, rows)


def test_batch_replayed_after_crash_is_counted_once(spark, warehouse, deliver):
    live_table = DailyClimate(warehouse, default_locations(spark))
    deliver_and_crash_after_write(
        deliver, live_table, [make_bronze_row(precipitation=1.0)]
    )
    assert collect_tuples(
        deliver(live_table, [make_bronze_row(precipitation=2.0)]).select(
            "chuva_total_mm", "horas_com_dados"
        )
    ) == [(3, 2)]


def test_current_conditions_recover_from_crash_and_ignore_older_readings(
    warehouse, deliver
):
    live_table = CurrentConditions(warehouse)
    deliver_and_crash_after_write(
        deliver, live_table, [make_bronze_row("2024-01-02T00:00", temperature_2m=30.0)]
    )
    next_batch = [
        make_bronze_row("2021-01-01T00:00", temperature_2m=10.0, _loaded_at=LATE),
        make_bronze_row("2024-01-03T00:00"),
    ]
    assert collect_tuples(deliver(live_table, next_batch).select("temperatura_c")) == [
        (30,)
    ]


def test_drought_alert_is_retracted_after_rainfall_revision(warehouse, deliver):
    live_table = DroughtAlerts(warehouse)
    dry_month_rows = make_hourly_bronze_rows(
        "2024-01-01", [{"precipitation": 0.1}] * 480
    )
    assert collect_tuples(
        deliver(live_table, dry_month_rows * 2).select("rain_mm", "status_hidrico")
    ) == [(48, "CRÍTICO")]
    assert deliver(
        live_table, [make_bronze_row(precipitation=72.1, _loaded_at=LATE)]
    ).isEmpty()


def test_heavy_rain_windows_span_months_and_reflect_revisions(warehouse, deliver):
    live_table = HeavyRainAlerts(warehouse)
    assert deliver(
        live_table, [make_bronze_row("2023-12-31T23:00", precipitation=30.0)]
    ).isEmpty()
    alerts_df = deliver(
        live_table, [make_bronze_row("2024-01-01T11:00", precipitation=20.0)]
    ).selectExpr("string(window_start)")
    assert sorted(collect_tuples(alerts_df)) == [
        ("2023-12-31 12:00:00",),
        ("2023-12-31 18:00:00",),
    ]
    assert deliver(
        live_table, [make_bronze_row("2024-01-01T11:00", _loaded_at=LATE)]
    ).isEmpty()


def test_late_load_merges_two_sessions(warehouse, deliver):
    live_table = FeedSessions(warehouse)
    first, middle, last = (
        make_bronze_row(_loaded_at=instant(f"2024-01-{day_hour}:00"))
        for day_hour in ("01T00", "01T23", "02T12")
    )
    assert deliver(live_table, [first, last]).count() == 2
    assert collect_tuples(
        deliver(live_table, [middle, last]).select("loads", "row_count")
    ) == [(3, 4)]


def test_load_replayed_after_failed_session_upsert_is_counted_once(
    warehouse, deliver, monkeypatch
):
    live_table = FeedSessions(warehouse)
    monkeypatch.setattr(live_table.table, "upsert", stop)
    with pytest.raises(Exception, match="stopped by the test"):
        deliver(live_table, [make_bronze_row()] * 2)
    monkeypatch.undo()
    assert collect_tuples(
        deliver(live_table, [make_bronze_row()]).select("loads", "row_count")
    ) == [(1, 3)]


@pytest.mark.parametrize("kind", [DroughtAlerts, HeavyRainAlerts, FeedSessions])
def test_full_history_streams_have_no_stateful_operators(
    spark, warehouse, tmp_path, kind
):
    pq.write_table(
        make_arrow_table([make_bronze_row(precipitation=1.0)], BRONZE_SCHEMA),
        tmp_path / "rows.parquet",
    )
    query = kind(warehouse).start(read_file_stream(spark, str(tmp_path), BRONZE_SCHEMA))
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []


def test_streamed_responses_are_loaded_or_quarantined_exactly_once(
    spark, warehouse, tmp_path, monkeypatch
):
    # Synthetic responses.
    body = r'"{\"hourly\": {\"time\": [null]}}"'
    responses = [(1, 200, body), (1, 503, body), (99, 200, body), (1, 200, '"[]"')]
    lines = (
        f'{{"location_id": {location_id}, "status": {status}, "body": {text}}}'
        for location_id, status, text in responses
    )
    (tmp_path / "responses.json").write_text("\n".join(lines))
    ingestion = BronzeIngestion(warehouse, default_locations(spark))
    stream_df = read_file_stream(
        spark, str(tmp_path), SCHEMAS["daily_responses"], "json"
    )

    monkeypatch.setattr(ingestion.table, "append", stop)
    with pytest.raises(Exception, match="stopped by the test"):
        ingestion.start(stream_df).awaitTermination()
    monkeypatch.undo()
    for _ in range(2):
        ingestion.start(stream_df).awaitTermination()
    assert ingestion.read().count() == 1
    reasons = sorted(
        reason
        for (reason,) in collect_tuples(ingestion.quarantine.read().select("reason"))
    )
    assert reasons == ["HTTP 503", "not an object", "unknown location"]
