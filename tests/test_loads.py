"""Test API extraction and loading. The service, its responses and all keys and tokens are fake."""

import io
import itertools
import json
import urllib.error
import urllib.request
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql import functions as F

from rainledger.operators.payloads import explode_payloads, parse_payloads
from rainledger.plans.adhoc import AdhocIngestion, load_files
from rainledger.plans.backfill import Backfill, run_backfill
from rainledger.plans.daily import DailyLoad
from rainledger.session import register_pickle_by_value
from rainledger.sources.dataset import SCHEMAS
from rainledger.sources.http import HttpService
from rainledger.sources.recordings import replay_backfill, replay_restarts
from rainledger.sources.service import ADHOC_POLICY, BACKFILL_POLICY, DAILY_POLICY
from rainledger.sources.stored import StoredTable
from rainledger.sources.warehouse import Warehouse
from tests import awkward
from tests.support import (
    SimulatedCrash,
    day,
    get_executed_plan,
    make_df,
    instant,
    make_locations_df,
    stop,
    collect_tuples,
)

register_pickle_by_value(__name__)

RUN_DATES = [day("2024-03-01"), day("2024-03-02")]


def payload(date="2024-01-01"):
    hourly = {"time": [f"{date}T00:00", f"{date}T01:00"], "precipitation": [1.5, None]}
    return json.dumps(
        {"latitude": 1.01, "timezone": "América", "hourly": hourly},
        indent=4,
        ensure_ascii=False,
    )


def make_fake_service(policy, overrides=None):
    """Build a service that returns two hourly readings unless ``(latitude, end_date)`` is in ``overrides``."""

    def transport(url, headers, timeout):
        params = dict(parse_qsl(urlsplit(url).query))
        return (overrides or {}).get(
            (params["latitude"], params["end_date"]), (200, payload(params["end_date"]))
        )

    return HttpService(
        policy, connections=2, transport=transport, sleep=lambda seconds: None
    )


@pytest.fixture
def locations(spark):
    return make_locations_df(
        spark, [(1, "one", "One", 1.0, 1.0), (2, "two", "Two", 2.0, 2.0)]
    )


@pytest.fixture
def warehouse(spark, tmp_path, warehouse):
    return Warehouse(spark, str(tmp_path / "warehouse"), warehouse.suffix)


def crash_on_commit_to(monkeypatch, table_name):
    original_commit = StoredTable._commit
    monkeypatch.setattr(
        StoredTable,
        "_commit",
        lambda table, *args: (
            stop if table.root.endswith(table_name) else original_commit
        )(table, *args),
    )


def test_parse_payloads_classifies_invalid_bodies(spark):
    expected_defects = {
        **dict.fromkeys(
            [
                *awkward.VALID_BODIES,
                '{"a": 1, "a": 2}',
                '{"hourly": {"x": [{"a": 1, "a": 2}]}}',
            ],
            None,
        ),
        **dict.fromkeys(
            [*awkward.MALFORMED_JSON_BODIES, '{"hourly": {"precipitation": [NaN]}}'],
            "not JSON",
        ),
        None: "no body",
        "[{}]": "not an object",
        "null": "not an object",
        '{"hourly": {"precipitation": ["NaN"]}}': "wrong type",
        '{"hourly": {"time": "2024-01-01T00:00"}}': "wrong type",
        '{"hourly": {"time": ["a", "b"], "precipitation": [1]}}': "ragged arrays",
    }
    parsed_df = parse_payloads(
        make_df(spark, [(body,) for body in expected_defects], "body string")
    )
    assert dict(collect_tuples(parsed_df.select("body", "defect"))) == expected_defects


def test_missing_fields_become_nulls_without_dropping_rows(spark):
    parsed_df = parse_payloads(make_df(spark, [(payload(),)], "body string"))
    exploded_df = explode_payloads(parsed_df, F.lit("meteo"), F.current_timestamp())
    assert collect_tuples(
        exploded_df.select(
            "time", "precipitation", "temperature_2m", "latitude", "longitude"
        )
    ) == [
        ("2024-01-01T00:00", 1.5, None, 1.01, None),
        ("2024-01-01T01:00", None, None, 1.01, None),
    ]


@pytest.mark.parametrize(
    ("policy", "replies", "expected"),
    [
        (DAILY_POLICY, [(200, "{}")], (1, 200, "{}")),
        (
            DAILY_POLICY,
            [TimeoutError(), (200, "<html>"), (200, "[1]")],
            (3, 200, "[1]"),
        ),
        (DAILY_POLICY, [(203, "{}"), (500, ""), (401, "Unauthorized")], (3, 401, None)),
        (BACKFILL_POLICY, [(203, "<html>")], (1, 203, "<html>")),
        (BACKFILL_POLICY, [TimeoutError()], (1, None, None)),
    ],
)
def test_fetch_follows_retry_policy(monkeypatch, policy, replies, expected):
    calls, delays = [], []

    def fake_urlopen(request, timeout):
        reply = replies[len(calls)]
        calls.append((request.full_url, request.get_header("Token"), timeout))
        if isinstance(reply, Exception):
            raise reply
        if reply[0] >= 400:
            raise urllib.error.HTTPError(
                request.full_url, reply[0], reply[1], None, None
            )
        response = io.BytesIO(reply[1].encode())
        response.status = reply[0]
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    service = HttpService(
        policy, token="made-up", access_key="k&y", sleep=delays.append
    )
    result = service.fetch("https://weather.example/?key={api_key}")
    assert (result["attempt"], result["status"], result["body"]) == expected
    assert calls == [
        ("https://weather.example/?key=k%26y", "made-up", policy.timeout_seconds)
    ] * len(replies)
    assert delays == pytest.approx([policy.retry_delay_seconds] * (len(replies) - 1))
    assert "made-up" not in repr(service)


def simulate_request_times(requests_df, connections):
    """Return sorted request send times, using a fake clock that advances only on sleeps and response latency."""
    elapsed = []

    def transport(url, headers, timeout):
        elapsed.append(0.2)
        return 200, str(sum(elapsed[:-1]))

    clock_kwargs = {
        "sleep": lambda seconds: elapsed.append(seconds),
        "clock": lambda: sum(elapsed),
    }
    service = HttpService(
        BACKFILL_POLICY, connections, transport=transport, **clock_kwargs
    )
    responses_df = service(
        requests_df.withColumn("url", F.lit("https://weather.example/"))
    )
    return sorted(float(response.body) for response in responses_df.collect())


@pytest.mark.parametrize("connections", [1, 6])
def test_rate_limit_is_global_across_connections(spark, connections):
    times = simulate_request_times(spark.range(12, numPartitions=1), connections)
    assert [
        later - earlier for earlier, later in itertools.pairwise(times)
    ] == pytest.approx([0.5] * 11)


def test_queued_requests_are_sent_on_schedule(spark):
    schedule_ms = [0, 500, 1500, 2500, 3000, 4000]
    times = simulate_request_times(
        make_df(spark, [(due_ms,) for due_ms in reversed(schedule_ms)], "due_ms long"),
        connections=3,
    )
    assert [1000 * (time - times[0]) for time in times] == pytest.approx(schedule_ms)


def test_fetch_respects_retry_after_header(monkeypatch):
    def fake_urlopen(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 429, "Too Many Requests", {"Retry-After": "120"}, None
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    delays = []
    HttpService(DAILY_POLICY, sleep=delays.append, clock=lambda: sum(delays)).fetch(
        "https://weather.example/"
    )
    assert delays == [120, 120]


def test_failed_run_loads_no_rows_until_retried(warehouse, locations):
    load = DailyLoad(warehouse)
    flaky_service = make_fake_service(
        DAILY_POLICY,
        {("2.0", "2024-03-01"): (401, "no"), ("2.0", "2024-03-02"): (200, "{}")},
    )
    assert load.run(locations, flaky_service, RUN_DATES) == (2, 1, 2)
    assert sorted(collect_tuples(load.finished.read())) == [
        (RUN_DATES[0], "fetch_failed", "location 2: HTTP 401", 0),
        (RUN_DATES[1], "loaded", None, 2),
    ]
    [landing_file] = Path(warehouse.root).glob(
        "landing/daily/data/*/*2024-03-02/*.json"
    )
    assert json.loads(landing_file.read_text(encoding="utf-8"))["body"] == payload(
        "2024-03-02"
    )

    assert load.run(locations, stop, RUN_DATES) == (0, 0, 2)
    assert load.run(
        locations, make_fake_service(DAILY_POLICY), RUN_DATES, retry_failed=True
    ) == (4, 0, 6)


@pytest.mark.parametrize("table", ["raw_hourly", "daily_runs"])
def test_daily_load_resumes_after_crash_without_refetching_or_duplicates(
    warehouse, locations, monkeypatch, table
):
    crash_on_commit_to(monkeypatch, table)
    with pytest.raises(SimulatedCrash):
        DailyLoad(warehouse).run(locations, make_fake_service(DAILY_POLICY), RUN_DATES)
    monkeypatch.undo()
    restarted_load = DailyLoad(warehouse)
    assert restarted_load.run(locations, stop, RUN_DATES).bronze_total == 8
    assert collect_tuples(restarted_load.stored_runs()) == [
        (RUN_DATES[0], "loaded", 4, 4),
        (RUN_DATES[1], "loaded", 4, 8),
    ]


def test_payloads_are_parsed_once_for_validation_and_loading(
    warehouse, locations, monkeypatch
):
    parse_spy = Mock(wraps=parse_payloads)
    monkeypatch.setattr("rainledger.plans.daily.parse_payloads", parse_spy)
    load = DailyLoad(warehouse)
    assert (
        load.run(locations, make_fake_service(DAILY_POLICY), RUN_DATES) == (8, 0, 8)
        and parse_spy.call_count == 1
    )
    assert "from_json" not in get_executed_plan(load.read_back(RUN_DATES))


def test_load_without_run_dates_reports_no_runs(warehouse, locations):
    load = DailyLoad(warehouse)
    assert load.run(locations, stop, []) == (0, 0, 0)
    assert load.stored_runs().isEmpty()


def test_missing_landing_file_fails_only_its_run(warehouse, locations, tmp_path):
    run_dates = [*RUN_DATES, day("2024-03-03")]
    load = DailyLoad(warehouse)
    load.extract(locations, make_fake_service(DAILY_POLICY), run_dates)
    first_partition, second_partition, _ = sorted(
        Path(warehouse.root).glob("landing/daily/data/*/*=*")
    )
    first_partition.rename(tmp_path / "mislaid folder")
    next(second_partition.glob("*.json")).rename(tmp_path / "mislaid file")
    expected_failure = ("load_failed", "location 1: missing file")
    results = load.judge(run_dates, load.read_back(run_dates))
    assert [(result.state, result.reason) for result in results] == [
        expected_failure,
        expected_failure,
        ("loaded", None),
    ]
    assert sorted(collect_tuples(load.problems.read())) == [
        (date, location_id, "missing file")
        for date in RUN_DATES
        for location_id in (1, 2)
    ]


def test_backfill_skips_failed_chunks_and_refetches_only_those(warehouse, locations):
    kwargs = {
        "start": day("2024-01-31"),
        "end": day("2024-03-31"),
        "names": " one,one,nowhere",
        "backfill_id": 7,
    }
    flaky_service = make_fake_service(
        BACKFILL_POLICY,
        {("1.0", "2024-02-28"): (429, ""), ("1.0", "2024-03-28"): (200, "[]")},
    )
    assert run_backfill(warehouse, locations, flaky_service, **kwargs) == (2, 2, 2)
    skipped_df = Backfill(warehouse).ledger.read().filter("outcome != 'loaded'")
    assert dict(collect_tuples(skipped_df.select("outcome", "reason"))) == {
        "http_error": "HTTP 429",
        "bad_body": "not an object",
    }
    assert run_backfill(
        warehouse, locations, make_fake_service(BACKFILL_POLICY), **kwargs
    ) == (4, 0, 6)


def test_backfill_crash_before_ledger_commit_creates_no_duplicates(
    warehouse, locations, monkeypatch
):
    kwargs = {"start": day("2024-01-01"), "today": day("2024-01-05"), "backfill_id": 7}
    crash_on_commit_to(monkeypatch, "backfill_ledger")
    with pytest.raises(SimulatedCrash):
        run_backfill(warehouse, locations, make_fake_service(BACKFILL_POLICY), **kwargs)
    monkeypatch.undo()
    assert run_backfill(
        warehouse, locations, make_fake_service(BACKFILL_POLICY), **kwargs
    ) == (0, 0, 4)


def test_backfill_resumed_on_later_date_uses_stored_arguments(warehouse, locations):
    names = ",".join(["one", *(f"nowhere{i}" for i in range(50))])
    initial_kwargs = {
        "start": day("2024-01-01"),
        "names": names,
        "today": day("2024-02-10"),
        "backfill_id": 7,
    }
    assert run_backfill(
        warehouse, locations, make_fake_service(BACKFILL_POLICY), **initial_kwargs
    ) == (4, 0, 4)
    resume_kwargs = {"today": day("2024-03-15"), "backfill_id": 7}
    assert run_backfill(
        warehouse, locations, make_fake_service(BACKFILL_POLICY), **resume_kwargs
    ) == (0, 0, 4)
    assert Backfill(warehouse).unknown.read().count() == 50
    with pytest.raises(ValueError, match="other arguments"):
        run_backfill(
            warehouse,
            locations,
            make_fake_service(BACKFILL_POLICY),
            names="two",
            **resume_kwargs,
        )


def test_crash_during_fetch_preserves_completed_batches(spark, warehouse, locations):
    runs_df = make_df(
        spark,
        [(7, day("2024-06-01"), "2024-01-01", "2024-03-31", None)],
        SCHEMAS["backfill_runs"],
    )
    backfill = Backfill(warehouse, wave_seconds=2)
    batch_services = [make_fake_service(BACKFILL_POLICY), stop]
    backfill.register(runs_df, locations)
    with pytest.raises(SimulatedCrash):
        backfill.run(lambda requests_df: batch_services.pop(0)(requests_df))
    assert warehouse.bronze.read().count() == 6
    assert Backfill(warehouse).run(make_fake_service(BACKFILL_POLICY)) == (6, 0, 12)
    expected_queue = [(0, 2), (500, 4), (1000, 6), (2000, 8), (2500, 10), (3000, 12)]
    assert (
        sorted(collect_tuples(backfill.queues().select("due_ms", "rows_so_far")))
        == expected_queue
    )


def test_replayed_restarts_record_each_attempt_in_ledger(spark, warehouse, locations):
    start_date = day("2024-01-01")
    backfill = Backfill(warehouse, wave_seconds=None)
    backfill.register(
        make_df(
            spark,
            [(7, start_date, str(start_date), str(start_date), "one")],
            SCHEMAS["backfill_runs"],
        ),
        locations,
    )
    statuses = [500] * 5 + [200] * 2
    recorded_rows = [
        (i, 7, 1, start_date, start_date, instant("2024-01-02"), status, payload())
        for i, status in enumerate(statuses)
    ]
    responses_df = make_df(spark, recorded_rows, SCHEMAS["backfill_responses"])
    for replay_service in (
        replay_backfill(responses_df),
        *replay_restarts(responses_df, single_tries=2),
    ):
        backfill.run(replay_service)
    assert sorted(
        collect_tuples(backfill.ledger.read().select("try_no", "status"))
    ) == list(enumerate(statuses[:6], 1))
    assert (
        collect_tuples(backfill.account()) == [(7, 1, 0, 1, 0, 2)]
        and warehouse.bronze.read().count() == 2
    )


def test_adhoc_ingestion_requires_access_key_and_never_stores_or_logs_it(
    spark, warehouse, caplog
):
    with pytest.raises(ValueError, match="access key"):
        AdhocIngestion(warehouse, "")

    def transport(url, headers, timeout):
        return (
            (200, payload())
            if url.endswith("=made-up-right")
            else (401, f"refused {url}")
        )

    urls = [
        ("https://weather.example/a?key={api_key}",),
        ("https://weather.example/b?key=made-up-wrong",),
    ]
    ingestion = AdhocIngestion(warehouse, "made-up-right")
    service = HttpService(ADHOC_POLICY, transport=transport, sleep=lambda seconds: None)
    assert ingestion.run(make_df(spark, urls, "url string"), service) == (2, 1, 2)
    assert collect_tuples(ingestion.failures.read().select("url", "status")) == [
        ("https://weather.example/b", 401)
    ]
    assert not any(
        b"made-up" in path.read_bytes()
        for path in Path(warehouse.root).rglob("*")
        if path.is_file()
    )
    assert "made-up" not in caplog.text


def test_load_files_is_atomic(warehouse, tmp_path):
    input_dir = tmp_path / "saved"
    with pytest.raises(FileNotFoundError):
        load_files(warehouse, str(input_dir))
    input_dir.mkdir()
    for name in ("a.json", "b.json"):
        (input_dir / name).write_text(payload(), encoding="utf-8")
    assert load_files(warehouse, str(input_dir), source="meteo_saved") == (4, 0, 4)
    (input_dir / "c.json").write_text(payload()[:-1], encoding="utf-8")
    with pytest.raises(Exception, match="Unsound payload: not JSON"):
        load_files(warehouse, str(input_dir))
    assert collect_tuples(
        warehouse.bronze.read().groupBy("_source", "timezone").count()
    ) == [("meteo_saved", "América", 4)]
