"""End-to-end CLI tests, from an empty directory to a published report. The weather service is mocked."""

import json

import pytest

from rainledger.cli import main
from rainledger.plans.queries import backfill_plan, live_fetch
from rainledger.sources.http import HttpService


@pytest.fixture
def offline(monkeypatch):
    hourly = {"time": ["2024-03-01T00:00"], "precipitation": [20.0]}
    body = json.dumps({"latitude": -1.88, "longitude": -48.77, "hourly": hourly})

    def make_mock_service(policy, connections=2):
        return HttpService(
            policy,
            connections,
            transport=lambda *args: (200, body),
            sleep=lambda seconds: None,
        )

    monkeypatch.setenv("WEATHER_URL", "https://weather.example/v1")
    monkeypatch.setattr(HttpService, "from_environment", make_mock_service)


def test_cli_loads_builds_checks_and_compacts_warehouse(
    spark, tmp_path, offline, capsys
):
    def run_cli(*args):
        assert main([*args, "--warehouse", str(tmp_path)]) == 0

    def read_report_row():
        return spark.sql(
            "SELECT nome_localidade, chuva_total_mm, status_hidrico FROM gold.monthly_water"
        ).first()

    run_cli("backfill", "2024-01-01", "2024-01-02", "--names", "moju")
    run_cli("daily", "--date", "2024-03-01")
    assert read_report_row() == ("Moju", 100, "ATENÇÃO")
    run_cli("compact")
    assert len(capsys.readouterr().out.splitlines()) == 2
    run_cli("build", "--model", "daily", "--model", "monthly", "--count-once")
    assert read_report_row() == ("Moju", 20, "CRÍTICO")
    run_cli("check")


def test_daily_fetch_requires_weather_url(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("WEATHER_URL", raising=False)
    with pytest.raises(OSError, match="WEATHER_URL"):
        main(["daily", "--warehouse", str(tmp_path)])


def test_live_fetch_loads_every_planned_request(spark, data_dir, offline):
    outcome_counts = live_fetch(spark, data_dir).groupBy("outcome", "hours").count()
    assert [tuple(row) for row in outcome_counts.collect()] == [
        ("loaded", 1, backfill_plan(spark, data_dir).count())
    ]


def test_live_fetch_marks_requests_not_sent_without_weather_url(
    spark, data_dir, monkeypatch
):
    monkeypatch.delenv("WEATHER_URL", raising=False)
    assert set(
        live_fetch(spark, data_dir).select("status", "outcome", "hours").collect()
    ) == {(None, "not_sent", 0)}


def test_cli_lists_named_query_and_writes_its_output(spark, data_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "bronze_preview" in capsys.readouterr().out
    assert (
        main(
            ["query", "bronze_preview", data_dir, "--output", str(tmp_path / "result")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5
