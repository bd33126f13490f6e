"""Tests for per-task data volume and the number of shuffles of hourly rows."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rainledger.climate.rainfall import compute_annual_maxima
from rainledger.documents.observations import PATH_TO_MEASURE, compute_agreement_metrics
from rainledger.history.versions import build_versions
from rainledger.operators.frames import first_per_key_in_groups
from rainledger.operators.readings import (
    latest_readings,
    aggregate_daily_rain,
    usable_readings,
)
from rainledger.plans.incremental import HourlyTable
from rainledger.session import overridden
from rainledger.sources.dataset import default_locations, read_bronze
from rainledger.sources.stored import PARTITION_COLUMN
from rainledger.sources.warehouse import Warehouse
from rainledger.spatial.interpolation import fill_from_neighbours
from rainledger.streaming.alerts import DroughtAlerts, HeavyRainAlerts
from rainledger.streaming.live import read_file_stream
from rainledger.streaming.replay import replay
from rainledger.streaming.weather import DailyClimate
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    get_executed_plan,
    instant,
    make_hourly_bronze_rows,
    make_bronze_row,
    collect_tuples,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}

# With these settings, Spark would pack all input files into a single task.
LARGE_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.minPartitionNum": 1,
}


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written during the test."""
    plans, original_save = [], DataFrameWriter.save

    def save_spy(writer, *args):
        plans.append(get_executed_plan(writer._df))
        original_save(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return plans


def get_shuffle_keys(plan):
    """Return the partitioning keys of each shuffle in a plan, in reverse execution order."""
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange \w+partitioning\((.*), \d+\)", plan)
    ]


def rainy_hours(spark, hours=48, **common_fields):
    return make_bronze_df(
        spark,
        make_hourly_bronze_rows(
            "2024-01-01", [{"precipitation": 3.0}] * hours, **common_fields
        ),
    )


def create_large_split_session(spark):
    session = spark.newSession()
    for key, value in LARGE_SPLITS_CONF.items():
        session.conf.set(key, value)
    return session


def write_random_data(spark, path):
    """Write four Parquet files of about 5 MB each."""
    spark.range(2_400_000, numPartitions=4).select(
        F.rand(1).alias("temperature_2m")
    ).write.parquet(str(path))


def test_bronze_scan_uses_small_splits_without_changing_session_conf(spark, tmp_path):
    session = create_large_split_session(spark)
    path = str(tmp_path / "raw_hourly.parquet")
    write_random_data(session, path)
    for df in (
        read_bronze(session, str(tmp_path)),
        Warehouse.scratch(session, path).bronze.read(),
    ):
        assert df.sparkSession is session and df.rdd.getNumPartitions() == 4
    assert session.read.parquet(path).rdd.getNumPartitions() == 1


def test_skewed_group_is_deduplicated_before_shuffle(spark):
    df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, NULL, id % 50) AS day", "id % 4 AS hour", "id"
    )
    deduplicated_df = first_per_key_in_groups(
        df, ["day"], ["hour"], ["id"], crowded_rows=100
    )
    assert (
        "WindowGroupLimit"
        in get_executed_plan(deduplicated_df).rpartition("Exchange")[2]
    )
    assert_same_rows(
        deduplicated_df, df.groupBy("day", "hour").agg(F.min("id").alias("id"))
    )


@pytest.mark.parametrize("hours", [0, 48])
def test_replay_splits_rows_into_batches_without_sorting(
    spark, warehouse, monkeypatch, hours
):
    partition_columns = []
    original_partition_by = DataFrameWriter.partitionBy

    def partition_by_spy(writer, *columns):
        partition_columns.extend(columns)
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_spy)
    daily_df = replay(
        DailyClimate(warehouse, default_locations(spark)),
        rainy_hours(spark, hours),
        ["time"],
        deliveries=2,
    )
    assert collect_tuples(daily_df.select("chuva_total_mm", "horas_com_dados")) == [
        (72, 24)
    ] * (hours // 24)
    assert set(partition_columns) == {PARTITION_COLUMN}


def test_slots_are_partially_aggregated_into_windows_before_shuffle(
    spark, warehouse, written_plans
):
    alerts = HeavyRainAlerts(warehouse)
    with overridden(spark, NO_BROADCAST_CONF):
        alerts.apply(alerts.changes(rainy_hours(spark)), {})
    [scan_stage] = [
        stage for stage in written_plans[-1].split("Exchange") if "FileScan" in stage
    ]
    assert "partial_sum" in scan_stage and alerts.read().count() == 7


def test_annual_maxima_sort_by_day_and_match_brute_force(spark):
    rng = random.Random(1)
    durations = (1, 5, 24, 30, 72)
    days = (0, 1, 2, 4, 7, 8, 14)
    rain_by_hour = {
        day * 24 + hour: rng.randrange(9)
        for day in days
        for hour in range(24)
        if rng.random() < 0.7
    }
    rows = make_hourly_bronze_rows(
        "2023-12-30",
        [{"precipitation": rain_by_hour.get(hour)} for hour in range(15 * 24)],
    )
    maxima_df = compute_annual_maxima(
        latest_readings(make_bronze_df(spark, rows), "chuva_mm"), durations
    )
    sort_keys = re.findall(
        r"Sort \[(.*?)\]", get_executed_plan(maxima_df).partition("Exchange")[0]
    )
    assert len(sort_keys) == 1 and "day#" in sort_keys[0]

    expected = []
    for year, end_hours in ((2023, range(48)), (2024, range(48, len(rows)))):
        for duration in durations:
            windows = {
                end: [
                    rain_by_hour[hour]
                    for hour in rain_by_hour
                    if end - duration < hour <= end
                ]
                for end in end_hours
                if end in rain_by_hour
            }
            total, negated_end = max(
                (sum(values), -end) for end, values in windows.items()
            )
            expected.append(
                (
                    year,
                    duration,
                    total,
                    rows[-negated_end]["time"],
                    len(windows[-negated_end]),
                )
            )
    actual = collect_tuples(maxima_df.drop("latitude", "longitude"))
    assert (
        sorted(
            (*key, end.isoformat(timespec="minutes"), hours)
            for *key, end, hours in actual
        )
        == expected
    )


def test_stream_reads_micro_batches_in_small_splits(spark, tmp_path):
    session = create_large_split_session(spark)
    partition_counts = []
    write_random_data(session, tmp_path / "inbox")
    stream_df = read_file_stream(
        session, str(tmp_path / "inbox"), "temperature_2m double"
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "stream")
    ).awaitTermination()
    assert stream_df.sparkSession is session and partition_counts == [4]


def test_batch_merges_into_stored_slots_with_one_sort(spark, warehouse, written_plans):
    alerts = DroughtAlerts(warehouse)
    for hours in (300, 480):
        alerts.apply(
            alerts.changes(
                make_bronze_df(
                    spark,
                    make_hourly_bronze_rows(
                        "2024-01-01", [{"precipitation": 0.1}] * hours
                    ),
                )
            ),
            {},
        )
    merge_plan = written_plans[-2]
    assert len(get_shuffle_keys(merge_plan)) == 1 and merge_plan.count("Sort [") == 1
    assert collect_tuples(alerts.read().select("rain_mm", "rain_hours")) == [(48, 480)]


def test_observation_join_shuffles_by_hour_not_site_alone(spark):
    measure_exprs = (
        f"CAST(1 AS {measure.sql_type}) AS {measure.name}"
        for measure in PATH_TO_MEASURE.values()
    )
    observations_df = spark.range(1).selectExpr(
        "'A' AS station",
        "struct(-2.42D AS latitude, -48.15D AS longitude) AS position",
        "TIMESTAMP_NTZ '2024-01-01 05:00:00' AS medido_em",
        *measure_exprs,
    )
    with overridden(spark, NO_BROADCAST_CONF):
        agreement_df = compute_agreement_metrics(
            observations_df, usable_readings(rainy_hours(spark))
        )
        site_shuffle_keys = [
            keys
            for keys in get_shuffle_keys(get_executed_plan(agreement_df))
            if "latitude" in keys and "position" not in keys
        ]
    assert site_shuffle_keys and all("medido_em" in keys for keys in site_shuffle_keys)
    assert collect_tuples(
        agreement_df.filter("pairs > 0").select("measure", "bias")
    ) == [("chuva_mm", 2)]


def test_hourly_merge_shuffles_existing_rows_once(spark, warehouse, written_plans):
    hourly_table = HourlyTable(warehouse)
    with overridden(spark, NO_BROADCAST_CONF):
        hourly_table.merge(rainy_hours(spark, 24))
        hourly_table.merge(rainy_hours(spark, 30))
    assert (
        len(get_shuffle_keys(written_plans[-1])) == 1
        and "Join" not in written_plans[-1]
    )
    assert dict(collect_tuples(hourly_table.read(1).groupBy("change").count())) == {
        "untouched": 24,
        "inserted": 6,
    }


def test_neighbour_fill_shuffles_missing_days_by_month(spark):
    boundary_rows = [
        make_bronze_row(time, precipitation=1.0)
        for time in ("2023-11-30T00:00", "2024-03-02T00:00")
    ]
    donor_rows = make_hourly_bronze_rows(
        "2024-01-31", [{"precipitation": 0.5}] * 24, latitude=-2.421
    )
    filled_df = fill_from_neighbours(
        aggregate_daily_rain(
            usable_readings(
                make_bronze_df(spark, boundary_rows + donor_rows), "chuva_mm"
            )
        )
    )
    assert not any(
        "data_medicao" in keys
        for keys in get_shuffle_keys(get_executed_plan(filled_df))
    )
    actual = collect_tuples(
        filled_df.orderBy("data_medicao").select("rain_hours", "donors", "estimate_mm")
    )
    assert actual == [
        (1, 0, None),
        *[(0, 0, None)] * 61,
        (0, 1, 12.0),
        *[(0, 0, None)] * 30,
        (1, 0, None),
    ]


def test_build_versions_uses_one_shuffle(spark):
    loads = [
        (1.0, "2024-02-01T00:00"),
        (2.0, "2024-02-01T00:00"),
        (2.0, "2024-02-02T00:00"),
        (1.0, "2024-02-03T00:00"),
    ]
    rows = [
        make_bronze_row(precipitation=rain, _loaded_at=instant(loaded_at))
        for rain, loaded_at in loads
    ]
    versions_df = build_versions(make_bronze_df(spark, rows))
    assert len(get_shuffle_keys(get_executed_plan(versions_df))) == 1
    assert sorted(collect_tuples(versions_df.select("version", "chuva_mm"))) == [
        (1, 2),
        (2, 1),
    ]
