"""History reports, run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.history.revisions import (
    compare_raw_and_deduplicated,
    compute_revision_stats,
    replay_statuses,
)
from rainledger.history.versions import build_versions
from rainledger.operators.readings import usable_readings, latest_with_duplicate_counts
from rainledger.sources.dataset import read_bronze
from rainledger.sources.warehouse import Warehouse


def latest_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded reading for each site and hour, with the number of copies in bronze."""
    return latest_with_duplicate_counts(usable_readings(read_bronze(spark, data_dir)))


def reading_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every reading, with validity periods."""
    table = Warehouse.scratch(spark).table("silver", "reading_versions")
    table.replace(build_versions(read_bronze(spark, data_dir)))
    return table.read()


def revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much provisional values change when reloaded, by measure and hour of day."""
    return compute_revision_stats(usable_readings(read_bronze(spark, data_dir)))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rainfall and drought status per site and month as of each load date."""
    return replay_statuses(usable_readings(read_bronze(spark, data_dir), "chuva_mm"))


def double_count_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicate loads inflate monthly rainfall and where they mask a drought."""
    return compare_raw_and_deduplicated(
        usable_readings(read_bronze(spark, data_dir), "chuva_mm")
    )
