"""Data quality reports that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators.readings import usable_readings
from rainledger.quality import coverage, profiles, screening, summaries
from rainledger.sources.dataset import read_bronze, read_latest, read_locations
from rainledger.sources.warehouse import Warehouse


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and numeric range of each bronze column."""
    return profiles.profile_columns(read_bronze(spark, data_dir))


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bronze rows in load order."""
    return profiles.preview(
        read_bronze(spark, data_dir), first_by=["_loaded_at", "_source"]
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze load with its row count, time range and the table's cumulative row count."""
    return profiles.audit_loads(read_bronze(spark, data_dir))


def site_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's location label and match count, to reveal unmatched or ambiguous sites."""
    return profiles.audit_labels(
        read_bronze(spark, data_dir), read_locations(spark, data_dir)
    )


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return rows with an invalid time, site or measure. Valid rows go to a separate table."""
    warehouse = Warehouse.scratch(spark)
    quarantine_table = warehouse.table("audit", "quarantined_hourly")
    screening.quarantine(
        read_bronze(spark, data_dir),
        warehouse.table("bronze", "accepted_hourly"),
        quarantine_table,
    )
    return quarantine_table.read()


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature flatlines and one-hour spikes, which range checks do not catch."""
    return screening.find_flatlines_and_spikes(
        read_latest(spark, data_dir, "temperatura_c")
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing hours for each site."""
    return coverage.find_gaps(read_latest(spark, data_dir))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly temperatures with gaps of up to six hours interpolated."""
    return coverage.fill_gaps(
        read_latest(spark, data_dir, "temperatura_c"), "temperatura_c"
    )


def location_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each location's daily feed is fresh, stale or has never loaded."""
    return coverage.feed_freshness(
        read_bronze(spark, data_dir), read_locations(spark, data_dir)
    )


def gap_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to refetch to fill gaps in each location's last two years of rainfall data."""
    return coverage.plan_refetch(
        read_bronze(spark, data_dir), read_locations(spark, data_dir)
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly percentiles of each measure across all loads."""
    return summaries.monthly_percentiles(usable_readings(read_bronze(spark, data_dir)))


def approx_distinct_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sites and site hours per month, per year and overall from persisted sketches."""
    sketch_table = Warehouse.scratch(spark).table("audit", "monthly_sketches")
    sketch_table.replace(
        summaries.monthly_sketches(usable_readings(read_bronze(spark, data_dir)))
    )
    return summaries.estimate_distinct(sketch_table.read())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 24 readings per site and month."""
    return summaries.sample_site_months(
        read_latest(spark, data_dir, "temperatura_c", "chuva_mm")
    )
