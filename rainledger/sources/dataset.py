"""Schemas and readers for a directory of input tables, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators.frames import create_literal_df
from rainledger.operators.readings import latest_readings, usable_readings
from rainledger.schema import BRONZE_SCHEMA
from rainledger.session import scan_with_small_splits

_RESPONSE_SCHEMA = "fetched_at timestamp, status int, body string"

SCHEMAS = {
    "locations": "location_id bigint, nome string, label string, latitude double, longitude double",
    "raw_hourly": BRONZE_SCHEMA,
    "daily_responses": f"response_id bigint, run_date date, location_id bigint, attempt int, {_RESPONSE_SCHEMA}",
    "backfill_runs": (
        "backfill_id bigint, run_date date, data_inicio string, data_fim string, localidades string"
    ),
    "backfill_responses": (
        f"response_id bigint, backfill_id bigint, location_id bigint, start_date date, end_date date, {_RESPONSE_SCHEMA}"
    ),
    "adhoc_responses": f"response_id bigint, url string, {_RESPONSE_SCHEMA}",
    "weather_documents": "document_id bigint, saved_at timestamp, body string",
}

# Short name, label, latitude and longitude of the municipalities monitored by default, in priority order.
DEFAULT_LOCATIONS = (
    ("tome_acu", "Tomé-Açu", -2.42, -48.15),
    ("tailandia", "Tailândia", -2.93, -48.95),
    ("acara", "Acará", -1.96, -48.20),
    ("moju", "Moju", -1.88, -48.77),
)


def default_locations(spark: SparkSession) -> DataFrame:
    """Build the default locations table for deployments that do not provide one."""
    rows = [
        (location_id, *location)
        for location_id, location in enumerate(DEFAULT_LOCATIONS, 1)
    ]
    return create_literal_df(spark, rows, SCHEMAS["locations"])


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw hourly rows."""
    return scan_with_small_splits(
        spark, lambda session: read_table(session, data_dir, "raw_hourly")
    )


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the configured locations."""
    return read_table(spark, data_dir, "locations")


def read_usable_readings(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    """Read the given measures from all loads, along with the columns needed to deduplicate reloads."""
    return usable_readings(read_bronze(spark, data_dir), *measures)


def read_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rainfall readings from all loads."""
    return read_usable_readings(spark, data_dir, "chuva_mm")


def read_latest(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Read the most recently loaded values of the given measures (all ten by default) per site and hour."""
    return latest_readings(read_bronze(spark, data_dir), *measures)
