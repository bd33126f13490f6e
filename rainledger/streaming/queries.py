"""Queries that replay a directory of input tables into the streaming tables, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.schema import LOAD_KEY
from rainledger.sources.dataset import read_bronze, read_locations, read_table
from rainledger.sources.warehouse import Warehouse
from rainledger.streaming.alerts import DroughtAlerts, HeavyRainAlerts
from rainledger.streaming.feeds import FeedSessions
from rainledger.streaming.ingest import BronzeIngestion
from rainledger.streaming.replay import replay
from rainledger.streaming.weather import CurrentConditions, DailyClimate


def _read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bronze(spark, data_dir).drop("elevation", "timezone")


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table after streaming the daily responses as JSON, each ingested once or quarantined."""
    ingestion = BronzeIngestion(
        Warehouse.scratch(spark), read_locations(spark, data_dir)
    )
    return replay(
        ingestion,
        read_table(spark, data_dir, "daily_responses"),
        ["response_id"],
        file_format="json",
    )


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather reading for each site."""
    return replay(
        CurrentConditions(Warehouse.scratch(spark)),
        _read_readings(spark, data_dir),
        LOAD_KEY,
    )


def stream_daily_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily climate table, updated incrementally with each batch instead of being rebuilt."""
    daily_climate = DailyClimate(
        Warehouse.scratch(spark), read_locations(spark, data_dir)
    )
    return replay(daily_climate, read_bronze(spark, data_dir), LOAD_KEY)


def stream_drought_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-months still in water stress after all loads and revisions are processed."""
    return replay(
        DroughtAlerts(Warehouse.scratch(spark)),
        _read_readings(spark, data_dir),
        LOAD_KEY,
    )


def stream_heavy_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding 24-hour windows with at least 50 mm of rain after all revisions are processed."""
    return replay(
        HeavyRainAlerts(Warehouse.scratch(spark)),
        _read_readings(spark, data_dir),
        LOAD_KEY,
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each daily feed's loads, grouping those less than 36 hours apart."""
    return replay(
        FeedSessions(Warehouse.scratch(spark)),
        read_bronze(spark, data_dir).select(*LOAD_KEY),
        LOAD_KEY,
    )
