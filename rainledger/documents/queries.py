"""Exploratory queries on JSON documents, run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainledger.documents import flatten
from rainledger.documents.loading import DocumentLoad, write_document_audit
from rainledger.documents.observations import (
    compute_agreement_metrics,
    extract_station_observations,
)
from rainledger.documents.records import split_records
from rainledger.documents.variables import unpack_variables, summarize_variable_drift
from rainledger.operators.readings import usable_readings
from rainledger.session import materialize
from rainledger.sources.dataset import read_bronze, read_table
from rainledger.sources.warehouse import Warehouse


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the documents to one row per leaf. Also writes the wide table and the audit tables."""
    records = materialize(
        split_records(read_table(spark, data_dir, "weather_documents"))
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.table("silver", "documents").replace(flatten.to_wide_table(records))
    write_document_audit(warehouse, records)
    return flatten.to_long_table(records)


def wide_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents in wide format, with one row per record and one column per dotted path."""
    return flatten.to_wide_table(
        materialize(split_records(read_table(spark, data_dir, "weather_documents")))
    )


def document_bronze_load(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Append documents to bronze in batches by ``saved_at`` and return each record's lineage and non-null paths."""
    documents = read_table(spark, data_dir, "weather_documents")
    loader = DocumentLoad(Warehouse.scratch(spark))
    saved_micros = F.unix_micros("saved_at")
    upper_bounds = documents.agg(
        F.percentile_approx(
            saved_micros, [(batch + 1) / num_batches for batch in range(num_batches)]
        )
    ).first()[0]
    batch_index = sum(
        (
            F.when(saved_micros > bound, 1).otherwise(0)
            for bound in (upper_bounds or [])[:-1]
        ),
        F.lit(0),
    )
    for batch in range(num_batches):
        loader.append(documents.filter(batch_index == batch))
    return loader.filled_paths()


def observation_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and error of the service's readings against observations, per station and measure."""
    observations = extract_station_observations(
        split_records(read_table(spark, data_dir, "weather_documents"))
    )
    return compute_agreement_metrics(
        observations, usable_readings(read_bronze(spark, data_dir))
    )


def document_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the documents' fields, reporting how often each is populated and with which JSON types."""
    return flatten.profile_paths(
        split_records(read_table(spark, data_dir, "weather_documents"))
    )


def unpack_any_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hourly value in the ad hoc payloads in long format, with units."""
    return unpack_variables(read_table(spark, data_dir, "adhoc_responses"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's variables and units to detect schema drift before it corrupts bronze."""
    feeds = ("daily", "backfill", "adhoc")
    return summarize_variable_drift(
        {feed: read_table(spark, data_dir, f"{feed}_responses") for feed in feeds}
    )
