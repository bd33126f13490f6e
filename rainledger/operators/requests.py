"""Build daily and backfill requests for the weather service.

A backfill call is a row with ``backfill_id``, ``run_date`` and three unparsed arguments:
``data_inicio`` and ``data_fim``, the first and last day, and ``localidades``, a comma-separated list
of short location names. A null or empty argument is treated as omitted.
"""

import datetime
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.clock import monthly_chunks, try_iso_date
from rainledger.functions.urls import DEFAULT_ENDPOINT, Endpoint
from rainledger.operators.frames import null_safe_join, anti_join
from rainledger.session import shuffle_partitions

DAILY_REQUEST_KEY = ("run_date", "location_id")
BACKFILL_REQUEST_KEY = ("backfill_id", "location_id", "start_date", "end_date")

DEFAULT_BACKFILL_MONTHS = 24

_BUCKETS_PER_TASK = 8

_TRIM_PATTERN = r"(?U)^\s++|(?<!\s)\s++\z"


def daily_requests(
    locations: DataFrame,
    run_dates: Iterable[datetime.date],
    endpoint: Endpoint = DEFAULT_ENDPOINT,
) -> DataFrame:
    """Build one request per run date and location, covering that day and the previous day."""
    dates = F.lit(sorted(set(run_dates))).cast("array<date>")
    requests = locations.withColumn("run_date", F.explode(dates)).withColumns(
        {"start_date": F.date_sub("run_date", 1), "end_date": F.col("run_date")}
    )
    return requests.select(
        *DAILY_REQUEST_KEY,
        "nome",
        "start_date",
        "end_date",
        endpoint.request_url().alias("url")
    )


def _is_null_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name), F.lit("")) == ""


def default_date_range(today: Column) -> tuple[Column, Column]:
    """Return the default backfill start and end dates: the two years up to yesterday."""
    yesterday = F.date_sub(today, 1)
    return F.add_months(yesterday, -DEFAULT_BACKFILL_MONTHS), yesterday


def with_date_range(calls: DataFrame) -> DataFrame:
    """Add each call's ``first_day`` and ``last_day``. Unparseable dates become null."""
    default_start, default_end = default_date_range(F.col("run_date"))
    return calls.withColumns(
        {
            "first_day": F.when(
                _is_null_or_empty("data_inicio"), default_start
            ).otherwise(try_iso_date(F.col("data_inicio"))),
            "last_day": F.when(_is_null_or_empty("data_fim"), default_end).otherwise(
                try_iso_date(F.col("data_fim"))
            ),
        }
    )


def _parse_location_names() -> Column:
    names = F.transform(
        F.split("localidades", ","),
        lambda name: F.regexp_replace(name, _TRIM_PATTERN, ""),
    )
    return F.when(~_is_null_or_empty("localidades"), names)


def with_selected_locations(calls: DataFrame, locations: DataFrame) -> DataFrame:
    """Return one row per call and requested location. A call that lists no locations selects them all."""
    matched_by_name = calls.withColumn(
        "nome", F.explode(F.array_distinct(_parse_location_names()))
    ).join(locations, "nome")
    # Salt the cross join for all-location calls so that no single task expands an entire call. Fix the
    # partition count because Spark would size partitions by the small inputs, not the large output.
    num_partitions = shuffle_partitions(calls.sparkSession)
    num_buckets = F.lit(num_partitions * _BUCKETS_PER_TASK)
    all_location_calls = calls.filter(_is_null_or_empty("localidades")).withColumn(
        "_share", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted_locations = locations.withColumn(
        "_share", F.pmod(F.hash("location_id"), num_buckets)
    ).repartition(num_partitions, "_share")
    return matched_by_name.unionByName(
        all_location_calls.join(salted_locations.hint("merge"), "_share").drop("_share")
    ).drop("localidades")


def find_unknown_names(calls: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each requested ``name`` that matches no location, with its count per call as ``mentions``."""
    requested_names = calls.select(
        "backfill_id", F.explode(_parse_location_names()).alias("name")
    )
    name_counts = requested_names.groupBy("backfill_id", "name").agg(
        F.count("*").alias("mentions")
    )
    return anti_join(
        name_counts, locations.select(F.col("nome").alias("name")).distinct(), ["name"]
    )


def build_backfill_requests(
    calls: DataFrame, locations: DataFrame, endpoint: Endpoint = DEFAULT_ENDPOINT
) -> DataFrame:
    """Build one request per call, selected location and monthly chunk. Invalid or reversed ranges produce none."""
    chunks = monthly_chunks(F.col("first_day"), F.col("last_day"))
    chunked_calls = (
        with_date_range(calls)
        .filter("first_day <= last_day")
        .select("run_date", "backfill_id", "localidades", chunks.alias("chunks"))
    )
    requests = with_selected_locations(chunked_calls, locations).select(
        "*", F.posexplode("chunks").alias("index", "chunk")
    )
    return requests.select("*", "chunk.*").select(
        "run_date",
        "backfill_id",
        "location_id",
        "nome",
        (F.col("index") + 1).alias("chunk_no"),
        "start_date",
        "end_date",
        endpoint.request_url().alias("url"),
    )


def summarise_calls(calls: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each call's date range and location, chunk and request counts, without building requests (dry run)."""
    locations_per_name = locations.groupBy("nome").agg(F.count("*").alias("sharing"))
    requested_names = calls.select(
        "backfill_id",
        F.explode(F.array_distinct(_parse_location_names())).alias("nome"),
    )
    match_counts = (
        null_safe_join(requested_names, locations_per_name, ["nome"])
        .groupBy("backfill_id")
        .agg(F.sum("sharing").alias("matched"))
    )
    location_count = F.when(
        _is_null_or_empty("localidades"), locations.agg(F.count("*")).scalar()
    ).otherwise(F.zeroifnull("matched"))
    chunk_count = F.zeroifnull(
        F.array_size(monthly_chunks(F.col("first_day"), F.col("last_day")))
    )
    return (
        with_date_range(calls)
        .join(match_counts, "backfill_id", "left")
        .select(
            "backfill_id",
            "first_day",
            "last_day",
            location_count.alias("locations"),
            chunk_count.alias("chunks"),
        )
        .withColumn("requests", F.col("locations") * F.col("chunks"))
    )
