"""Rebuild the full bronze table from recorded payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.feeds import ADHOC_SOURCE, backfill_source, daily_source
from rainledger.operators.frames import union_by_name
from rainledger.operators.payloads import explode_payloads, parse_payloads
from rainledger.plans.daily import (
    LOADED,
    classify_responses,
    validate_requests,
    validate_runs,
)
from rainledger.session import materialize
from rainledger.sources.stored import StoredTable


def rebuild_bronze_rows(
    daily: DataFrame, backfill: DataFrame, adhoc: DataFrame
) -> DataFrame:
    """Build bronze rows from the final exchanges of the three feeds, applying each feed's load rules."""
    requests = materialize(classify_responses(daily))
    landed = requests.filter("outcome = 'landed'")
    validations = validate_runs(
        validate_requests(requests, parse_payloads(landed))
    ).collect()
    valid_run_dates = [run.run_date for run in validations if run.state == LOADED]
    feeds = [
        (
            landed.filter(F.col("run_date").isin(valid_run_dates)),
            daily_source(F.col("nome")),
        ),
        (backfill, backfill_source(F.col("nome"))),
        (adhoc, F.lit(ADHOC_SOURCE)),
    ]
    responses = union_by_name(
        exchanges.select("body", "fetched_at", source.alias("source"))
        for exchanges, source in feeds
    )
    return explode_payloads(
        parse_payloads(responses), F.col("source"), F.col("fetched_at")
    )


def replace_bronze(bronze: StoredTable, rows: DataFrame) -> DataFrame:
    """Overwrite the table and return the row counts per ``_source`` before and after."""
    before = bronze.read()
    bronze.write(rows, "replace")
    combined = union_by_name(
        [
            before.select("_source", F.lit(False).alias("kept")),
            bronze.read().select("_source", F.lit(True).alias("kept"), "_loaded_at"),
        ]
    )
    return combined.groupBy("_source").agg(
        F.count_if(~F.col("kept")).alias("rows_before"),
        F.count_if("kept").alias("rows_after"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )
