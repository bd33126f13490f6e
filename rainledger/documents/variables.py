"""Extract all hourly variables from payloads, including those missing from the bronze schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.json_text import (
    parse_tagged_array,
    tagged_number,
    parse_tagged_objects,
    parse_tagged_string,
)
from rainledger.operators.frames import union_by_name
from rainledger.schema import HOURLY_VARIABLES
from rainledger.session import materialize
from rainledger.sources.service import HTTP_OK


def _parse_hourly_responses(responses: DataFrame) -> DataFrame:
    """Parse successful responses with an ``hourly`` object into ``hourly`` and ``units`` maps of tagged values."""
    # Using a generator stops the optimizer from duplicating the parse expression in every downstream filter.
    parsed_columns = F.inline(
        parse_tagged_objects(F.col("body"), "hourly", "hourly_units")
    ).alias("hourly", "units")
    return (
        responses.filter(F.col("status") == HTTP_OK)
        .select("*", parsed_columns)
        .drop("body")
        .filter("hourly IS NOT NULL")
    )


def _lookup_unit() -> Column:
    return parse_tagged_string(F.try_element_at("units", "variable"))


def unpack_variables(responses: DataFrame) -> DataFrame:
    """Return one row per response, variable and hour, for payloads whose hourly fields are equal-length arrays.

    A null field produces null for every hour, and a duplicate key keeps its last value.
    """
    all_arrays = F.forall(
        F.array_compact(F.map_values("hourly")), lambda value: value.startswith("[")
    )
    arrays = F.explode(
        F.array(
            F.transform_values("hourly", lambda _, value: parse_tagged_array(value))
        )
    )
    distinct_lengths = F.array_distinct(
        F.transform(
            F.array_compact(F.map_values("arrays")), lambda values: F.size(values)
        )
    )
    valid_df = (
        _parse_hourly_responses(responses)
        .filter(all_arrays)
        .withColumn("arrays", arrays)
        .filter(F.size(distinct_lengths) == 1)
    )
    null_times = F.array_repeat(F.lit(None).cast("string"), F.get(distinct_lengths, 0))
    times = F.coalesce(F.col("arrays")["time"], null_times).alias("times")
    variables_df = valid_df.select(
        "response_id", times, "units", F.explode("arrays").alias("variable", "values")
    )
    measures_df = variables_df.filter("variable != 'time'").withColumn(
        "unit", _lookup_unit()
    )
    return measures_df.select("*", F.posexplode("times").alias("index", "time")).select(
        "response_id",
        "variable",
        (F.col("index") + 1).alias("hour_no"),
        parse_tagged_string(F.col("time")).alias("time"),
        tagged_number(F.get("values", "index")).alias("value"),
        "unit",
    )


def summarize_variable_drift(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return payload counts and first and last seen times for each feed, variable and unit."""
    responses = union_by_name(
        df.select(F.lit(feed).alias("feed"), "fetched_at", "status", "body")
        for feed, df in feeds.items()
    )
    # Append a null variable to each payload so the same aggregation also counts the feed's total payloads.
    variables = F.explode(
        F.array_append(F.map_keys("hourly"), F.lit(None).cast("string"))
    )
    stats_df = materialize(
        _parse_hourly_responses(responses)
        .withColumn("variable", variables)
        .groupBy(
            "feed", "variable", F.coalesce(_lookup_unit(), F.lit("")).alias("unit")
        )
        .agg(
            F.count("*").alias("payloads"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    feed_totals_df = stats_df.filter("variable IS NULL").select(
        "feed", F.col("payloads").alias("feed_payloads")
    )
    return (
        stats_df.filter("variable IS NOT NULL")
        .join(feed_totals_df, "feed")
        .select(
            "feed",
            "variable",
            "unit",
            "payloads",
            "feed_payloads",
            "first_seen",
            "last_seen",
        )
        .withColumn("in_bronze", F.col("variable").isin("time", *HOURLY_VARIABLES))
    )
