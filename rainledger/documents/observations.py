"""Compare the weather service's hourly readings with station observations."""

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger import schema
from rainledger.functions.clock import try_local_time_sql
from rainledger.functions.decimals import (
    decimal_sql,
    from_unscaled_sql,
    rounded_quotient_sql,
)
from rainledger.operators.frames import null_safe_join, semi_join
from rainledger.operators.readings import keep_latest
from rainledger.schema import SITE_KEY, SITE_HOUR_KEY
from rainledger.session import materialize
from rainledger.spatial.neighbours import find_nearest_sites

# Maps JSON paths in a station record to measures.
PATH_TO_MEASURE = {
    "air.temp": schema.TEMPERATURE,
    "air.humidity": schema.HUMIDITY,
    "air.pressure": schema.PRESSURE,
    "wind.speed": schema.WIND_SPEED,
    "wind.gust": schema.WIND_GUST,
    "rain.1h": schema.RAIN,
}


def _get_nested_leaf(path: str, kind: str) -> Column:
    """Return the leaf of JSON type ``kind`` at ``path``, treating every dot as a nesting level."""
    depth = path.count(".") + 1
    return F.get(
        F.filter(
            F.col("leaves")[path],
            lambda leaf: (leaf["depth"] == depth) & (leaf["kind"] == kind),
        ),
        0,
    )


def extract_station_observations(records: DataFrame) -> DataFrame:
    """Extract ``position`` and time (null if invalid) and rounded measures from records with a station code."""
    numeric_paths = {
        "lat": "station.position.lat",
        "lon": "station.position.lon",
        **{measure.name: path for path, measure in PATH_TO_MEASURE.items()},
    }
    extracted_df = records.select(
        _get_nested_leaf("station.code", "string")["text"].alias("station"),
        _get_nested_leaf("observed", "string")["text"].alias("observed"),
        *(
            _get_nested_leaf(path, "number")["number_value"].alias(name)
            for name, path in numeric_paths.items()
        ),
    )
    measure_exprs = (
        f"{decimal_sql(dataclasses.replace(measure, raw=measure.name), strict=False)} AS {measure.name}"
        for measure in PATH_TO_MEASURE.values()
    )
    return extracted_df.filter("station IS NOT NULL").selectExpr(
        "station",
        "IF(abs(lat) <= 90 AND abs(lon) <= 180, struct(lat AS latitude, lon AS longitude), NULL) AS position",
        f"{try_local_time_sql('observed')} AS medido_em",
        *measure_exprs,
    )


def compute_agreement_metrics(
    observations: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute bias and error per station and measure, using the nearest site's latest reading for each observed time."""
    observations = materialize(observations)
    measure_names = [measure.name for measure in PATH_TO_MEASURE.values()]
    positions = observations.filter("position IS NOT NULL").selectExpr(
        "position AS location_id", "position.*"
    )
    nearest_sites = find_nearest_sites(positions.distinct(), readings, count=1)
    nearest_sites = materialize(
        nearest_sites.selectExpr("location_id AS position", *SITE_KEY)
    )
    with_site_df = null_safe_join(observations, nearest_sites, ["position"], "left")
    # Including the hour in the join key avoids skew from heavily reloaded sites.
    latest_df = keep_latest(
        semi_join(
            readings, with_site_df.select(*SITE_HOUR_KEY).distinct(), SITE_HOUR_KEY
        )
    )
    joined_df = null_safe_join(
        with_site_df,
        latest_df.select(*SITE_HOUR_KEY, F.struct(*measure_names).alias("reading")),
        SITE_HOUR_KEY,
        "left",
    )

    stack_args = ", ".join(
        f"'{name}', {name} IS NOT NULL, bigint((reading.{name} - {name}) * 100)"
        for name in measure_names
    )
    errors_df = joined_df.selectExpr(
        "station",
        f"stack({len(measure_names)}, {stack_args}) AS (measure, is_observed, hundredths)",
    )

    def mean_error(error_sql: str) -> Column:
        return F.expr(
            from_unscaled_sql(
                rounded_quotient_sql(f"(100 * sum({error_sql}))", "count(hundredths)"),
                12,
                4,
            )
        )

    return (
        errors_df.filter("is_observed")
        .groupBy("station", "measure")
        .agg(
            F.count("*").alias("observations"),
            F.count("hundredths").alias("pairs"),
            mean_error("hundredths").alias("bias"),
            mean_error("abs(hundredths)").alias("mean_abs_error"),
            F.expr(from_unscaled_sql("max(abs(hundredths))", 10, 2)).alias(
                "max_abs_error"
            ),
        )
    )
