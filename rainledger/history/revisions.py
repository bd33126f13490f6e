"""Measure how reloads change values, monthly rainfall and drought status.

Each function expects all usable readings, before deduplication.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.clock import month_start, utc_date
from rainledger.functions.water import (
    DEFAULT_THRESHOLDS,
    DECIMAL_TENTHS,
    WaterThresholds,
)
from rainledger.operators.readings import (
    keep_latest,
    get_measure_columns,
    precedence_key,
)
from rainledger.schema import SITE_KEY, SITE_HOUR_KEY, SITE_MONTH_KEY


def compute_revision_stats(readings: DataFrame) -> DataFrame:
    """Compare the first and last load of every reloaded hour, per measure and hour of day."""
    measures = get_measure_columns(readings)
    earliest_load_key = F.struct((-F.unix_micros("_loaded_at")).alias("age"), *measures)
    reloaded_df = (
        readings.groupBy(*SITE_HOUR_KEY)
        .agg(
            F.max(earliest_load_key).alias("first"),
            F.max(precedence_key(readings)).alias("last"),
        )
        .filter(-F.col("first.age") < F.unix_micros("last._loaded_at"))
    )
    stack_args = ", ".join(
        f"'{name}', CAST(first.{name} AS decimal(9,2)), CAST(last.{name} AS decimal(9,2))"
        for name in measures
    )
    pairs_df = reloaded_df.selectExpr(
        "hour(medido_em) AS hora",
        f"stack({len(measures)}, {stack_args}) AS (measure, before, after)",
    )
    before, after = F.col("before"), F.col("after")
    abs_change = F.abs(after - before)
    return pairs_df.groupBy("measure", "hora").agg(
        F.count("*").alias("pairs"),
        F.count(abs_change).alias("compared"),
        F.count_if(before != after).alias("revised"),
        F.count_if(before.isNull() & after.isNotNull()).alias("filled"),
        F.count_if(before.isNotNull() & after.isNull()).alias("lost"),
        F.try_divide(F.sum(abs_change).cast("double"), F.count(abs_change)).alias(
            "mean_abs_change"
        ),
        F.max(abs_change).alias("max_abs_change"),
    )


def replay_statuses(
    readings: DataFrame, thresholds: WaterThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return rainfall and status per site and month as of each UTC date (``known_on``) that loaded data for it.

    Each day's loads are converted to deltas against the monthly total, so the history is a single running
    sum rather than a full recomputation per day.
    """
    rain = F.col("chuva_mm")
    previous_rain = F.col("replaced")
    daily_latest_df = keep_latest(
        readings.withColumn("known_on", utc_date(F.col("_loaded_at"))),
        (*SITE_HOUR_KEY, "known_on"),
    )
    deltas_df = (
        daily_latest_df.withColumn(
            "replaced",
            F.lag(rain).over(Window.partitionBy(*SITE_HOUR_KEY).orderBy("known_on")),
        )
        .groupBy(*SITE_KEY, month_start("medido_em").alias("mes"), "known_on")
        .agg(
            (F.count(rain) - F.count(previous_rain)).alias("hours_added"),
            (F.zeroifnull(F.sum(rain)) - F.zeroifnull(F.sum(previous_rain))).alias(
                "rain_added"
            ),
        )
    )
    running_window = Window.partitionBy(*SITE_MONTH_KEY).orderBy("known_on")
    rain_hours = F.sum("hours_added").over(running_window)
    totals_df = deltas_df.select(
        *SITE_MONTH_KEY,
        "known_on",
        rain_hours.alias("rain_hours"),
        F.when(rain_hours > 0, F.sum("rain_added").over(running_window))
        .cast(DECIMAL_TENTHS)
        .alias("chuva_total_mm"),
    )
    status_df = totals_df.withColumn(
        "status_hidrico", thresholds.status(F.col("chuva_total_mm"))
    )
    return status_df.withColumn(
        "previous_status", F.lag("status_hidrico").over(running_window)
    )


def compare_raw_and_deduplicated(
    readings: DataFrame, thresholds: WaterThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compare rainfall and status per site and month before and after deduplicating hourly readings."""
    hourly_df = readings.groupBy(*SITE_HOUR_KEY).agg(
        F.count("*").alias("copies"),
        F.sum("chuva_mm").alias("all_mm"),
        F.max(precedence_key(readings))["chuva_mm"].alias("once_mm"),
    )
    monthly_df = hourly_df.groupBy(
        *SITE_KEY, month_start("medido_em").alias("mes")
    ).agg(
        F.sum("copies").alias("rows_all"),
        F.count("*").alias("rows_once"),
        F.sum("all_mm").cast(DECIMAL_TENTHS).alias("rain_all_mm"),
        F.sum("once_mm").cast(DECIMAL_TENTHS).alias("rain_once_mm"),
    )
    raw_status = thresholds.status(F.col("rain_all_mm"))
    deduplicated_status = thresholds.status(F.col("rain_once_mm"))
    return monthly_df.withColumns(
        {
            "status_all": raw_status,
            "status_once": deduplicated_status,
            "status_differs": raw_status != deduplicated_status,
        }
    )
