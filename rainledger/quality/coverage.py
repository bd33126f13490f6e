"""Completeness and freshness checks: gaps in hourly data, stale feeds and refetch planning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.clock import (
    from_hour_number,
    hour_number,
    is_whole_hour,
    month_start,
    try_local_time_sql,
    utc_date,
)
from rainledger.functions.feeds import backfill_source, daily_source
from rainledger.operators.frames import null_safe_join
from rainledger.operators.readings import HOURS_PER_DAY, get_measure_columns
from rainledger.operators.requests import DEFAULT_BACKFILL_MONTHS, default_date_range
from rainledger.operators.series import with_gaps_filled
from rainledger.schema import SITE_KEY

MAX_INTERPOLATED_GAP_HOURS = 6

_HAS_RAIN = "nanvl(precipitation, NULL) IS NOT NULL"


def find_gaps(readings: DataFrame) -> DataFrame:
    """Return each site's ranges of consecutive hours with no measures, bounded on both sides by hours with data."""
    site_window = Window.partitionBy(*SITE_KEY).orderBy("hour")
    hour, position = F.col("hour"), F.col("position")
    has_data = F.expr(
        " OR ".join(f"{name} IS NOT NULL" for name in get_measure_columns(readings))
    )
    # Assign row numbers before dropping empty readings, so a jump in position gives their count.
    non_empty_readings = (
        readings.select(
            *SITE_KEY,
            hour_number("medido_em").alias("hour"),
            has_data.alias("has_data"),
        )
        .withColumn("position", F.row_number().over(site_window).cast("bigint"))
        .filter("has_data")
    )
    gaps = non_empty_readings.withColumns(
        {
            "hours": hour - F.lag(hour).over(site_window) - 1,
            "empty_readings": position - F.lag(position).over(site_window) - 1,
        }
    )
    return gaps.filter("hours > 0").select(
        *SITE_KEY,
        from_hour_number(hour - F.col("hours")).alias("first_hour"),
        from_hour_number(hour - 1).alias("last_hour"),
        "hours",
        "empty_readings",
    )


def fill_gaps(
    readings: DataFrame, measure: str, max_gap_hours: int = MAX_INTERPOLATED_GAP_HOURS
) -> DataFrame:
    """Return a measure's values, plus linearly ``interpolated`` values for gaps of up to ``max_gap_hours``."""
    value, step = F.col(measure), F.col("step")
    observed = (
        readings.filter(value.isNotNull())
        .select(
            *SITE_KEY,
            hour_number("medido_em").alias("hour"),
            value.cast("double").alias(measure),
        )
        .withColumn(
            "next", F.lead(value).over(Window.partitionBy(*SITE_KEY).orderBy("hour"))
        )
    )
    filled = with_gaps_filled(
        observed,
        SITE_KEY,
        F.col("hour"),
        lambda gap: F.when(gap <= max_gap_hours, gap).otherwise(0),
    )
    interpolated_value = value + (F.col("next") - value) * step / (F.col("gap") + 1)
    return filled.select(
        *SITE_KEY,
        from_hour_number(F.col("hour") + step).alias("medido_em"),
        F.when(step == 0, value).otherwise(interpolated_value).alias(measure),
        (step > 0).alias("interpolated"),
    )


def _last_load_day(bronze: DataFrame) -> Column:
    return F.lit(bronze.agg(utc_date(F.max("_loaded_at"))).first()[0]).cast("date")


def feed_freshness(bronze: DataFrame, locations: DataFrame) -> DataFrame:
    """Return how far each location's daily feed lags behind the latest load from any source."""
    last_rain_reading = F.max(
        F.when(F.expr(_HAS_RAIN), F.expr(try_local_time_sql("`time`")))
    )
    feed_stats = bronze.groupBy("_source").agg(
        F.count_distinct("_loaded_at").alias("loads"),
        F.max("_loaded_at").alias("last_loaded_at"),
        last_rain_reading.alias("last_rain_reading"),
    )
    days_behind = F.datediff(_last_load_day(bronze), utc_date(F.col("last_loaded_at")))
    return null_safe_join(
        locations.withColumn("_source", daily_source(F.col("nome"))),
        feed_stats,
        ["_source"],
        "left",
    ).select(
        "location_id",
        F.zeroifnull("loads").alias("loads"),
        "last_loaded_at",
        "last_rain_reading",
        days_behind.alias("days_behind"),
        F.when(days_behind.isNull(), "never")
        .when(days_behind == 0, "fresh")
        .otherwise("stale")
        .alias("state"),
    )


def _complete_days_per_name(
    bronze: DataFrame, locations: DataFrame, start_date: Column
) -> DataFrame:
    # Encode hours as a bitmask, so any number of reloads aggregate to one integer per day before the shuffle.
    rain_readings = bronze.filter(
        F.expr(_HAS_RAIN)
        & (F.col("time") >= start_date.cast("string"))
        & is_whole_hour("`time`")
    )
    source_masks = (
        rain_readings.select(
            "_source", F.col("time").try_cast("timestamp_ntz").alias("medido_em")
        )
        .groupBy("_source", F.col("medido_em").cast("date").alias("day"))
        .agg(F.expr("bit_or(shiftleft(1, hour(medido_em)))").alias("hours"))
    )
    sources = F.explode(
        F.array(daily_source(F.col("nome")), backfill_source(F.col("nome")))
    )
    source_lookup = locations.select("nome").distinct().withColumn("_source", sources)
    daily_masks = (
        source_masks.join(source_lookup, "_source")
        .groupBy("nome", "day")
        .agg(F.bit_or("hours").alias("hours"))
    )
    complete_days = daily_masks.filter(F.bit_count("hours") == HOURS_PER_DAY)
    return complete_days.groupBy("nome", month_start("day").alias("mes")).agg(
        F.collect_list("day").alias("complete")
    )


def plan_refetch(bronze: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the date ranges, split by month, that each location needs to complete two years of hourly rain data."""
    range_start, range_end = default_date_range(_last_load_day(bronze))
    month_offsets = F.sequence(F.lit(0), F.lit(DEFAULT_BACKFILL_MONTHS))
    months = F.transform(
        month_offsets,
        lambda offset: F.add_months(F.trunc(range_start, "month"), offset),
    )
    expected_months = locations.select(
        "location_id", "nome", F.explode(months).alias("mes")
    )
    chunk_start = F.greatest("mes", range_start)
    chunk_end = F.least(F.last_day("mes"), range_end)
    expected_days = F.transform(
        F.sequence(F.lit(0), F.datediff(chunk_end, chunk_start)),
        lambda offset: F.date_add(chunk_start, offset),
    )
    missing_days = null_safe_join(
        expected_months,
        _complete_days_per_name(bronze, locations, range_start),
        ["nome", "mes"],
        "left",
    ).select(
        "location_id",
        F.array_except(expected_days, F.coalesce("complete", F.array())).alias(
            "lacking"
        ),
    )

    def find_gap_boundaries(direction: int) -> Column:
        return F.filter(
            "lacking",
            lambda day: ~F.array_contains("lacking", F.date_add(day, direction)),
        )

    missing_ranges = F.inline(
        F.arrays_zip(find_gap_boundaries(-1), find_gap_boundaries(1))
    ).alias("start_date", "end_date")
    return missing_days.select("location_id", missing_ranges).withColumn(
        "days", F.datediff("end_date", "start_date") + 1
    )
