"""Deduplicate readings by site and hour, and aggregate the daily and monthly rainfall used by the analyses.

Loads overlap, so bronze holds most recent hours twice and some many times. The entire row from the
latest load is kept, including its nulls. Ties on load time are broken by the greatest measures, in
column order. Duplicates are dropped map-side, so a heavily reloaded hour contributes at most one row
per task to the shuffle. After deduplication a site has at most one row per calendar hour, which
bounds the size of the per-site windows in the rest of the library.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.clock import is_whole_hour, month_start
from rainledger.functions.decimals import decimal_sql, fits_sql, overflows_sql
from rainledger.functions.water import DECIMAL_HUNDREDTHS
from rainledger.operators.frames import first_per_key
from rainledger.schema import (
    LATITUDE,
    LONGITUDE,
    MEASURE_NAMES,
    MEASURES,
    SITE_KEY,
    SITE_DAY_KEY,
    SITE_HOUR_KEY,
)

HOURS_PER_DAY = 24

# A month needs twenty days' worth of rain readings before its total is considered reliable.
MIN_MONTH_COVERAGE_HOURS = 480


def usable_readings(bronze: DataFrame, *measures: str) -> DataFrame:
    """Filter to rows with valid coordinates, a whole-hour timestamp and no numeric overflow, and cast them.

    Returns the site key, ``medido_em``, the measures and ``_loaded_at``. If ``measures`` is given, those
    after the last requested one are pruned: they only break ties between rows equal on all requested values.
    """
    num_measures = max(map(MEASURE_NAMES.index, measures or MEASURE_NAMES)) + 1
    validity_checks = [
        fits_sql(LATITUDE),
        fits_sql(LONGITUDE),
        *(f"NOT ({overflows_sql(measure)})" for measure in MEASURES),
    ]
    return bronze.filter(
        F.expr(" AND ".join(validity_checks)) & is_whole_hour("`time`")
    ).selectExpr(
        *(
            f"{decimal_sql(axis, strict=False)} AS {axis.name}"
            for axis in (LATITUDE, LONGITUDE)
        ),
        "try_cast(`time` AS timestamp_ntz) AS medido_em",
        *(
            f"{decimal_sql(measure, strict=False)} AS {measure.name}"
            for measure in MEASURES[:num_measures]
        ),
        "_loaded_at",
    )


def get_measure_columns(readings: DataFrame) -> list[str]:
    """Return the measure columns present in the DataFrame, in tie-breaking order."""
    columns = set(readings.columns)
    return [name for name in MEASURE_NAMES if name in columns]


def precedence_key(readings: DataFrame) -> Column:
    """Return a struct of load time and measures whose maximum identifies the latest row."""
    return F.struct(
        *(name for name in ("_loaded_at", *MEASURE_NAMES) if name in readings.columns)
    )


def latest_first_order(readings: DataFrame) -> list[Column]:
    """Return the sort order that puts the latest row first, breaking ties by the measures."""
    return [
        F.desc_nulls_last(name)
        for name in ("_loaded_at", *get_measure_columns(readings))
    ]


def keep_latest(readings: DataFrame, keys: Sequence[str] = SITE_HOUR_KEY) -> DataFrame:
    """Deduplicate by ``keys``, keeping the latest row."""
    return first_per_key(readings, keys, latest_first_order(readings))


def latest_readings(bronze: DataFrame, *measures: str) -> DataFrame:
    """Return the latest values of the given measures (all ten by default) for each site and hour."""
    return keep_latest(usable_readings(bronze, *measures)).select(
        *SITE_HOUR_KEY, *(measures or MEASURE_NAMES)
    )


def latest_with_duplicate_counts(readings: DataFrame) -> DataFrame:
    """Return the latest row for each site and hour, with the row count before deduplication as ``copies``."""
    hourly = readings.groupBy(*SITE_HOUR_KEY).agg(
        F.max(precedence_key(readings)).alias("won"), F.count("*").alias("copies")
    )
    return hourly.select(
        *SITE_HOUR_KEY,
        *(f"won.{name}" for name in get_measure_columns(readings)),
        "won._loaded_at",
        "copies",
    )


def _collect_latest_by_day(readings: DataFrame) -> DataFrame:
    """Collect each hour's latest reading (or null) into a ``winners`` array per site and ``data_medicao``."""
    hourly = readings.select(
        *SITE_KEY,
        F.col("medido_em").cast("date").alias("data_medicao"),
        F.hour("medido_em").alias("hour"),
        precedence_key(readings).alias("reading"),
    )
    latest_per_hour_sql = ", ".join(
        f"max(reading) FILTER (WHERE hour = {hour})" for hour in range(HOURS_PER_DAY)
    )
    return hourly.groupBy(*SITE_DAY_KEY).agg(
        F.expr(f"array({latest_per_hour_sql}) AS winners")
    )


def latest_readings_by_day(readings: DataFrame) -> DataFrame:
    """Return deduplicated hourly measures by site and ``data_medicao``. Daily aggregation needs no further shuffle."""
    return _collect_latest_by_day(readings).select(
        *SITE_DAY_KEY, F.inline(F.array_compact("winners"))
    )


def aggregate_daily_rain(readings: DataFrame) -> DataFrame:
    """Compute ``rain_mm`` and ``rain_hours`` per site and ``data_medicao``. The input may contain duplicates.

    Each daily row holds the latest reading of every hour, so deduplication and aggregation share one shuffle.
    """
    daily = _collect_latest_by_day(readings).select(
        *SITE_DAY_KEY, F.array_compact("winners.chuva_mm").alias("rains")
    )
    total_sql = f"aggregate(rains, CAST(0 AS {DECIMAL_HUNDREDTHS}), (so_far, rain) -> CAST(so_far + rain AS {DECIMAL_HUNDREDTHS}))"
    return daily.selectExpr(
        *SITE_DAY_KEY,
        f"IF(size(rains) > 0, {total_sql}, NULL) AS rain_mm",
        "bigint(size(rains)) AS rain_hours",
    )


def complete_days(readings: DataFrame) -> DataFrame:
    """Filter :func:`aggregate_daily_rain` to days with a rain value for every hour."""
    return (
        aggregate_daily_rain(readings)
        .filter(F.col("rain_hours") == HOURS_PER_DAY)
        .drop("rain_hours")
    )


def aggregate_monthly_rain(readings: DataFrame) -> DataFrame:
    """Compute ``rain_mm`` and ``rain_hours`` for each site and ``mes`` that has readings."""
    # Repartition by site so the per-site windows that usually follow do not need another shuffle.
    by_month = (
        aggregate_daily_rain(readings)
        .repartition(*SITE_KEY)
        .groupBy(*SITE_KEY, month_start("data_medicao").alias("mes"))
    )
    return by_month.agg(
        F.sum("rain_mm").cast(DECIMAL_HUNDREDTHS).alias("rain_mm"),
        F.sum("rain_hours").alias("rain_hours"),
    )


def covered_months(readings: DataFrame) -> DataFrame:
    """Filter :func:`aggregate_monthly_rain` to months with enough coverage to compare with a full month's demand."""
    return aggregate_monthly_rain(readings).filter(
        F.col("rain_hours") >= MIN_MONTH_COVERAGE_HOURS
    )
