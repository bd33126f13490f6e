"""Storms, annual rainfall maxima and dry spells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.clock import from_hour_number, hour_number
from rainledger.functions.decimals import from_unscaled_sql
from rainledger.operators.readings import HOURS_PER_DAY
from rainledger.operators.series import with_run_ids
from rainledger.schema import SITE_KEY

STORM_MAX_GAP_HOURS = 6
DURATIONS_HOURS = (1, 3, 6, 24, 72)

_HOURS_IN_LEAP_YEAR = 366 * 24


def find_storms(
    readings: DataFrame, max_gap_hours: int = STORM_MAX_GAP_HOURS
) -> DataFrame:
    """Sessionize each site's rainy hours at most ``max_gap_hours`` apart into storms, with their total and peak."""
    site_window = Window.partitionBy(*SITE_KEY).orderBy("hour")
    hour = F.col("hour")
    peak = F.max(F.struct("chuva_mm", (-hour).alias("earliness")))
    return (
        readings.filter("chuva_mm > 0")
        .select(*SITE_KEY, hour_number("medido_em").alias("hour"), "chuva_mm")
        .withColumn("after_pause", hour - F.lag(hour).over(site_window) > max_gap_hours)
        .withColumn("storm", F.count_if("after_pause").over(site_window))
        .groupBy(*SITE_KEY, "storm")
        .agg(
            from_hour_number(F.min(hour)).alias("first_hour"),
            from_hour_number(F.max(hour)).alias("last_hour"),
            F.count("*").alias("rainy_hours"),
            F.sum("chuva_mm").alias("total_mm"),
            peak["chuva_mm"].alias("peak_mm"),
            from_hour_number(-peak["earliness"]).alias("peak_hour"),
        )
        .drop("storm")
    )


def _daily_running_totals(readings: DataFrame) -> DataFrame:
    """Return one row per site and ``day``, with a bitmask of the hours ``present`` and the ``running`` totals."""
    hourly = readings.filter("chuva_mm IS NOT NULL").selectExpr(
        *SITE_KEY,
        "unix_date(date(medido_em)) AS day",
        "hour(medido_em) AS place",
        "bigint(chuva_mm * 100) AS rain",
    )
    prefix_sums_sql = ", ".join(
        f"sum(IF(place <= {hour_of_day}, rain, 0))"
        for hour_of_day in range(HOURS_PER_DAY)
    )
    grouped_by_day = hourly.repartition(*SITE_KEY).groupBy(*SITE_KEY, "day")
    prior_days_window = (
        Window.partitionBy(*SITE_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = F.struct(
        "day",
        "rain",
        "present",
        F.zeroifnull(F.sum(F.element_at("rain", -1)).over(prior_days_window)).alias(
            "rain_before"
        ),
        F.zeroifnull(F.sum(F.bit_count("present")).over(prior_days_window)).alias(
            "readings_before"
        ),
    )
    daily = grouped_by_day.agg(
        F.expr(f"array({prefix_sums_sql}) AS rain"),
        F.expr("bit_or(shiftleft(1, place)) AS present"),
    )
    return daily.select(*SITE_KEY, "day", "present", running_totals.alias("running"))


def _running_total_sql(metric: str, hours_ago: int) -> str:
    """Build SQL for a site's cumulative ``rain`` or ``readings`` up to ``hours_ago`` hours before hour ``place``."""
    days, hours = divmod(hours_ago, HOURS_PER_DAY)

    def total_as_of(days_ago: int, hour_sql: str) -> str:
        # If the target day has no readings, use the end-of-day total of the most recent earlier day.
        lag_col = f"back_{days_ago}"
        last_hour = (
            f"IF({lag_col}.day = day - {days_ago}, {hour_sql}, {HOURS_PER_DAY - 1})"
        )
        intraday = {
            "rain": f"get({lag_col}.rain, {last_hour})",
            "readings": f"bit_count({lag_col}.present % shiftleft(2, {last_hour}))",
        }
        return f"zeroifnull({lag_col}.{metric}_before + {intraday[metric]})"

    same_day = total_as_of(days, f"place - {hours}")
    previous_day = total_as_of(days + 1, f"place + {HOURS_PER_DAY - hours}")
    return f"IF(place >= {hours}, {same_day}, {previous_day})" if hours else same_day


def compute_annual_maxima(
    readings: DataFrame, durations: Sequence[int] = DURATIONS_HOURS
) -> DataFrame:
    """Find each site's wettest window of each duration, by the year it ends in. Ties go to the earliest window.

    Spark recomputes a sliding window frame for every row, so each window sum is computed as the difference
    of two running totals instead. These are stored in one row per day, so that no task has to sort hourly rows.
    """
    site_window = Window.partitionBy(*SITE_KEY).orderBy("day")
    hour = F.col("hour")
    day_offsets = {
        (duration + hour_of_day) // HOURS_PER_DAY
        for duration in (0, *durations)
        for hour_of_day in range(HOURS_PER_DAY)
    }
    lag_cols = {
        f"back_{n}": F.last("running").over(
            site_window.rangeBetween(Window.unboundedPreceding, -n)
        )
        for n in day_offsets
    }
    rolling_sums = (
        _daily_running_totals(readings)
        .withColumns(lag_cols)
        .withColumn("place", F.expr(f"explode(sequence(0, {HOURS_PER_DAY - 1}))"))
        .filter("getbit(present, place) = 1")
        .selectExpr(
            *SITE_KEY,
            "year(date_from_unix_date(day)) AS year",
            f"day * {HOURS_PER_DAY}L + place AS hour",
            *(
                f"{_running_total_sql(metric, 0)} - {_running_total_sql(metric, duration)} AS {metric}_{duration}"
                for metric in ("rain", "readings")
                for duration in set(durations)
            ),
        )
    )

    def select_wettest_window(duration: int) -> Column:
        sort_key = F.col(f"rain_{duration}") * _HOURS_IN_LEAP_YEAR - hour
        return F.struct(
            F.lit(duration).alias("duration_hours"),
            F.expr(
                from_unscaled_sql(f"max(rain_{duration})", precision=18, scale=2)
            ).alias("max_rain_mm"),
            from_hour_number(F.max_by(hour, sort_key)).alias("window_end"),
            F.max_by(f"readings_{duration}", sort_key)
            .cast("int")
            .alias("hours_present"),
        )

    annual_maxima = rolling_sums.groupBy(*SITE_KEY, "year").agg(
        F.array(*map(select_wettest_window, durations)).alias("best")
    )
    return annual_maxima.select(*SITE_KEY, "year", F.inline("best"))


def find_dry_spells(complete_days: DataFrame) -> DataFrame:
    """Find each site's runs of consecutive complete days without rain, and the rainfall that ended each run."""
    site_window = Window.partitionBy(*SITE_KEY).orderBy("day")
    next_day_rain = F.when(
        F.lead("day").over(site_window) == F.col("day") + 1,
        F.lead("rain_mm").over(site_window),
    )
    daily = complete_days.withColumn("day", F.unix_date("data_medicao")).withColumn(
        "next_rain_mm", next_day_rain
    )
    spells = (
        with_run_ids(daily.filter("rain_mm <= 0"), SITE_KEY, F.col("day"))
        .groupBy(*SITE_KEY, "run")
        .agg(
            F.min("data_medicao").alias("start_date"),
            F.max("data_medicao").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.max_by("next_rain_mm", "day").alias("next_rain_mm"),
        )
    )
    rank_window = Window.partitionBy(*SITE_KEY).orderBy(F.desc("days"), "start_date")
    return spells.withColumn("longest", F.row_number().over(rank_window) == 1).drop(
        "run"
    )
