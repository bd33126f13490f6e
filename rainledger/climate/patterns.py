"""Per-site diurnal profiles, wind roses and heat waves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.statistics import exact_mean
from rainledger.functions.water import DECIMAL_TENTHS
from rainledger.operators.readings import HOURS_PER_DAY, latest_readings_by_day
from rainledger.operators.series import with_run_ids
from rainledger.schema import SITE_KEY

COMPASS_SECTORS = 16
HOT_PERCENTILE = 90
MIN_HEAT_WAVE_DAYS = 3


def compute_diurnal_profile(readings: DataFrame) -> DataFrame:
    """Aggregate temperature, humidity and rain frequency by site, calendar month and hour of day."""
    group_cols = [*SITE_KEY, "month", "hora"]
    # Ranking finds the median in a single sort; Spark's median would keep a hash map for every small group.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.asc_nulls_last("temperatura_c")
    )
    value_count = F.count("temperatura_c").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    middle_value = F.when(
        F.abs(2 * F.row_number().over(rank_window) - value_count - 1) <= 1,
        F.col("temperatura_c"),
    )
    hourly = readings.withColumns(
        {"month": F.month("medido_em"), "hora": F.hour("medido_em")}
    )
    ranked = hourly.withColumn("middle", middle_value)
    return ranked.groupBy(*group_cols).agg(
        F.count("*").alias("readings"),
        exact_mean("temperatura_c").alias("mean_temperature_c"),
        exact_mean("middle").alias("median_temperature_c"),
        exact_mean("umidade_pct").alias("mean_humidity_pct"),
        F.try_divide(F.count_if(F.col("chuva_mm") > 0), F.count("chuva_mm")).alias(
            "rain_share"
        ),
    )


def compute_wind_rose(readings: DataFrame) -> DataFrame:
    """Aggregate wind frequency and speed by site and compass sector. Sector 0 is centred on north."""
    direction = F.col("vento_direcao_graus")
    sector_width = 360 / COMPASS_SECTORS
    sector = F.pmod(
        F.floor((direction + sector_width / 2) / sector_width), F.lit(COMPASS_SECTORS)
    ).cast("int")
    sector_stats = (
        readings.filter((F.col("vento_velocidade_ms") > 0) & direction.between(0, 360))
        .groupBy(*SITE_KEY, sector.alias("sector"))
        .agg(
            F.count("*").alias("hours"),
            exact_mean("vento_velocidade_ms").alias("mean_speed_ms"),
            F.max("vento_rajada_ms").alias("max_gust_ms"),
        )
    )
    share = F.col("hours") / F.sum("hours").over(Window.partitionBy(*SITE_KEY))
    return sector_stats.select(
        *SITE_KEY,
        "sector",
        "hours",
        share.alias("share"),
        "mean_speed_ms",
        "max_gust_ms"
    )


def find_heat_waves(readings: DataFrame) -> DataFrame:
    """Find runs of complete days whose high exceeds the site's 90th percentile. Reloaded hours are deduplicated."""
    daily_high = F.col("high")
    threshold = F.col("threshold_c")
    rank_window = Window.partitionBy(*SITE_KEY).orderBy(daily_high)
    site_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily = (
        latest_readings_by_day(readings)
        .groupBy(*SITE_KEY, F.col("data_medicao").alias("day"))
        .agg(
            F.max("temperatura_c").alias("high"),
            F.count("temperatura_c").alias("hours"),
        )
        .filter(F.col("hours") == HOURS_PER_DAY)
        .withColumn(
            "in_top",
            F.row_number().over(rank_window) * 100
            >= F.count("*").over(site_window) * HOT_PERCENTILE,
        )
        .withColumn(
            "threshold_c", F.min(F.when(F.col("in_top"), daily_high)).over(site_window)
        )
    )
    return (
        with_run_ids(daily.filter(daily_high > threshold), SITE_KEY, F.unix_date("day"))
        .groupBy(*SITE_KEY, "run")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.min(threshold).alias("threshold_c"),
            F.max(daily_high).alias("peak_c"),
            F.sum(daily_high - threshold).cast(DECIMAL_TENTHS).alias("excess_c"),
        )
        .filter(F.col("days") >= MIN_HEAT_WAVE_DAYS)
        .drop("run")
    )
