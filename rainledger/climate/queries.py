"""Named climate queries that run over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.climate import drought, patterns, rainfall, water_balance
from rainledger.operators.readings import (
    complete_days,
    covered_months,
    aggregate_monthly_rain,
)
from rainledger.sources.dataset import read_latest, read_rain, read_usable_readings


def monthly_calendar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-site water report from deduplicated hours, with rolling windows over calendar months."""
    return drought.build_gap_filled_report(
        aggregate_monthly_rain(read_rain(spark, data_dir))
    )


def drought_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's runs of consecutive months in water deficit, with their cumulative deficit."""
    return drought.find_drought_episodes(covered_months(read_rain(spark, data_dir)))


def driest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten sites with the least rain in each month."""
    return drought.rank_driest_sites(covered_months(read_rain(spark, data_dir)))


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rain and water stress by one-degree grid cell and month, with yearly, cell and grand totals."""
    return drought.roll_up_grid_cells(covered_months(read_rain(spark, data_dir)))


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's rain with the same month in other years, to distinguish drought from the dry season."""
    return drought.compare_with_normal(covered_months(read_rain(spark, data_dir)))


def rain_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's rainfall trend, adjusted for seasonality and robust to outliers."""
    return drought.compute_seasonal_trend(covered_months(read_rain(spark, data_dir)))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's runs of consecutive days without rain."""
    return rainfall.find_dry_spells(complete_days(read_rain(spark, data_dir)))


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find storms, with their duration, total rainfall and peak intensity."""
    return rainfall.find_storms(read_latest(spark, data_dir, "chuva_mm"))


def rain_intensity_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's annual maximum rainfall over 1, 3, 6, 24 and 72 hours."""
    return rainfall.compute_annual_maxima(read_latest(spark, data_dir, "chuva_mm"))


def evapotranspiration_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly rain with evapotranspiration estimated from measured temperature and solar radiation."""
    return water_balance.estimate_water_demand(
        read_latest(spark, data_dir, "temperatura_c", "chuva_mm", "radiacao_wm2")
    )


def soil_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily soil water storage, with the deficit and surplus that a monthly balance hides."""
    return water_balance.compute_soil_water_balance(
        complete_days(read_rain(spark, data_dir))
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature, humidity and rain frequency by site, calendar month and hour of day."""
    return patterns.compute_diurnal_profile(
        read_latest(spark, data_dir, "temperatura_c", "chuva_mm", "umidade_pct")
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind frequency and speed by site and compass sector."""
    wind_cols = ("vento_velocidade_ms", "vento_rajada_ms", "vento_direcao_graus")
    return patterns.compute_wind_rose(read_latest(spark, data_dir, *wind_cols))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least three days that are unusually hot for their site."""
    return patterns.find_heat_waves(
        read_usable_readings(spark, data_dir, "temperatura_c")
    )
