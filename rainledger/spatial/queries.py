"""Entry points that run the spatial analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.operators.readings import (
    complete_days,
    covered_months,
    aggregate_daily_rain,
    usable_readings,
)
from rainledger.sources.dataset import read_bronze, read_locations, read_rain
from rainledger.spatial import interpolation, neighbours, regions


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest sites with data within 50 km of each location, as fallbacks for its feed."""
    return neighbours.find_nearest_sites(
        read_locations(spark, data_dir), usable_readings(read_bronze(spark, data_dir))
    )


def neighbour_rain_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily rainfall between nearby sites to detect redundant or faulty sites."""
    return neighbours.correlate_rain(complete_days(read_rain(spark, data_dir)))


def neighbour_rain_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each site's rainfall on missing or incomplete days from nearby sites."""
    return interpolation.fill_from_neighbours(
        aggregate_daily_rain(read_rain(spark, data_dir))
    )


def rain_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate monthly rainfall onto a quarter-degree grid for mapping."""
    return interpolation.interpolate_grid(covered_months(read_rain(spark, data_dir)))


def drought_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of sites in critical drought for each month."""
    return regions.find_drought_regions(covered_months(read_rain(spark, data_dir)))


def overlapping_location_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations that are close enough to match the same readings."""
    return regions.group_overlapping_locations(read_locations(spark, data_dir))
