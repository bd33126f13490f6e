"""Nearest-neighbour search and rainfall correlation between neighbouring sites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions import geo
from rainledger.functions.clock import month_start
from rainledger.operators.frames import null_safe_join
from rainledger.operators.proximity import (
    POINTS_PER_CELL,
    PointGrid,
    Space,
    find_pairs_within_radius,
)
from rainledger.schema import SITE_KEY
from rainledger.session import materialize, shuffle_partitions

NEIGHBOUR_RADIUS_KM = 50
MIN_SHARED_DAYS = 10
OTHER_SITE_KEY = ("other_latitude", "other_longitude")

# Distances are rounded to whole metres before comparison, so the search must extend slightly beyond any exact bound.
_ROUNDING_TOLERANCE_KM = 0.002


def find_nearest_sites(
    locations_df: DataFrame,
    readings_df: DataFrame,
    count: int = 3,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return each location's nearest sites within the radius, ranked by distance in whole metres, then coordinates."""
    sites_df = readings_df.select(*SITE_KEY).distinct().withColumns(geo.position())
    grid = PointGrid(
        sites_df,
        Space.globe(radius_km + _ROUNDING_TOLERANCE_KM),
        points_per_cell=points_per_cell,
    )
    positions_df = locations_df.withColumns(geo.position()).select(
        "location_id", *geo.AXES
    )
    candidates_df = grid.nearest_candidates(
        positions_df.select(*geo.AXES).distinct(), count, slack=_ROUNDING_TOLERANCE_KM
    ).select(
        *geo.AXES,
        "other.latitude",
        "other.longitude",
        F.floor(geo.arc_km(F.col("distance")) * 1000 + 0.5)
        .cast("int")
        .alias("distance_m"),
    )
    distance_rank = F.row_number().over(
        Window.partitionBy(*geo.AXES).orderBy("distance_m", *SITE_KEY)
    )
    within_radius_df = candidates_df.filter(F.col("distance_m") <= radius_km * 1000)
    nearest_df = within_radius_df.withColumn("place", distance_rank).filter(
        F.col("place") <= count
    )
    return null_safe_join(positions_df, nearest_df, geo.AXES).select(
        "location_id", "place", *SITE_KEY, "distance_m"
    )


def find_site_pairs(
    left_df: DataFrame, right_df: DataFrame, radius_km: float
) -> DataFrame:
    """Pair each distinct site in ``left_df`` with the sites in ``right_df`` within the radius, adding ``distance``."""
    left_sites_df, right_sites_df = (
        materialize(df.select(*SITE_KEY).distinct().withColumns(geo.position()))
        for df in (left_df, right_df)
    )
    other_site_columns = (
        F.col(f"other.{axis}").alias(name)
        for axis, name in zip(SITE_KEY, OTHER_SITE_KEY)
    )
    return find_pairs_within_radius(
        left_sites_df, right_sites_df, Space.globe(radius_km)
    ).select(*SITE_KEY, *other_site_columns, "distance")


def collect_rain_by_month(daily_df: DataFrame) -> DataFrame:
    """Collect daily rainfall into one ``rain`` array per site and month (``mes``), with null for missing days."""
    rain_by_day = F.map_from_entries(
        F.collect_list(F.struct(F.day("data_medicao"), F.col("rain_mm").cast("double")))
    )
    monthly_df = daily_df.groupBy(
        *SITE_KEY, month_start("data_medicao").alias("mes")
    ).agg(rain_by_day.alias("rain"))
    return materialize(
        monthly_df.withColumn(
            "rain", F.expr("transform(sequence(1, 31), day -> rain[day])")
        )
    )


def with_neighbours_rain(
    monthly_df: DataFrame, pairs_df: DataFrame, rain_df: DataFrame
) -> DataFrame:
    """Join each site-month to every paired site with rainfall data for that month, adding it as ``other_rain``."""
    other_rain_df = rain_df.select(*SITE_KEY, "mes", "rain").toDF(
        *OTHER_SITE_KEY, "mes", "other_rain"
    )
    num_partitions = shuffle_partitions(monthly_df.sparkSession)
    pair_months_df = (
        pairs_df.repartition(num_partitions, *SITE_KEY)
        .hint("merge")
        .join(monthly_df, list(SITE_KEY))
    )
    return pair_months_df.join(other_rain_df, [*OTHER_SITE_KEY, "mes"])


def correlate_rain(
    complete_days_df: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Compute the Pearson correlation of daily rainfall for nearby site pairs with enough days in common.

    Each pair appears once and is joined to its daily values as monthly arrays.
    """
    monthly_df = collect_rain_by_month(complete_days_df)
    pairs_df = find_site_pairs(monthly_df, monthly_df, radius_km).filter(
        "(latitude, longitude) < (other_latitude, other_longitude)"
    )
    pair_days_df = with_neighbours_rain(monthly_df, pairs_df, monthly_df).select(
        *SITE_KEY,
        *OTHER_SITE_KEY,
        F.inline(F.arrays_zip("rain", "other_rain")).alias("here", "there"),
    )
    site_rain = F.col("here")
    other_rain = F.col("there")
    both_have_variance = (F.min(site_rain) < F.max(site_rain)) & (
        F.min(other_rain) < F.max(other_rain)
    )
    correlation = F.covar_pop(site_rain, other_rain) / (
        F.stddev_pop(site_rain) * F.stddev_pop(other_rain)
    )
    return (
        pair_days_df.filter(site_rain.isNotNull() & other_rain.isNotNull())
        .groupBy(*SITE_KEY, *OTHER_SITE_KEY)
        .agg(
            F.count("*").alias("days"),
            F.count_if((site_rain > 0) & (other_rain > 0)).alias("both_rainy"),
            F.when(both_have_variance, correlation).alias("correlation"),
        )
        .filter(F.col("days") >= MIN_SHARED_DAYS)
    )
