"""Estimate unmeasured rainfall from nearby sites using inverse distance weighting (IDW) with power 2."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions import geo
from rainledger.functions.clock import month_number, month_start
from rainledger.operators.readings import HOURS_PER_DAY
from rainledger.operators.series import with_gaps_filled
from rainledger.schema import SITE_KEY, SITE_DAY_KEY, SITE_MONTH_KEY
from rainledger.session import materialize
from rainledger.spatial.neighbours import (
    NEIGHBOUR_RADIUS_KM,
    collect_rain_by_month,
    find_site_pairs,
    with_neighbours_rain,
)

NODES_PER_DEGREE = 4

_NODE_KEY = ("node_latitude", "node_longitude")
_MAX_DAYS_PER_MONTH = 31


def _gaps_by_month(daily_df: DataFrame) -> DataFrame:
    """Return one row per site and month (``mes``) that has missing or incomplete days.

    ``gaps`` lists those dates, limited to the site's date range. ``hours`` maps each date with readings
    to its number of rain values.
    """
    monthly_df = daily_df.groupBy(
        *SITE_KEY, month_start("data_medicao").alias("mes")
    ).agg(
        F.map_from_entries(
            F.collect_list(F.struct("data_medicao", "rain_hours"))
        ).alias("hours"),
        F.min("data_medicao").alias("first_day"),
        F.max("data_medicao").alias("last_day"),
    )
    site_window = Window.partitionBy(*SITE_KEY)
    date_bounds = {
        "first_day": F.min("first_day").over(site_window),
        "last_day": F.max("last_day").over(site_window),
    }
    calendar_df = with_gaps_filled(
        monthly_df.withColumns(date_bounds), SITE_KEY, month_number("mes")
    ).withColumns(
        {
            "mes": F.add_months("mes", "step"),
            "hours": F.when(F.col("step") == 0, F.col("hours")),
        }
    )
    start_date = F.greatest("mes", "first_day")
    end_date = F.least(F.last_day("mes"), "last_day")
    dates = F.transform(
        F.sequence(F.unix_date(start_date), F.unix_date(end_date)),
        F.date_from_unix_date,
    )
    gap_dates = F.filter(
        dates, lambda date: ~F.col("hours")[date].eqNullSafe(HOURS_PER_DAY)
    )
    return calendar_df.select(*SITE_MONTH_KEY, "hours", gap_dates.alias("gaps")).filter(
        F.size("gaps") > 0
    )


def fill_from_neighbours(
    daily_rain_df: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Impute each missing or incomplete day in a site's date range from complete days at nearby sites.

    Gaps can far outnumber the readings, so they are kept in monthly arrays and exploded after the last shuffle.
    """
    daily_df = materialize(daily_rain_df)
    gaps_df = materialize(_gaps_by_month(daily_df))
    donors_df = collect_rain_by_month(
        daily_df.filter(F.col("rain_hours") == HOURS_PER_DAY)
    )
    neighbour_rain_df = with_neighbours_rain(
        gaps_df.select(*SITE_MONTH_KEY),
        find_site_pairs(gaps_df, donors_df, radius_km),
        donors_df,
    )
    daily_rain_columns = [
        F.get("other_rain", day) for day in range(_MAX_DAYS_PER_MONTH)
    ]
    idw_means = (
        geo.inverse_distance_mean(rain, F.col("km")) for rain in daily_rain_columns
    )
    estimates_df = (
        neighbour_rain_df.withColumn("km", geo.arc_km(F.col("distance")))
        .repartition(*SITE_MONTH_KEY)
        .groupBy(*SITE_MONTH_KEY)
        .agg(
            F.array(*map(F.count, daily_rain_columns)).alias("donors"),
            F.array(*idw_means).alias("estimates"),
        )
    )
    gap_days_df = gaps_df.join(estimates_df, list(SITE_MONTH_KEY), "left").withColumn(
        "data_medicao", F.explode("gaps")
    )
    day_index = F.day("data_medicao") - 1
    return gap_days_df.select(
        *SITE_DAY_KEY,
        F.zeroifnull(F.col("hours")[F.col("data_medicao")]).alias("rain_hours"),
        F.zeroifnull(F.get("donors", day_index)).alias("donors"),
        F.get("estimates", day_index).alias("estimate_mm"),
    )


def _explode_grid_nodes(sites_df: DataFrame, radius_km: float) -> DataFrame:
    """Explode each row into one row per grid node in the bounding box of the radius around its x, y, z position."""
    angular_radius = radius_km / geo.EARTH_RADIUS_KM * 1.001
    nodes_per_radian = math.degrees(NODES_PER_DEGREE)
    pole_row = 90 * NODES_PER_DEGREE
    nodes_per_180_degrees = 180 * NODES_PER_DEGREE
    lat_rad, lon_rad = F.col("north"), F.col("east")
    # The longitude span widens towards the poles, and covers all longitudes once the circle contains a pole.
    half_width = F.when(
        F.cos(lat_rad) > math.sin(angular_radius),
        F.asin(math.sin(angular_radius) / F.cos(lat_rad)),
    ).otherwise(math.pi)
    first_column = F.floor((lon_rad - half_width) * nodes_per_radian)
    last_column = F.least(
        F.floor((lon_rad + half_width) * nodes_per_radian),
        first_column + 2 * nodes_per_180_degrees - 1,
    )
    grid_rows = F.sequence(
        F.floor((lat_rad - angular_radius) * nodes_per_radian),
        F.floor((lat_rad + angular_radius) * nodes_per_radian),
    )
    wrapped_column = (
        F.pmod(
            F.col("column") + nodes_per_180_degrees, F.lit(2 * nodes_per_180_degrees)
        )
        - nodes_per_180_degrees
    )
    return (
        sites_df.withColumns(
            {"north": F.atan2("z", F.hypot("x", "y")), "east": F.atan2("y", "x")}
        )
        .withColumns({"first_column": first_column, "last_column": last_column})
        .withColumn("row", F.explode(grid_rows))
        .filter(F.abs("row") <= pole_row)
        .withColumn("column", F.explode(F.sequence("first_column", "last_column")))
        .withColumns(
            {
                "node_latitude": F.col("row") / NODES_PER_DEGREE,
                "node_longitude": wrapped_column / NODES_PER_DEGREE,
            }
        )
    )


def interpolate_grid(
    monthly_df: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Interpolate monthly rainfall onto a quarter-degree grid. Sites are exploded to nearby nodes to avoid a join."""
    node_position = geo.position(*_NODE_KEY)
    return (
        _explode_grid_nodes(
            materialize(monthly_df.withColumns(geo.position())), radius_km
        )
        .withColumn(
            "chord",
            geo.length(*(F.col(axis) - node_position[axis] for axis in geo.AXES)),
        )
        .filter(F.col("chord") <= geo.chord_km(radius_km))
        .groupBy(*_NODE_KEY, "mes")
        .agg(
            F.count("*").alias("sites"),
            geo.inverse_distance_mean(
                F.col("rain_mm"), geo.arc_km(F.col("chord"))
            ).alias("rain_mm"),
        )
        .withColumns({name: F.col(name).cast("decimal(5,2)") for name in _NODE_KEY})
    )
