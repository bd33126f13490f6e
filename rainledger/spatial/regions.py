"""Cluster sites and locations into connected components of neighbouring points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions import geo
from rainledger.functions.water import (
    DEFAULT_THRESHOLDS,
    DECIMAL_HUNDREDTHS,
    WaterThresholds,
)
from rainledger.operators.frames import null_safe_join
from rainledger.operators.labels import MATCH_TOLERANCE_DEGREES, distinct_places
from rainledger.operators.proximity import POINTS_PER_CELL, PointGrid, Space
from rainledger.schema import SITE_KEY, SITE_MONTH_KEY
from rainledger.session import materialize
from rainledger.spatial.neighbours import NEIGHBOUR_RADIUS_KM


def find_drought_regions(
    monthly_df: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    thresholds: WaterThresholds = DEFAULT_THRESHOLDS,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Assign each site-month in critical drought to a region, identified by its minimum site key."""
    critical_df = monthly_df.filter(F.col("rain_mm") < thresholds.critical_mm).select(
        *SITE_MONTH_KEY, "rain_mm"
    )
    grid = PointGrid(
        critical_df.withColumns(geo.position()),
        Space.globe(radius_km),
        ["mes"],
        points_per_cell,
    )
    clustered_df = materialize(grid.clusters().select(*critical_df.columns, "cluster"))
    regions_df = clustered_df.groupBy("cluster").agg(
        F.min(F.struct(*SITE_KEY)).alias("lowest"),
        F.count("*").alias("region_sites"),
        F.sum(-thresholds.balance(F.col("rain_mm")))
        .cast(DECIMAL_HUNDREDTHS)
        .alias("region_deficit_mm"),
    )
    return null_safe_join(clustered_df, regions_df, ["cluster"]).select(
        "mes",
        *SITE_KEY,
        *(F.col(f"lowest.{axis}").alias(f"region_{axis}") for axis in SITE_KEY),
        "region_sites",
        "region_deficit_mm",
    )


def group_overlapping_locations(
    locations_df: DataFrame, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Group locations whose match tolerance boxes overlap, using the minimum ``location_id`` as the group ID."""
    coordinates_df = distinct_places(locations_df)
    grid = PointGrid(
        coordinates_df,
        Space.squares(SITE_KEY, 2 * MATCH_TOLERANCE_DEGREES),
        points_per_cell=points_per_cell,
    )
    clustered_df = materialize(grid.clusters())
    groups_df = clustered_df.groupBy("cluster").agg(
        F.min("rank").alias("group_id"), F.sum("weight").alias("group_size")
    )
    enriched_df = null_safe_join(clustered_df, groups_df, ["cluster"]).join(
        grid.near_totals(coordinates_df.select(*SITE_KEY)), list(SITE_KEY)
    )
    return locations_df.join(enriched_df, list(SITE_KEY), "left").select(
        "location_id",
        F.coalesce("group_id", "location_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.zeroifnull(F.col("near_weight") - 1).alias("direct_overlaps"),
    )
