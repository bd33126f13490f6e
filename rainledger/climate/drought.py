"""Monthly water stress: reports, drought episodes, rankings, regional rollups, anomalies and trends.

Except for :func:`build_gap_filled_report`, these functions expect only months with sufficient data coverage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.clock import month_number
from rainledger.functions.statistics import exact_mean
from rainledger.functions.water import (
    DEFAULT_THRESHOLDS,
    DECIMAL_HUNDREDTHS,
    DECIMAL_TENTHS,
    WaterThresholds,
    percent_of,
)
from rainledger.operators.monthly import YEAR_LENGTH, rolling_rain, water_indicators
from rainledger.operators.series import with_gaps_filled, with_run_ids
from rainledger.schema import SITE_KEY, SITE_MONTH_KEY
from rainledger.session import materialize


def build_gap_filled_report(
    monthly_rain: DataFrame, thresholds: WaterThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the per-site water report, filling in missing months so that rolling windows span calendar months."""
    site_window = Window.partitionBy(*SITE_KEY).orderBy("mes")
    is_observed = F.col("step") == 0
    gap_filled = with_gaps_filled(monthly_rain, SITE_KEY, month_number("mes")).select(
        *SITE_KEY,
        F.add_months("mes", "step").alias("mes"),
        F.when(is_observed, F.col("rain_hours")).otherwise(0).alias("rain_hours"),
        F.when(is_observed, F.col("rain_mm"))
        .cast(DECIMAL_TENTHS)
        .alias("chuva_total_mm"),
    )
    months_12m = (
        F.count("chuva_total_mm")
        .over(site_window.rowsBetween(1 - YEAR_LENGTH, 0))
        .cast("int")
    )
    rolling_totals = gap_filled.withColumns(
        {**rolling_rain(site_window), "months_12m": months_12m}
    )
    return rolling_totals.select(
        *gap_filled.columns, *water_indicators(thresholds), "months_12m"
    )


def find_drought_episodes(
    months: DataFrame, thresholds: WaterThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find each site's runs of consecutive deficit months, and flag those followed by an observed wet month."""
    rain, month = F.col("rain_mm"), F.col("month")
    has_next_month = (
        F.lead(month)
        .over(Window.partitionBy(*SITE_KEY).orderBy(month))
        .eqNullSafe(month + 1)
    )
    indexed_months = months.withColumn("month", month_number("mes")).withColumn(
        "followed", has_next_month
    )
    return (
        with_run_ids(
            indexed_months.filter(rain < thresholds.demand_mm), SITE_KEY, month
        )
        .groupBy(*SITE_KEY, "run")
        .agg(
            F.min("mes").alias("first_month"),
            F.max("mes").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.sum(-thresholds.balance(rain))
            .cast(DECIMAL_HUNDREDTHS)
            .alias("deficit_mm"),
            F.count_if(rain < thresholds.critical_mm)
            .cast("int")
            .alias("critical_months"),
            F.bool_and("followed").alias("recovered"),
        )
        .drop("run")
    )


def rank_driest_sites(
    months: DataFrame, top_n: int = 10, thresholds: WaterThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the ``top_n`` sites with the least rain in each month."""
    months = materialize(months)
    # Counting separately from the ranking lets Spark apply the top-N limit in each task before the shuffle.
    rank = F.row_number().over(Window.partitionBy("mes").orderBy("rain_mm", *SITE_KEY))
    driest = months.withColumn("place", rank).filter(F.col("place") <= top_n)
    return driest.join(
        months.groupBy("mes").agg(F.count("*").alias("sites_ranked")), "mes"
    ).select(
        "mes",
        "place",
        *SITE_KEY,
        "rain_mm",
        thresholds.balance(F.col("rain_mm"))
        .cast(DECIMAL_HUNDREDTHS)
        .alias("balance_mm"),
        "rain_hours",
        "sites_ranked",
    )


def roll_up_grid_cells(
    months: DataFrame, thresholds: WaterThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate rain and water stress by one-degree grid cell and month, with yearly, cell and grand totals."""
    cell_key = ["cell_latitude", "cell_longitude"]
    gridded = months.withColumns(
        {
            "cell_latitude": F.floor("latitude").cast("int"),
            "cell_longitude": F.floor("longitude").cast("int"),
            "year": F.year("mes"),
            "month": F.month("mes"),
        }
    )
    rain = F.col("rain_mm")
    level = (
        F.when(F.grouping("month") == 0, "month")
        .when(F.grouping("year") == 0, "year")
        .when(F.grouping("cell_latitude") == 0, "cell")
        .otherwise("all")
    )
    group_cols = [*cell_key, "year", "month"]
    totals = gridded.groupingSets(
        [group_cols, [*cell_key, "year"], cell_key, []], *group_cols
    ).agg(
        F.count_distinct(*SITE_KEY).alias("sites"),
        F.count("*").alias("site_months"),
        exact_mean("rain_mm").alias("mean_rain_mm"),
        F.count_if(rain < thresholds.critical_mm).alias("critical_months"),
        F.count_if(
            (rain >= thresholds.critical_mm) & (rain < thresholds.demand_mm)
        ).alias("attention_months"),
        level.alias("level"),
    )
    return totals.select("level", *totals.columns[:-1])


def compare_with_normal(months: DataFrame) -> DataFrame:
    """Compare each month's rain with the mean for the same calendar month in the site's other years."""
    rain = F.col("rain_mm")
    normal = F.col("normal_mm")
    peer_years = F.col("peer_years")
    rank_window = Window.partitionBy(*SITE_KEY, "month").orderBy(rain)
    all_years_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peer_stats = months.withColumn("month", F.month("mes")).withColumns(
        {
            "peer_years": (F.count("*").over(all_years_window) - 1).cast("int"),
            "peer_rain": F.sum(rain).over(all_years_window) - rain,
            "drier_years": F.rank().over(rank_window) - 1,
        }
    )
    return peer_stats.withColumn(
        "normal_mm", F.try_divide("peer_rain", peer_years).cast(DECIMAL_HUNDREDTHS)
    ).select(
        *SITE_MONTH_KEY,
        rain,
        peer_years,
        normal,
        (rain - normal).cast(DECIMAL_HUNDREDTHS).alias("anomaly_mm"),
        percent_of(rain, normal).alias("percent_of_normal"),
        "drier_years",
    )


def compute_seasonal_trend(months: DataFrame) -> DataFrame:
    """Compute each site's seasonal Kendall score and Sen's slope, comparing the same calendar month across years.

    Each month is compared with one value per earlier year, so the cost per row depends on the number
    of years of history, not on the total data volume.
    """

    def slope_since(prior: Column) -> Column:
        return (F.col("rain_mm") - prior["rain_mm"]).cast("double") / (
            F.year("mes") - F.year(prior["mes"])
        )

    prior_years_window = (
        Window.partitionBy(*SITE_KEY, F.month("mes"))
        .orderBy("mes")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slope = F.col("slope")
    return (
        months.withColumn(
            "earlier",
            F.collect_list(F.struct("mes", "rain_mm")).over(prior_years_window),
        )
        .select(
            *SITE_KEY,
            F.posexplode_outer(F.transform("earlier", slope_since)).alias(
                "index", "slope"
            ),
        )
        .groupBy(*SITE_KEY)
        .agg(
            F.count_if(F.zeroifnull("index") == 0).alias("months"),
            F.count(slope).alias("pairs"),
            (F.count_if(slope > 0) - F.count_if(slope < 0)).alias("trend_score"),
            F.median(slope).alias("slope_mm_per_year"),
        )
    )
