"""Rainfall distribution fitting: a gamma-based drought index and Gumbel return levels."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.clock import month_start
from rainledger.functions.statistics import (
    clamp,
    exact_mean,
    gamma_cdf,
    normal_quantile,
)
from rainledger.operators.frames import null_safe_join
from rainledger.schema import SITE_KEY, SITE_MONTH_KEY
from rainledger.session import materialize

MIN_DISTINCT_RAIN_VALUES = 5
INDEX_LIMIT = 3.0

RETURN_PERIODS_YEARS = (1, 5, 10)
MIN_DAYS_PER_MONTH = 20
MIN_MAXIMA = 6
_EULER_GAMMA = 0.5772156649


def standardized_precipitation_index(monthly_df: DataFrame) -> DataFrame:
    """Compute the standardized precipitation index (SPI) of each covered month; below -1 is dry, above 1 is wet.

    A few years of data are too few to fit a single site, so the gamma distribution is fitted with Thom's
    estimator to a pooled sample: the same calendar month at all sites in the same one-degree grid cell.
    """
    rain = F.col("rain_mm")
    spread = F.col("spread")
    shape = F.col("shape")
    pool_key = F.struct(
        *(F.floor(axis).alias(axis) for axis in SITE_KEY), F.month("mes").alias("month")
    )
    pooled_df = materialize(
        monthly_df.withColumns({"pool": pool_key, "positive": F.when(rain > 0, rain)})
    )
    moments_df = pooled_df.groupBy("pool").agg(
        F.count("*").alias("pool_size"),
        (F.count_if(rain <= 0) / F.count("*")).alias("dry_share"),
        (F.count_distinct("positive") >= MIN_DISTINCT_RAIN_VALUES).alias("enough"),
        exact_mean("positive").alias("mean"),
        (F.log(exact_mean("positive")) - F.avg(F.log("positive"))).alias("spread"),
    )
    thom_shape = F.when(
        F.col("enough") & (spread > 0), (1 + F.sqrt(1 + 4 * spread / 3)) / (4 * spread)
    )
    params_df = moments_df.withColumn("shape", thom_shape).withColumn(
        "scale", F.col("mean") / shape
    )

    wet_cdf = gamma_cdf(
        F.greatest(rain.cast("double"), F.lit(0.0)), shape, F.col("scale")
    )
    probability = F.col("dry_share") + (1 - F.col("dry_share")) * wet_cdf
    scored_df = null_safe_join(pooled_df, params_df, ["pool"]).withColumn(
        "probability", probability
    )
    return scored_df.withColumn(
        "quantile", normal_quantile(clamp(F.col("probability"), 0.0, 1.0))
    ).select(
        *SITE_MONTH_KEY,
        rain,
        "pool_size",
        shape,
        "scale",
        "probability",
        clamp(F.col("quantile"), -INDEX_LIMIT, INDEX_LIMIT).alias("rain_index"),
    )


def estimate_return_levels(
    complete_days_df: DataFrame, return_years: Sequence[int] = RETURN_PERIODS_YEARS
) -> DataFrame:
    """Estimate each site's daily rainfall return levels from a method-of-moments Gumbel fit to its monthly maxima."""
    maxima_df = (
        complete_days_df.groupBy(*SITE_KEY, month_start("data_medicao"))
        .agg(F.count("*").alias("days"), F.max("rain_mm").alias("highest"))
        .filter(F.col("days") >= MIN_DAYS_PER_MONTH)
    )
    scale = F.when(
        F.count("*") >= MIN_MAXIMA, F.stddev_samp("highest") * math.sqrt(6) / math.pi
    )
    params_df = maxima_df.groupBy(*SITE_KEY).agg(
        F.count("*").alias("months"),
        F.max("highest").alias("observed_max_mm"),
        (exact_mean("highest") - _EULER_GAMMA * scale).alias("mode_mm"),
        scale.alias("scale_mm"),
    )
    return_periods = F.explode(F.lit(list(return_years))).alias("return_years")
    monthly_exceedance_prob = 1 / (12 * F.col("return_years"))
    return params_df.select(
        *SITE_KEY, return_periods, "months", "observed_max_mm", "mode_mm", "scale_mm"
    ).withColumn(
        "level_mm",
        F.col("mode_mm")
        - F.col("scale_mm") * F.log(-F.log(1 - monthly_exceedance_prob)),
    )
