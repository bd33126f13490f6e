"""Fixed-size sketches and samples for datasets too large to inspect directly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.clock import month_key, month_start
from rainledger.operators.readings import get_measure_columns
from rainledger.schema import SITE_KEY, SITE_HOUR_KEY, SITE_MONTH_KEY

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# These sizes give percentiles a rank error of about 0.1 percent, and distinct counts a standard
# error of 0.8 percent.
_QUANTILE_SKETCH_SIZE = 4096
_DISTINCT_SKETCH_BITS = 14


def monthly_percentiles(
    readings_df: DataFrame, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate monthly percentiles of each measure with a KLL sketch, and include the exact value count."""
    measures = get_measure_columns(readings_df)
    sketches_df = readings_df.groupBy(month_start("medido_em").alias("mes")).agg(
        *(
            F.kll_sketch_agg_double(
                F.col(name).cast("double"), _QUANTILE_SKETCH_SIZE
            ).alias(name)
            for name in measures
        )
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percent / 100 for percent in percents])
    )
    return (
        sketches_df.unpivot("mes", measures, "measure", "sketch")
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .filter("value_count > 0")
        .select(
            "*",
            F.inline(F.arrays_zip(F.lit(list(percents)), estimates)).alias(
                "percent", "estimate"
            ),
        )
        .select("mes", "measure", "percent", "value_count", "estimate")
    )


def monthly_sketches(readings_df: DataFrame) -> DataFrame:
    """Compute each month's row count and HyperLogLog sketches of its sites and site hours."""
    return readings_df.groupBy(month_start("medido_em").alias("mes")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64(*SITE_KEY), _DISTINCT_SKETCH_BITS).alias("sites"),
        F.hll_sketch_agg(F.xxhash64(*SITE_HOUR_KEY), _DISTINCT_SKETCH_BITS).alias(
            "site_hours"
        ),
    )


def estimate_distinct(sketches_df: DataFrame) -> DataFrame:
    """Merge :func:`monthly_sketches` into distinct count estimates for each month, each year and ``all``."""
    periods = F.array(
        month_key("mes"), F.substring(month_key("mes"), 1, 4), F.lit("all")
    )
    return (
        sketches_df.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("sites", "site_hours")
            ),
        )
    )


def sample_site_months(
    readings_df: DataFrame, sample_size: int = 24, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` readings per site and month. Ranking by a hash of the key makes it reproducible."""
    sample_window = Window.partitionBy(*SITE_MONTH_KEY).orderBy("lot", "medido_em")
    full_window = sample_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hashed_df = readings_df.withColumns(
        {
            "mes": month_start("medido_em"),
            "lot": F.xxhash64(F.lit(seed), *SITE_HOUR_KEY),
        }
    )
    ranked_df = hashed_df.select(
        *SITE_MONTH_KEY,
        F.row_number().over(sample_window).alias("pick_no"),
        F.count("*").over(full_window).alias("population"),
        "medido_em",
        *get_measure_columns(readings_df),
    )
    return ranked_df.filter(F.col("pick_no") <= sample_size)
