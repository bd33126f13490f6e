"""Type 2 slowly changing dimension (SCD2) history of hourly readings, with a validity period per version."""

import datetime

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rainledger.functions.decimals import decimal_sql
from rainledger.operators.frames import first_per_key_in_groups
from rainledger.operators.readings import (
    keep_latest,
    usable_readings,
    latest_first_order,
)
from rainledger.operators.series import with_trailing_window
from rainledger.schema import (
    LATITUDE,
    LONGITUDE,
    MEASURE_NAMES,
    SITE_KEY,
    SITE_DAY_KEY,
    SITE_HOUR_KEY,
)
from rainledger.session import materialize

# A site with more load times than this is skewed: its history is split into blocks instead of sorted in one task.
SKEWED_SITE_MIN_LOADS = 20_000

# Both the number of blocks and the maximum number of sites treated as skewed. Either way, no window
# partition holds more than a thousandth of all load times.
_NUM_BLOCKS = 1000


def build_versions(
    bronze: DataFrame, busy_site_loads: int = SKEWED_SITE_MIN_LOADS
) -> DataFrame:
    """Return one row per site, hour and ``version``, valid from ``valid_from`` up to ``valid_to``.

    A load starts a new version if any measure differs from the previous load. The latest version has a
    null ``valid_to``.
    """
    readings = usable_readings(bronze)
    load_times = _distinct_load_times(bronze)
    site_hash = F.xxhash64(*SITE_KEY)
    load_counts = (
        load_times.groupBy(site_hash.alias("site"))
        .count()
        .filter(F.col("count") > busy_site_loads)
    )
    skewed_sites = [
        row.site for row in load_counts.orderBy(F.desc("count")).take(_NUM_BLOCKS)
    ]
    if not skewed_sites:
        return _build_versions_by_window(readings)

    is_skewed = site_hash.isin(skewed_sites)
    load_seconds = F.col("_loaded_at").cast("double")
    discretizer = QuantileDiscretizer(
        numBuckets=_NUM_BLOCKS,
        relativeError=0.1 / _NUM_BLOCKS,
        inputCol="seconds",
        outputCol="block",
    )
    bucketizer = discretizer.fit(
        load_times.filter(is_skewed).withColumn("seconds", load_seconds)
    )
    skewed_loads = keep_latest(
        readings.filter(is_skewed), (*SITE_HOUR_KEY, "_loaded_at")
    )
    bucketed_loads = bucketizer.transform(
        skewed_loads.withColumn("seconds", load_seconds)
    )
    return _build_versions_by_window(readings.filter(~is_skewed)).unionByName(
        _build_versions_by_block(bucketed_loads)
    )


def snapshot_as_of(versions: DataFrame, as_of: datetime.datetime) -> DataFrame:
    """Return a point-in-time snapshot of the readings, for reproducing a past report."""
    is_current = (F.col("valid_from") <= as_of) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    )
    return versions.filter(is_current).select(*SITE_HOUR_KEY, *MEASURE_NAMES)


def _distinct_load_times(bronze: DataFrame) -> DataFrame:
    site_exprs = (
        f"{decimal_sql(axis, strict=False)} AS {axis.name}"
        for axis in (LATITUDE, LONGITUDE)
    )
    return (
        bronze.select(*SITE_KEY, "_loaded_at")
        .distinct()
        .selectExpr(*site_exprs, "_loaded_at")
        .dropna()
    )


def _version_start_flag(history: WindowSpec) -> dict[str, Column]:
    measures = F.struct(*MEASURE_NAMES)
    return {"opens": ~measures.eqNullSafe(F.lag(measures).over(history))}


def _published(changes: DataFrame, version: Column, valid_to: Column) -> DataFrame:
    return changes.select(
        *SITE_HOUR_KEY,
        version.cast("int").alias("version"),
        *MEASURE_NAMES,
        F.col("_loaded_at").alias("valid_from"),
        valid_to.alias("valid_to"),
    )


def _build_versions_by_window(readings: DataFrame) -> DataFrame:
    # One shuffle both deduplicates and orders the loads. Partitioning by day compresses better than by hour.
    dated_readings = readings.withColumn(
        "data_medicao", F.col("medido_em").cast("date")
    )
    loads = first_per_key_in_groups(
        dated_readings,
        SITE_DAY_KEY,
        ["medido_em", "_loaded_at"],
        latest_first_order(readings),
    )
    history = Window.partitionBy(*SITE_DAY_KEY, "medido_em").orderBy("_loaded_at")
    changes = loads.withColumns(_version_start_flag(history)).filter("opens")
    return _published(
        changes, F.row_number().over(history), F.lead("_loaded_at").over(history)
    )


def _build_versions_by_block(loads: DataFrame) -> DataFrame:
    flagged_loads = with_trailing_window(
        loads,
        SITE_HOUR_KEY,
        [F.col("_loaded_at")],
        F.col("block"),
        2,
        _version_start_flag,
    )
    changes = materialize(flagged_loads.filter("opens"))
    block_key = [*SITE_HOUR_KEY, "block"]
    across_blocks = Window.partitionBy(*SITE_HOUR_KEY).orderBy("block")
    block_stats = changes.groupBy(*block_key).agg(
        F.count("*").alias("size"), F.min("_loaded_at").alias("start")
    )
    block_offsets = block_stats.select(
        *block_key,
        (F.sum("size").over(across_blocks) - F.col("size")).alias("earlier_versions"),
        F.lead("start").over(across_blocks).alias("next_start"),
    )
    within_block = Window.partitionBy(*block_key).orderBy("_loaded_at")
    # A sort-merge join partitions the rows by block; a broadcast join could leave them partitioned by hour, like the offsets.
    return _published(
        changes.join(block_offsets.hint("merge"), block_key),
        version=F.col("earlier_versions") + F.row_number().over(within_block),
        valid_to=F.coalesce(F.lead("_loaded_at").over(within_block), "next_start"),
    )
