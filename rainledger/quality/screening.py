"""Validate readings and detect in-range anomalies that suggest sensor faults."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.clock import from_hour_number, hour_number, try_local_time_sql
from rainledger.schema import SITE_KEY
from rainledger.sources.stored import StoredTable

log = logging.getLogger(__name__)

MIN_FLATLINE_HOURS = 6
SPIKE_THRESHOLD_C = 5

# Maps each rule name to its violation condition. Spark treats NaN as greater than any number, so nanvl
# converts it to null wherever a missing measure would otherwise exceed an upper bound.
VALIDATION_RULES = {
    "time": f"{try_local_time_sql('`time`')} IS NULL",
    "site": "(abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE",
    "temperature": "nanvl(temperature_2m, NULL) NOT BETWEEN -90 AND 60",
    "humidity": "nanvl(relativehumidity_2m, NULL) NOT BETWEEN 0 AND 100",
    "dewpoint": "nanvl(dewpoint_2m, NULL) > temperature_2m",
    "rain": "precipitation < 0",
    "wind": "windspeed_10m < 0 OR windgusts_10m < 0",
    "direction": "nanvl(winddirection_10m, NULL) NOT BETWEEN 0 AND 360",
    "radiation": "shortwave_radiation < 0",
}


def split_valid_invalid(bronze_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid DataFrames. Invalid rows list their violated rules in ``reasons``."""
    is_invalid_sql = " OR ".join(
        f"({condition})" for condition in VALIDATION_RULES.values()
    )
    reasons_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in VALIDATION_RULES.items()
    )
    invalid_df = bronze_df.filter(is_invalid_sql).selectExpr(
        "*", f"concat_ws(',', {reasons_sql}) AS reasons"
    )
    return bronze_df.filter(f"({is_invalid_sql}) IS NOT TRUE"), invalid_df


def quarantine(
    bronze_df: DataFrame, accepted_table: StoredTable, quarantine_table: StoredTable
) -> dict[str, int]:
    """Write both outputs of :func:`split_valid_invalid` and return the violation count per rule."""
    valid_df, invalid_df = split_valid_invalid(bronze_df)
    accepted_table.replace(valid_df)
    quarantine_table.replace(invalid_df)
    counts_df = (
        quarantine_table.read()
        .select(F.explode(F.split("reasons", ",")).alias("rule"))
        .groupBy("rule")
        .count()
    )
    violation_counts = dict.fromkeys(VALIDATION_RULES, 0) | dict(counts_df.collect())
    log.info("Quarantined rows per rule: %s", violation_counts)
    return violation_counts


def find_flatlines_and_spikes(readings_df: DataFrame) -> DataFrame:
    """Find runs of consecutive hours at a constant temperature, and one-hour spikes relative to both neighbours."""
    site_window = Window.partitionBy(*SITE_KEY).orderBy("hour")
    hour = F.col("hour")
    value = F.col("temperatura_c")
    prev_value = F.col("before")
    next_value = F.col("after")
    # Treat a null as a missing hour: in both cases the neighbouring rows have no adjacent value.
    adjacent_df = (
        readings_df.filter(value.isNotNull())
        .select(*SITE_KEY, hour_number("medido_em").alias("hour"), value)
        .withColumns(
            {
                "before": F.when(
                    F.lag(hour).over(site_window) == hour - 1,
                    F.lag(value).over(site_window),
                ),
                "after": F.when(
                    F.lead(hour).over(site_window) == hour + 1,
                    F.lead(value).over(site_window),
                ),
            }
        )
    )
    running_window = site_window.rowsBetween(Window.unboundedPreceding, 0)
    runs_df = adjacent_df.withColumn(
        "since", F.max(F.when(~value.eqNullSafe(prev_value), hour)).over(running_window)
    )
    run_length = hour - F.col("since") + 1
    is_flatline = ~value.eqNullSafe(next_value) & (run_length >= MIN_FLATLINE_HOURS)
    deviation = F.greatest(
        value - F.greatest(prev_value, next_value),
        F.least(prev_value, next_value) - value,
    )
    is_spike = (
        prev_value.isNotNull()
        & next_value.isNotNull()
        & (deviation > SPIKE_THRESHOLD_C)
    )
    return runs_df.filter(is_flatline | is_spike).select(
        *SITE_KEY,
        F.when(is_flatline, "stuck").otherwise("spike").alias("kind"),
        from_hour_number(F.col("since")).alias("first_hour"),
        from_hour_number(hour).alias("last_hour"),
        run_length.alias("hours"),
        value,
    )
