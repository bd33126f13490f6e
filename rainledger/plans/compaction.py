"""Compact small bronze appends into monthly partitions, so that date-filtered reads can prune partitions."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.sources.stored import StoredTable
from rainledger.sources.warehouse import BRONZE_PARTITION_KEY

# Frequently appending jobs compact once there are this many uncompacted folders. Also the folder limit per month.
COMPACTION_THRESHOLD_FOLDERS = 32


def _uncompacted_partitions(bronze: StoredTable) -> list[str]:
    return [
        partition
        for partition in bronze.parts
        if not re.match(BRONZE_PARTITION_KEY.pattern, partition)
    ]


def list_month_partitions(bronze: StoredTable) -> list[str]:
    """Return the partitions named after a valid ``YYYY-MM`` month."""
    return [
        partition
        for partition in bronze.parts
        if re.fullmatch(r"(?!0000)\d{4}-(0[1-9]|1[0-2])", partition)
    ]


def compact(bronze: StoredTable, max_folders_per_month: int = 1) -> None:
    """Move the rows appended since the last compaction into their monthly partitions.

    A month's existing rows are rewritten only if it would exceed ``max_folders_per_month`` folders.
    """
    uncompacted = _uncompacted_partitions(bronze)
    folder_counts = bronze.folders_per_part
    if uncompacted and len(uncompacted) < len(folder_counts):
        folder_counts.update(
            bronze.read(uncompacted)
            .agg(F.collect_set(F.expr(BRONZE_PARTITION_KEY.sql)))
            .first()[0]
        )
    if partitions_to_rewrite := {
        *uncompacted,
        *(
            partition
            for partition, count in folder_counts.items()
            if count > max_folders_per_month
        ),
    }:
        bronze.regroup(partitions_to_rewrite)


def compact_if_needed(
    bronze: StoredTable, folders: int = COMPACTION_THRESHOLD_FOLDERS
) -> None:
    """Compact once ``folders`` uncompacted folders accumulate, so the folder count grows with months, not appends."""
    folder_counts = bronze.folders_per_part
    if (
        sum(folder_counts[partition] for partition in _uncompacted_partitions(bronze))
        >= folders
    ):
        compact(bronze, folders)


def read_months(bronze: StoredTable, months: Collection[str]) -> DataFrame:
    """Read the given ``YYYY-MM`` months from their partitions and any uncompacted appends."""
    return bronze.read({*months, *_uncompacted_partitions(bronze)}).filter(
        F.expr(BRONZE_PARTITION_KEY.sql).isin(list(months))
    )


def describe_months(df: DataFrame) -> DataFrame:
    """Return the row, load and rain value counts and the load time range for each monthly partition."""
    load_stats = df.groupBy(
        F.expr(BRONZE_PARTITION_KEY.sql).alias("month_key"), "_source", "_loaded_at"
    ).agg(
        F.count("*").alias("row_count"), F.count("precipitation").alias("rain_values")
    )
    return load_stats.groupBy("month_key").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("loads"),
        F.sum("rain_values").alias("rain_values"),
        F.min("_loaded_at").alias("first_loaded_at"),
        F.max("_loaded_at").alias("last_loaded_at"),
    )
