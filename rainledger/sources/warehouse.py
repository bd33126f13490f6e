"""The warehouse directory that contains all tables of a deployment."""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, SparkSession

from rainledger.schema import BRONZE_SCHEMA
from rainledger.session import new_scratch_path
from rainledger.sources.catalog import CatalogEntry
from rainledger.sources.files import FileSystem
from rainledger.sources.stored import PartitionKey, StoredTable

# Compaction partitions the bronze table by the year-month prefix of the `time` column.
NO_MONTH_PARTITION = "none"
BRONZE_PARTITION_KEY = PartitionKey(
    name="month_key",
    sql=rf"coalesce(regexp_substr(`time`, r'^\d\d\d\d-\d\d'), '{NO_MONTH_PARTITION}')",
    pattern=rf"^(\d\d\d\d-\d\d|{NO_MONTH_PARTITION})$",
)


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``root/<layer>/<name>`` and published to the catalog as ``<layer>.<name><suffix>``.

    The suffix lets several warehouses share one catalog. Tables that receive upserts are hashed by site
    or feed into ``buckets`` buckets, so a change rewrites only the affected ones. Large archives need many
    more buckets than the default.
    """

    spark: SparkSession
    root: str
    suffix: str = ""
    buckets: int = 4

    @classmethod
    def scratch(
        cls, spark: SparkSession, bronze_path: str | None = None
    ) -> "Warehouse":
        """Create a warehouse in the shared scratch directory, optionally seeding bronze from existing Parquet files."""
        warehouse = cls(
            spark, new_scratch_path(spark, "warehouse"), f"_{uuid.uuid4().hex[:8]}"
        )
        if bronze_path is not None:
            warehouse.bronze.adopt(bronze_path, BRONZE_SCHEMA)
        return warehouse

    @cached_property
    def bronze(self) -> StoredTable:
        """The bronze table of raw ingested data, with one row per site, hour and load."""
        entry = self.entry("bronze", "raw_hourly")
        return StoredTable(
            self.spark,
            f"{self.root}/bronze/raw_hourly",
            entry=entry,
            part_key=BRONZE_PARTITION_KEY,
        )

    def entry(self, layer: str, name: str) -> CatalogEntry:
        """Return the catalog entry for a table or view in this warehouse."""
        layer_path = FileSystem(self.spark, self.root).absolute(f"{self.root}/{layer}")
        return CatalogEntry(self.spark, layer, name + self.suffix, layer_path)

    def table(self, layer: str, name: str, part: Column | None = None) -> StoredTable:
        """Return a Parquet table that is published to the catalog."""
        return StoredTable(
            self.spark,
            f"{self.root}/{layer}/{name}",
            part,
            entry=self.entry(layer, name),
        )

    def state(self, name: str, part: Column | None = None) -> StoredTable:
        """Return a Parquet table for a job's internal state, which is not published to the catalog."""
        return StoredTable(self.spark, f"{self.root}/state/{name}", part)

    def landing(self, feed: str, part: Column | None = None) -> StoredTable:
        """Return the landing table that stores a feed's unmodified payloads as UTF-8 JSON Lines."""
        return StoredTable(
            self.spark, f"{self.root}/landing/{feed}", part, file_format="json"
        )
