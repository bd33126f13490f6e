"""Streaming tables for current weather conditions and daily climate aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.operators.readings import usable_readings
from rainledger.plans.incremental import DailyTable
from rainledger.schema import MEASURE_NAMES, SITE_KEY
from rainledger.session import materialize
from rainledger.sources.stored import CommitMetadata
from rainledger.sources.warehouse import Warehouse
from rainledger.streaming.live import StreamingTable

_DEGREES_PER_PARTITION = 10


class CurrentConditions(StreamingTable):
    """The latest reading with a non-null temperature for each site. Streaming state is one row per site."""

    def __init__(self, warehouse: Warehouse):
        longitude_bucket = F.floor(F.col("longitude") / _DEGREES_PER_PARTITION).cast(
            "string"
        )
        super().__init__(
            warehouse, warehouse.table("gold", "current_conditions", longitude_bucket)
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        latest_reading = F.max(F.struct("medido_em", "_loaded_at", *MEASURE_NAMES))
        latest_df = (
            usable_readings(stream_df)
            .filter("temperatura_c IS NOT NULL")
            .groupBy(*SITE_KEY)
            .agg(latest_reading.alias("newest"))
        )
        return latest_df.select(
            *SITE_KEY,
            *(f"newest.{name}" for name in ("medido_em", *MEASURE_NAMES, "_loaded_at")),
        )

    def apply(self, batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        self.table.upsert(materialize(batch_df), SITE_KEY, commit_metadata)


class DailyClimate(StreamingTable):
    """The daily climate table. It stores its own running totals, so the stream needs no other state."""

    def __init__(self, warehouse: Warehouse, locations: DataFrame):
        self._days = DailyTable(warehouse, locations)
        super().__init__(warehouse, self._days.table)

    def apply(self, batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        self._days.add(batch_df, commit_metadata)

    def read(self) -> DataFrame:
        return self._days.read()
