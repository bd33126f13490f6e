"""Shared support for streaming tables: the file source, checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rainledger.operators.frames import union_by_name
from rainledger.session import scan_with_small_splits
from rainledger.sources.stored import JSON_OPTIONS, CommitMetadata, StoredTable
from rainledger.sources.warehouse import Warehouse

MAX_BATCH_BYTES = 16 * 2**30


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Return a streaming DataFrame of the Parquet or JSON Lines files under a directory, searched recursively."""
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": MAX_BATCH_BYTES,
        **JSON_OPTIONS,
    }
    return scan_with_small_splits(
        spark,
        lambda session: session.readStream.load(
            input_dir, file_format, schema, **options
        ),
    )


class StreamingTable(ABC):
    """A stored ``table`` updated by a streaming query. It checkpoints to the warehouse, so it resumes on restart."""

    def __init__(self, warehouse: Warehouse, table: StoredTable):
        self.warehouse = warehouse
        self.table = table

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream. An aggregation here is stateful and emits only the updated groups."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        """Write one micro-batch. The commit to ``table`` must come last and include ``commit_metadata``."""

    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a ``trigger_interval`` such as ``1 minute``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_once)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.table.root}/stream"
        )

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        # Key by query ID: a new checkpoint resets the batch IDs, but also gives the query a new ID.
        metadata_key = (
            f"stream-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        if self.table.marks.get(metadata_key, -1) >= batch_id:
            # The batch is already committed, but Spark only saves a batch's state if it is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        # AQE is disabled in a stateful query's session. A union runs in its left input's session, which restores it.
        self.apply(
            union_by_name([spark.range(0).drop("id").limit(0), batch_df]),
            {metadata_key: batch_id},
        )
