"""Replay historical data into a streaming table, to bootstrap it or to test checkpoint recovery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.session import overridden, new_scratch_path, shuffle_partitions
from rainledger.sources.files import FileSystem
from rainledger.sources.stored import JSON_OPTIONS
from rainledger.streaming.live import StreamingTable, read_file_stream


def replay(
    streaming_table: StreamingTable,
    df: DataFrame,
    batch_keys: Sequence[str],
    deliveries: int = 3,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream ``df`` as ``deliveries`` out-of-order batches of files and return the final table.

    Rows with the same ``batch_keys`` values arrive in the same batch. The query stops after each batch
    and resumes from its checkpoint for the next. ``df`` is evaluated once per batch, so it must be deterministic.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    fs = FileSystem(spark, scratch_dir)
    staging_dir = f"{scratch_dir}/waiting"
    input_dir = f"{scratch_dir}/inbox"
    assigned_batch = F.pmod(F.xxhash64(*batch_keys), F.lit(deliveries))
    # Write each batch separately, because a single partitioned write would sort all of a task's rows.
    for batch_index in range(deliveries):
        df.filter(assigned_batch == batch_index).write.options(**JSON_OPTIONS).save(
            f"{staging_dir}/{batch_index}", file_format
        )

    # Every state store partition writes files in every batch, so cap the count to avoid idle partitions.
    max_partitions = max(
        spark.sparkContext.defaultParallelism, len(fs.names(f"{staging_dir}/0"))
    )
    state_partition_conf = {
        "spark.sql.shuffle.partitions": min(shuffle_partitions(spark), max_partitions)
    }
    fs.make_folder(input_dir)
    for batch_index in range(deliveries):
        fs.move(f"{staging_dir}/{batch_index}", f"{input_dir}/{batch_index}")
        with overridden(spark, state_partition_conf):
            query = streaming_table.start(
                read_file_stream(spark, input_dir, df.schema, file_format)
            )
        query.awaitTermination()
    return streaming_table.read()
