"""Read the corpus tables from an input directory: ``documents``, ``pages``, ``benchmark`` and ``labels``."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.sources.dataset import table_path

# Production mixing weights, assigned to the sources in round-robin order.
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))
