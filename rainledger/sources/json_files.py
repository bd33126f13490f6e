"""Reader for JSON documents stored one per file, whether single-line or pretty-printed."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path``, ``saved_at`` and ``body`` of each file matching a file path, directory or glob."""
    try:
        files_df = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(path) from error
        raise
    return files_df.select(
        "path",
        F.col("modificationTime").alias("saved_at"),
        F.col("content").cast("string").alias("body"),
    )
