"""Model persistence. Models have few parameters, so they are stored as JSON and scored as plain column expressions."""

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import SparkSession

from rainledger.sources.files import FileSystem


@dataclass(frozen=True)
class SavedModel:
    """Base dataclass for models that can be saved to and loaded from any path accessible to Spark."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**json.loads(FileSystem(spark, path).read_text(path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file. An existing file is never overwritten."""
        FileSystem(spark, path).create_text(path, json.dumps(asdict(self), indent=2))
