"""Spark catalog tables and views that expose the layers to SQL users.

An entry is repointed to new files in a single catalog call, so readers see either the old data or the new.
It is dropped and recreated only when a table's schema changes or a table is first replaced by a view.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rainledger.functions.names import quote_identifier, quote_literal


@dataclass(frozen=True)
class CatalogEntry:
    """A table or view in a namespace. The namespace is created at ``namespace_folder`` if it does not exist."""

    spark: SparkSession
    namespace: str
    name: str
    namespace_folder: str

    @property
    def identifier(self) -> str:
        return f"{quote_identifier(self.namespace)}.{quote_identifier(self.name)}"

    @property
    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    @property
    def is_view(self) -> bool:
        return self._current_kind() == "VIEW"

    def publish_view(self, query: str) -> None:
        """Create or replace the entry as a view."""
        table_type = self._current_kind()
        if table_type == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.identifier}")
        self.spark.sql(
            f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {self.identifier} AS {query}"
        )

    def publish_folder(self, location: str, schema: StructType) -> None:
        """Register the entry as an external Parquet table at ``location``. Previous data files are kept."""
        if self._current_kind() == "EXTERNAL":
            if (
                self.spark.table(self.identifier).schema.simpleString()
                == schema.simpleString()
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.identifier} SET LOCATION {quote_literal(location)}"
                )
                return
            self.spark.sql(f"DROP TABLE {self.identifier}")
        self.spark.catalog.createTable(
            self.identifier, location, "parquet", schema, recursiveFileLookup="true"
        )

    def files_table(self, generation: int) -> "CatalogEntry":
        """Return the entry for the partitioned table that backs this entry's view in the given generation."""
        return replace(self, name=f"{self.name}_files_{generation}")

    def create_partitioned(
        self, location: str, schema: StructType, partition_keys: Sequence[str]
    ) -> None:
        """Create the entry as an external Parquet table with string partition keys and no partitions yet."""
        self._current_kind()
        columns_ddl = ", ".join(
            [schema.toDDL(), *(f"{key} string" for key in partition_keys)]
        )
        self.spark.sql(
            f"CREATE TABLE {self.identifier} ({columns_ddl}) USING parquet "
            f"PARTITIONED BY ({', '.join(partition_keys)}) LOCATION {quote_literal(location)}"
        )

    def add_partitions(
        self, partitions: Iterable[tuple[Mapping[str, str], str]]
    ) -> None:
        """Register partitions from (partition spec, location) pairs, skipping any that already exist."""
        partition_clauses = [
            f"PARTITION ({', '.join(f'{key} = {quote_literal(value)}' for key, value in spec.items())}) "
            f"LOCATION {quote_literal(location)}"
            for spec, location in partitions
        ]
        if partition_clauses:
            self.spark.sql(
                f"ALTER TABLE {self.identifier} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )

    def generations(self) -> list[int]:
        """Return the sorted generation numbers of this entry's existing :meth:`files_table` tables."""
        self._current_kind()
        tables_df = self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.namespace)} LIKE {quote_literal(f'{self.name}_files_*')}"
        )
        suffixes = (row.tableName.rpartition("_")[2] for row in tables_df.collect())
        return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())

    def unlist(self) -> None:
        """Drop an external table from the catalog without deleting its data files."""
        if self._current_kind() == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.identifier}")

    def _current_kind(self) -> str | None:
        catalog = self.spark.catalog
        if not catalog.databaseExists(quote_identifier(self.namespace)):
            location = quote_literal(self.namespace_folder)
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(self.namespace)} LOCATION {location}"
            )
        return catalog.getTable(self.identifier).tableType if self.exists else None
