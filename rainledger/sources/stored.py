"""File-based tables with atomic commits.

Spark's built-in append can leave a partial batch behind, and its overwrite deletes data before writing.
Here Spark writes each change to a new directory, and a small commit file then lists the active
directories. A job that fails before committing leaves the table unchanged, and previously read
DataFrames stay valid. Files are never deleted. Each table supports only one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainledger.functions.names import quote_identifier, quote_literal
from rainledger.operators.frames import conform_to_schema, semi_join, anti_join
from rainledger.session import scan_with_small_splits
from rainledger.sources.catalog import CatalogEntry
from rainledger.sources.files import FileSystem

WRITE_MODES = ("append", "replace", "fail")

# Spark's default JSON timestamp format only has millisecond precision.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}

# Assigns each written row to a partition. The column is not stored in the data files.
PARTITION_COLUMN = "table_part"

_WRITE_COLUMN = "table_write"
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

CommitMetadata = Mapping[str, int | str]


class TableExistsError(RuntimeError):
    """Raised when a write in ``fail`` mode targets an existing table."""


class PartitionKey(NamedTuple):
    """A partition column exposed in the catalog so that SQL filters on it can prune partitions.

    Partitions whose names match ``pattern`` contain only rows with that key value. For all other
    partitions, the value is computed with the ``sql`` expression.
    """

    name: str
    sql: str
    pattern: str


class _ChangeType(StrEnum):
    APPEND = "append"
    REGROUP = "regroup"
    REWRITE = "rewrite"


class _DataFolder(NamedTuple):
    part: str
    path: str


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict | None = None
    folders: list[_DataFolder] = field(default_factory=list)
    marks: dict[str, int | str] = field(default_factory=dict)
    change: str = _ChangeType.REWRITE
    # Number of leading entries in `folders` carried over from the previous commit.
    inherited: int = 0
    ever_regrouped: bool = False


def _rebase_path(path: str, old_root: str, new_root: str) -> str:
    return (
        new_root + path.removeprefix(old_root)
        if path.startswith(f"{old_root}/")
        else path
    )


def _partition_from_path(path_column: str) -> Column:
    return F.regexp_extract(
        path_column, f"/{PARTITION_COLUMN}=(?:{_DEFAULT_PARTITION}|([^/]+))/[^/]+$", 1
    )


def validate_write_mode(mode: str) -> None:
    """Raise ``ValueError`` if the mode is not one of :data:`WRITE_MODES`."""
    if mode not in WRITE_MODES:
        raise ValueError(
            f"Unknown write mode {mode!r}; choose one of {', '.join(WRITE_MODES)}."
        )


class StoredTable:
    """A Parquet or JSON table stored under ``root``.

    ``part`` is the partition expression, such as the month. Partitions can be read and overwritten
    independently. The expression must have low cardinality, and its values may contain only letters,
    digits and hyphens. Writes can commit metadata (``marks``) with their rows, such as a batch ID, so a
    restarted job can skip completed work. If ``entry`` is given, each commit is also published to the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        part: Column | None = None,
        file_format: str = "parquet",
        entry: CatalogEntry | None = None,
        part_key: PartitionKey | None = None,
    ):
        self.spark = spark
        self.entry = entry
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        self._part = part
        self._part_key = part_key
        self._fixed_marks: CommitMetadata = {}
        self._seen = _Commit()
        self._published = _Commit()
        self._generation = 0
        self._format = file_format
        self._options = JSON_OPTIONS if file_format == "json" else {}

    def bucketed(self, keys: Sequence[str], num_buckets: int) -> "StoredTable":
        """Bucket each partition by a hash of the keys. An existing table keeps its original bucket count."""
        self._fixed_marks = {"buckets": self.marks.get("buckets", num_buckets)}
        bucket = F.pmod(F.xxhash64(*keys), F.lit(self._fixed_marks["buckets"])).cast(
            "string"
        )
        self._part = (
            bucket if self._part is None else F.concat_ws("-", self._part, bucket)
        )
        return self

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""
        return self._last_commit().number

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def marks(self) -> CommitMetadata:
        """The latest value of each metadata key across all commits."""
        return self._last_commit().marks

    @property
    def parts(self) -> list[str]:
        """The names of the partitions that contain data. Unpartitioned rows are in partition ``''``."""
        return sorted(self.folders_per_part)

    @property
    def folders_per_part(self) -> Counter[str]:
        """The number of data directories in each partition, one per write."""
        return Counter(folder.part for folder in self._last_commit().folders)

    @property
    def schema(self) -> StructType:
        """The table schema, which is empty if the table does not exist."""
        schema_json = self._last_commit().schema
        return StructType.fromJson(schema_json) if schema_json else StructType()

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the latest or a given version of the table, optionally limited to the given partitions."""
        return self._read(partitions, version)

    def _read(
        self,
        partitions: Collection[str] | None,
        version: int | None = None,
        **extra_columns: Column,
    ) -> DataFrame:
        commit = self._read_commit(version) if version else self._last_commit()
        if commit.schema is None:
            raise FileNotFoundError(f"No table at {self.root}")
        folders = [
            folder
            for folder in commit.folders
            if partitions is None or folder.part in partitions
        ]
        return self._scan(folders, StructType.fromJson(commit.schema), **extra_columns)

    def appended(self, after_version: int, through_version: int) -> DataFrame | None:
        """Return the rows appended between two versions, even if they have since been repartitioned.

        Return None if an incremental read is not possible because rows were replaced or deleted, or the
        appended files no longer exist.
        """
        folders = []
        for commit in map(
            self._read_commit, range(after_version + 1, through_version + 1)
        ):
            if commit.change == _ChangeType.REWRITE:
                return None
            if commit.change == _ChangeType.APPEND:
                folders += commit.folders[commit.inherited :]
        all_folders_exist = all(self._files.exists(folder.path) for folder in folders)
        return self._scan(folders, self.schema) if all_folders_exist else None

    def rows_per_part(self) -> DataFrame:
        """Count the rows per partition from the data files, returning ``part`` and ``row_count``."""
        file_counts_df = (
            self._read(None, table_file=F.col("_metadata.file_path"))
            .groupBy("table_file")
            .count()
        )
        return file_counts_df.groupBy(
            _partition_from_path("table_file").alias("part")
        ).agg(F.sum("count").alias("row_count"))

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the given rows map to."""
        if self._part is None:
            return [""]
        return df.agg(F.sort_array(F.collect_set(self._part))).first()[0]

    def lost_parts(self, partitions: Collection[str]) -> set[str]:
        """Return the subset of the given partitions that have a missing data directory."""
        folders = [
            folder
            for folder in self._last_commit().folders
            if folder.part in partitions
        ]
        return {
            folder.part for folder in folders if not self._files.exists(folder.path)
        }

    def create_if_absent(self, schema: str) -> None:
        """Create an empty table if the table does not exist."""
        if not self.exists:
            self._commit(_Commit(), StructType.fromDDL(schema), [], None)

    def adopt(self, path: str, schema: str) -> None:
        """Create the table from existing external files, which are never copied or modified."""
        self._refuse_existing()
        fs = FileSystem(self.spark, path)
        if not fs.exists(path):
            raise FileNotFoundError(path)
        self._commit(
            _Commit(),
            StructType.fromDDL(schema),
            [_DataFolder("", fs.absolute(path))],
            None,
        )

    def write(self, df: DataFrame, mode: str = "append") -> None:
        """Write rows using one of :data:`WRITE_MODES`, creating the table if it does not exist."""
        validate_write_mode(mode)
        if mode == "fail":
            self._refuse_existing()
        if mode == "append":
            self.append(df)
        else:
            self.replace(df)

    def append(
        self, df: DataFrame, marks: CommitMetadata | None = None, widen: bool = False
    ) -> None:
        """Append rows, matching columns by name and filling missing columns with null.

        Unknown columns are rejected unless ``widen`` enables schema evolution, in which case they are added
        to the table and read as null for existing rows.
        """
        schema = self.schema
        if widen or not self.exists:
            known_columns = {*schema.names, PARTITION_COLUMN}
            schema = StructType(
                [
                    *schema,
                    *(
                        column
                        for column in df.schema
                        if column.name not in known_columns
                    ),
                ]
            )
        base_commit = self._last_commit()
        self._commit(
            base_commit,
            schema,
            base_commit.folders + self._write_conformed(df, schema),
            marks,
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema."""
        self._commit(
            self._last_commit(),
            df.drop(PARTITION_COLUMN).schema,
            self._write_files(df),
            None,
        )

    def arrange(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add :data:`PARTITION_COLUMN` and range-partition the rows by that column and the keys.

        This avoids another shuffle when grouping by those columns or writing the result with ``arranged=True``.
        """
        return df.withColumn(PARTITION_COLUMN, self._part).repartitionByRange(
            PARTITION_COLUMN, *keys
        )

    def replace_parts(
        self,
        df: DataFrame,
        partitions: Collection[str],
        marks: CommitMetadata | None = None,
        arranged: bool = False,
    ) -> None:
        """Drop the given partitions and append the rows in a single commit.

        Set ``arranged`` to skip the shuffle when each task already holds rows for only a few table partitions.
        """
        base_commit = self._last_commit()
        schema = (
            StructType.fromJson(base_commit.schema)
            if base_commit.schema
            else df.drop(PARTITION_COLUMN).schema
        )
        retained_folders = [
            folder for folder in base_commit.folders if folder.part not in partitions
        ]
        self._commit(
            base_commit,
            schema,
            retained_folders + self._write_conformed(df, schema, arranged),
            marks,
        )

    def regroup(self, partitions: Collection[str]) -> None:
        """Repartition the given partitions by the table's partition key without changing their rows.

        The old layout stays active until the new one is written and its row count is verified.
        """
        base_commit = self._last_commit()
        schema = self.schema
        df = self.read(partitions)
        new_folders = self._write_files(
            df.withColumn(PARTITION_COLUMN, F.expr(self._part_key.sql))
        )
        expected_count = df.count()
        actual_count = self._scan(new_folders, schema).count()
        if actual_count != expected_count:
            raise RuntimeError(
                f"Wrote {actual_count} rows instead of {expected_count}; the old layout stays."
            )
        retained_folders = [
            folder for folder in base_commit.folders if folder.part not in partitions
        ]
        self._commit(
            base_commit, schema, retained_folders + new_folders, None, regrouped=True
        )

    def delete(
        self, scope: DataFrame, keys: Sequence[str], marks: CommitMetadata | None = None
    ) -> None:
        """Delete the rows whose keys appear in ``scope``, rewriting only the affected partitions."""

        def read_with_partition_column(partitions: Collection[str] | None) -> DataFrame:
            return self._read(
                partitions,
                **{PARTITION_COLUMN: _partition_from_path("_metadata.file_path")},
            )

        matched_df = semi_join(
            read_with_partition_column(None).select(PARTITION_COLUMN, *keys).distinct(),
            scope,
            keys,
        )
        partitions = matched_df.agg(F.collect_set(PARTITION_COLUMN)).first()[0]
        # Rows that keep their source file's partition are already co-located, so they need no shuffle.
        self.replace_parts(
            anti_join(read_with_partition_column(partitions), scope, keys),
            partitions,
            marks,
            arranged=self._part is None,
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        marks: CommitMetadata | None = None,
        scope: DataFrame | None = None,
    ) -> None:
        """Replace all stored rows whose keys appear in ``scope`` with ``df``. ``scope`` defaults to ``df``.

        A key that is in ``scope`` but not in ``df`` is deleted. The keys must determine the partition, and key
        matching is null-safe. ``scope`` is read more than once, so it should be materialized.
        """
        if not self.exists:
            self.append(df, marks)
            return
        scope = df if scope is None else scope
        partitions = self.parts_of(scope)
        self.replace_parts(
            anti_join(self.read(partitions), scope, keys).unionByName(df),
            partitions,
            marks,
        )

    def unused_folders(self) -> list[str]:
        """List directories orphaned by replaced or incomplete writes, safe to delete once no job is using the table."""
        active_paths = {folder.path for folder in self._last_commit().folders}
        unused_paths = []
        for name in self._files.names(f"{self.root}/data"):
            write_path = f"{self.root}/data/{name}"
            partition_paths = {folder.path for folder in self._part_folders(write_path)}
            unused_paths += (
                sorted(partition_paths - active_paths)
                if write_path in active_paths or partition_paths & active_paths
                else [write_path]
            )
        return unused_paths

    def publish(self) -> None:
        """Sync the catalog entry with the latest commit. Required in sessions that start with an empty catalog."""
        commit = self._last_commit()
        if self.entry is not None and commit.number > self._published.number:
            self._point_entry_at(commit)
            self._published = commit

    def _refuse_existing(self) -> None:
        if self.exists:
            raise TableExistsError(f"A table already exists at {self.root}")

    def _scan(
        self, folders: list[_DataFolder], schema: StructType, **extra_columns: Column
    ) -> DataFrame:
        """Read the given directories and add ``extra_columns``, which may reference file metadata."""

        def load_folders(session: SparkSession) -> DataFrame:
            reader = (
                session.read.format(self._format)
                .schema(schema)
                .options(**self._options)
            )
            df = reader.load([folder.path for folder in folders])
            return df.withColumns(extra_columns) if extra_columns else df

        return (
            scan_with_small_splits(self.spark, load_folders)
            if self._format == "parquet"
            else load_folders(self.spark)
        )

    def _write_conformed(
        self, df: DataFrame, schema: StructType, arranged: bool = False
    ) -> list[_DataFolder]:
        write_schema = StructType(
            [
                *schema,
                *(column for column in df.schema if column.name == PARTITION_COLUMN),
            ]
        )
        return self._write_files(conform_to_schema(df, write_schema), arranged)

    def _write_files(self, df: DataFrame, arranged: bool = False) -> list[_DataFolder]:
        write_path = f"{self.root}/data/{uuid.uuid4().hex[:16]}"
        if self._part is not None and not (arranged and PARTITION_COLUMN in df.columns):
            df = df.withColumn(PARTITION_COLUMN, self._part)
        if PARTITION_COLUMN not in df.columns:
            df.write.options(**self._options).save(write_path, self._format)
            return [_DataFolder("", write_path)]
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        output_df = df if arranged else df.hint("rebalance", PARTITION_COLUMN)
        output_df.write.partitionBy(PARTITION_COLUMN).options(**self._options).save(
            write_path, self._format
        )
        return self._part_folders(write_path)

    def _part_folders(self, write_path: str) -> list[_DataFolder]:
        names = [
            name
            for name in self._files.names(write_path)
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]
        return [
            _DataFolder(
                name.partition("=")[2].replace(_DEFAULT_PARTITION, ""),
                f"{write_path}/{name}",
            )
            for name in names
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}.json"

    def _read_commit(self, version: int) -> _Commit:
        commit_json = json.loads(self._files.read_text(self._commit_path(version)))
        folders = [
            _DataFolder(partition, _rebase_path(path, ".", self.root))
            for partition, path in commit_json["folders"]
        ]
        return _Commit(**{**commit_json, "folders": folders})

    def _last_commit(self) -> _Commit:
        if self._files.exists(self._commit_path(self._seen.number + 1)):
            latest_filename = self._files.last_name(f"{self.root}/commits/*.json")
            self._seen = self._read_commit(int(latest_filename.removesuffix(".json")))
        return self._seen

    def _commit(
        self,
        base_commit: _Commit,
        schema: StructType,
        folders: list[_DataFolder],
        marks: CommitMetadata | None,
        regrouped: bool = False,
    ) -> None:
        is_append_only = folders[: len(base_commit.folders)] == base_commit.folders
        commit = _Commit(
            number=base_commit.number + 1,
            schema=schema.toNullable().jsonValue(),
            folders=folders,
            marks={**base_commit.marks, **(marks or {}), **self._fixed_marks},
            change=(
                _ChangeType.REGROUP
                if regrouped
                else _ChangeType.APPEND if is_append_only else _ChangeType.REWRITE
            ),
            inherited=len(base_commit.folders) if is_append_only else 0,
            ever_regrouped=base_commit.ever_regrouped or regrouped,
        )
        # Store paths under the table root as relative paths so the table can be copied or moved.
        relative_folders = [
            (partition, _rebase_path(path, self.root, "."))
            for partition, path in folders
        ]
        self._files.create_text(
            self._commit_path(commit.number),
            json.dumps({**asdict(commit), "folders": relative_folders}),
        )
        self._seen = commit
        self.publish()

    def _point_entry_at(self, commit: _Commit) -> None:
        """Publish a single write as a plain table, and any other layout as a view over a partitioned table."""
        schema = StructType.fromJson(commit.schema)
        partition_key = self._part_key if commit.ever_regrouped else None
        if (
            partition_key is None
            and (write_path := self._single_write(commit.folders))
            and not self.entry.is_view
        ):
            self.entry.publish_folder(write_path, schema)
            return

        # After a plain append, only register the new directories with the backing table this instance last created.
        previous_commit = self._published
        generations = self.entry.generations()
        is_append_only = (
            commit.schema == previous_commit.schema
            and commit.folders[: len(previous_commit.folders)]
            == previous_commit.folders
        )
        if is_append_only and generations[-1:] == [self._generation]:
            self._list_folders(commit.folders[len(previous_commit.folders) :])
            return
        self._generation = max(generations, default=0) + 1
        backing_table = self.entry.files_table(self._generation)
        backing_table.create_partitioned(
            f"{self.root}/empty", schema, [PARTITION_COLUMN, _WRITE_COLUMN]
        )
        self._list_folders(commit.folders)
        external_paths = [
            path for _, path in commit.folders if not path.startswith(f"{self.root}/")
        ]
        self.entry.publish_view(
            self._view_sql(
                backing_table.identifier, external_paths, schema, partition_key
            )
        )
        # Keep the previous generation, since in-flight queries may still be reading it.
        for generation in generations[:-1]:
            self.entry.files_table(generation).unlist()

    def _list_folders(self, folders: list[_DataFolder]) -> None:
        self.entry.files_table(self._generation).add_partitions(
            (
                {
                    PARTITION_COLUMN: partition or "-",
                    _WRITE_COLUMN: path.removeprefix(f"{self.root}/data/").partition(
                        "/"
                    )[0],
                },
                path,
            )
            for partition, path in folders
            if path.startswith(f"{self.root}/")
        )

    def _single_write(self, folders: list[_DataFolder]) -> str | None:
        """Return the single directory that contains exactly the given folders' data, or None if there is none."""
        if not folders:
            self._files.make_folder(f"{self.root}/empty")
            return f"{self.root}/empty"
        if len(folders) == 1:
            return folders[0].path
        write_path = folders[-1].path.rpartition("/")[0]
        return write_path if folders == self._part_folders(write_path) else None

    def _view_sql(
        self,
        backing_table: str,
        external_paths: Sequence[str],
        schema: StructType,
        partition_key: PartitionKey | None,
    ) -> str:
        def build_select(
            source: str, source_columns: Collection[str], key_sql: str | None
        ) -> str:
            columns = [
                (
                    quote_identifier(name)
                    if name in source_columns
                    else f"NULL AS {quote_identifier(name)}"
                )
                for name in schema.names
            ]
            return f"SELECT {', '.join([*columns, f'{key_sql} AS {partition_key.name}'] if partition_key else columns)} FROM {source}"

        column_names = set(schema.names)
        computed_key_sql = partition_key and partition_key.sql
        selects = [build_select(backing_table, column_names, None)]
        if partition_key:
            matches_key_pattern = (
                f"{PARTITION_COLUMN} RLIKE {quote_literal(partition_key.pattern)}"
            )
            selects = [
                build_select(
                    f"{backing_table} WHERE {matches_key_pattern}",
                    column_names,
                    PARTITION_COLUMN,
                ),
                build_select(
                    f"{backing_table} WHERE NOT {matches_key_pattern}",
                    column_names,
                    computed_key_sql,
                ),
            ]
        for path in external_paths:
            selects.append(
                build_select(
                    f"parquet.{quote_identifier(path)}",
                    self.spark.read.parquet(path).columns,
                    computed_key_sql,
                )
            )
        return " UNION ALL ".join(selects)
