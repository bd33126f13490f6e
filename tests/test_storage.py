"""Tests for stored tables, bronze compaction and the database sink."""

import datetime
import re
import shutil
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from rainledger.plans import compaction
from rainledger.sources.files import FileSystem
from rainledger.sources.stored import StoredTable, TableExistsError
from rainledger.sources.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_bronze_df,
    day,
    make_df,
    make_bronze_row,
    stop,
    collect_tuples,
)

KEY_VALUE_SCHEMA = "key string, value int"


def stored(table):
    return sorted(collect_tuples(table.read()), key=str)


def test_write_modes(spark, warehouse):
    table = warehouse.table("bronze", "pairs")
    df = make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    table.write(df, "fail")
    table.write(df.select("value", "key"), "append")
    table.write(df.select("key"), "append")
    with pytest.raises(TableExistsError):
        table.write(df, "fail")
    with pytest.raises(ValueError, match="Unknown columns: other"):
        table.write(df.withColumn("other", F.lit(1)), "append")
    with pytest.raises(ValueError, match="Unknown write mode"):
        table.write(df, "overwrite")
    assert stored(table) == [("a", 1), ("a", 1), ("a", None)]
    assert_same_rows(spark.table(table.entry.identifier), table.read())

    snapshot_df = table.read()
    table.write(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA), "replace")
    assert collect_tuples(spark.table(table.entry.identifier)) == [("b", 2)]
    assert snapshot_df.count() == 3 and len(table.unused_folders()) == 3


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table(
        "gold", "pairs", part=F.coalesce(F.substring("key", 1, 1), F.lit("none"))
    )
    table.append(
        make_df(spark, [("a1", 1), ("a2", 2), ("b1", 3), (None, 4)], KEY_VALUE_SCHEMA)
    )
    unaffected_files = table.read(["b"]).inputFiles()
    table.upsert(
        make_df(spark, [("a1", 5), (None, 6), ("c1", 7)], KEY_VALUE_SCHEMA), ["key"]
    )
    assert table.parts == ["a", "b", "c", "none"]
    assert stored(table) == [("a1", 5), ("a2", 2), ("b1", 3), ("c1", 7), (None, 6)]
    assert table.read(["b"]).inputFiles() == unaffected_files
    assert [folder.rpartition("=")[2] for folder in table.unused_folders()] == [
        "a",
        "none",
    ]
    assert_same_rows(spark.table(table.entry.identifier), table.read())
    table.upsert(
        make_df(spark, [], KEY_VALUE_SCHEMA),
        ["key"],
        scope=make_df(spark, [("a2",), ("c1",)], "key string"),
    )
    assert stored(table) == [("a1", 5), ("b1", 3), (None, 6)]


def test_crash_before_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path), part=F.col("key"))
    table.append(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), marks={"batch": 1})
    monkeypatch.setattr(FileSystem, "move", stop)
    with pytest.raises(SimulatedCrash):
        table.upsert(
            make_df(spark, [("a", 2)], KEY_VALUE_SCHEMA), ["key"], marks={"batch": 2}
        )
    reopened_table = StoredTable(spark, str(tmp_path))
    assert stored(reopened_table) == [("a", 1)] and reopened_table.marks == {"batch": 1}


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path))
    concurrent_writer = StoredTable(spark, str(tmp_path))

    def write_after_concurrent_commit(df):
        concurrent_writer.append(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
        return StoredTable._write_files(table, df)

    monkeypatch.setattr(table, "_write_files", write_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.replace(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    assert stored(table) == [("b", 2)]


def test_copied_table_reads_its_own_files(spark, tmp_path):
    StoredTable(spark, str(tmp_path / "original")).append(
        make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    )
    copied_table = StoredTable(
        spark, str(shutil.copytree(tmp_path / "original", tmp_path / "copy"))
    )
    assert stored(copied_table) == [("a", 1)] and copied_table.unused_folders() == []
    assert all("/copy/" in path for path in copied_table.read().inputFiles())


def test_external_files_are_never_modified(spark, tmp_path):
    archive_dir = tmp_path / "old archive"
    make_bronze_df(spark, [make_bronze_row()]).write.parquet(str(archive_dir))
    original_files = sorted(archive_dir.iterdir())
    bronze = Warehouse.scratch(spark, bronze_path=str(archive_dir)).bronze
    bronze.append(make_bronze_df(spark, [make_bronze_row()]))
    assert spark.table(bronze.entry.identifier).count() == 2
    bronze.replace(make_bronze_df(spark, []))
    assert (
        bronze.read().count() == 0 and sorted(archive_dir.iterdir()) == original_files
    )


def test_compaction_preserves_rows_and_enables_pruning_by_month(spark, warehouse):
    bronze = warehouse.bronze
    df = make_bronze_df(
        spark,
        [
            make_bronze_row(time)
            for time in ["2024-01-01T00:00"] * 2 + ["2024-02-01T00:00", "x", None]
        ],
    )
    bronze.append(df, marks={"batch": 1})
    for _ in range(2):
        compaction.compact(bronze)
        assert_same_rows(bronze.read(), df)
    assert bronze.parts == ["2024-01", "2024-02", "none"] and bronze.marks == {
        "batch": 1
    }
    assert len(compaction.read_months(bronze, ["2024-01"]).inputFiles()) == 1
    bronze.append(df)
    assert compaction.read_months(bronze, ["2024-01"]).count() == 4


def test_second_compaction_rewrites_only_months_with_new_rows(spark, warehouse):
    bronze = warehouse.bronze
    bronze.append(
        make_bronze_df(
            spark,
            [make_bronze_row("2024-01-01T00:00"), make_bronze_row("2024-02-01T00:00")],
        )
    )
    compaction.compact(bronze)
    january_files, february_files = (
        bronze.read([month]).inputFiles() for month in ("2024-01", "2024-02")
    )
    bronze.append(make_bronze_df(spark, [make_bronze_row("2024-02-02T00:00")]))
    compaction.compact(bronze)
    assert (
        bronze.folders_per_part == {"2024-01": 1, "2024-02": 1}
        and bronze.read().count() == 3
    )
    assert (
        bronze.read(["2024-01"]).inputFiles() == january_files
        and bronze.read(["2024-02"]).inputFiles() != february_files
    )


def test_frequent_appends_keep_view_definition_and_folder_count_bounded(
    spark, warehouse
):
    bronze, view_definitions = warehouse.bronze, []
    for _ in range(10):
        compaction.compact_if_needed(bronze, folders=3)
        bronze.append(make_bronze_df(spark, [make_bronze_row()]))
        assert bronze.folders_per_part.total() <= 6
        if bronze.version > 4:
            view_definitions.append(
                spark.sql(f"SHOW CREATE TABLE {bronze.entry.identifier}").first()[0]
            )
    assert len({re.sub(r"\d", "", definition) for definition in view_definitions}) == 1
    assert spark.table(bronze.entry.identifier).count() == 10


def test_replace_preserves_catalog_entry(spark, warehouse):
    table = warehouse.table("gold", "pairs")
    table.replace(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    spark.sql(
        f"ALTER TABLE {table.entry.identifier} SET TBLPROPERTIES ('steward' = 'ops')"
    )
    assert spark.table(table.entry.identifier).count() == 1
    table.replace(make_df(spark, [("b", 2)], KEY_VALUE_SCHEMA))
    assert collect_tuples(spark.table(table.entry.identifier)) == [("b", 2)]
    assert ("steward", "ops") in collect_tuples(
        spark.sql(f"SHOW TBLPROPERTIES {table.entry.identifier}")
    )


def test_compaction_aborts_on_row_count_mismatch(spark, warehouse, monkeypatch):
    bronze = warehouse.bronze
    bronze.append(make_bronze_df(spark, [make_bronze_row()] * 2))
    monkeypatch.setattr(
        bronze, "_write_files", lambda df: StoredTable._write_files(bronze, df.limit(1))
    )
    with pytest.raises(RuntimeError, match="1 rows instead of 2"):
        compaction.compact(bronze)
    assert bronze.parts == [""] and bronze.read().count() == 2
