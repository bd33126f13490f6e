"""Helpers for building small DataFrames and comparing results."""

import datetime
import math
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainledger.schema import BRONZE_SCHEMA
from rainledger.sources.dataset import SCHEMAS


def instant(text: str) -> datetime.datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def to_decimals(*texts: str | None) -> list[Decimal | None]:
    return [None if text is None else Decimal(text) for text in texts]


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_bronze_row(time: str | None = "2024-01-01T00:00", **overrides) -> dict:
    """Build a bronze row with default site and load metadata."""
    site = {
        "latitude": -2.42,
        "longitude": -48.15,
        "elevation": 20.0,
        "timezone": "America/Belem",
    }
    return {
        "time": time,
        **site,
        "_loaded_at": instant("2024-02-01T06:00"),
        "_source": "meteo_a",
        **overrides,
    }


def make_hourly_bronze_rows(
    start: str, values: Iterable[Mapping], **defaults
) -> list[dict]:
    """Build bronze rows for consecutive hours, beginning at ``start``."""
    start_time = datetime.datetime.fromisoformat(start)
    return [
        make_bronze_row(
            (start_time + datetime.timedelta(hours=hour)).isoformat(timespec="minutes"),
            **{**defaults, **overrides},
        )
        for hour, overrides in enumerate(values)
    ]


def make_bronze_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, BRONZE_SCHEMA)


def make_locations_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, SCHEMAS["locations"])


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timezone-aware timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    normalized_columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if getattr(column.type, "tz", None)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in normalized_columns)))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    # Use floating-point columns as the last sort keys so rounding errors cannot misalign the rows.
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a tolerance of 1e-9."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual_table) == _get_column_types(expected_table), set(
        _get_column_types(actual_table)
    ) ^ set(_get_column_types(expected_table))
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    actual_table = _sort_table(actual_table)
    expected_table = _sort_table(expected_table)
    for name in actual_table.column_names:
        if not actual_table[name].equals(
            expected_table[name].cast(actual_table[name].type)
        ):
            for row_index, pair in enumerate(
                zip(actual_table[name].to_pylist(), expected_table[name].to_pylist())
            ):
                assert _values_match(
                    *pair
                ), f"{name}: {collect_tuples(actual_table.slice(row_index, 1))} instead of {collect_tuples(expected_table.slice(row_index, 1))}"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*arguments, **options) -> None:
    """Raise ``SimulatedCrash``. Patch this over a step to make the job fail at that point."""
    raise SimulatedCrash("stopped by the test")


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
