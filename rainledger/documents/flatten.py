"""Long, wide and summary views of the records produced by :func:`split_records`."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from rainledger.functions.names import ORIGINAL_NAME, column_names
from rainledger.session import materialize, register_pickle_by_value

RECORD_KEY = ("document_id", "record_no")

_VALUE_KINDS = ("array", "boolean", "number", "string")
_CELLS_PER_BATCH = 2_000_000


def malformed_documents(records: DataFrame) -> DataFrame:
    """Return the ``document_id`` and ``problem`` of each document that could not be parsed."""
    return records.where("record_no IS NULL").select("document_id", "problem")


def _explode_paths(records: DataFrame) -> DataFrame:
    return records.select(*RECORD_KEY, F.explode("leaves").alias("path", "values"))


def colliding_paths(records: DataFrame) -> DataFrame:
    """Return the ``kinds`` and ``texts`` of leaves that share a ``path`` in a record. A column can hold only one."""
    collisions = _explode_paths(records).where("size(values) > 1")
    return collisions.selectExpr(
        *RECORD_KEY, "path", "values.kind AS kinds", "values.text AS texts"
    )


def to_long_table(records: DataFrame) -> DataFrame:
    """Return one row per record and leaf, with its ``path``, ``kind`` and value."""
    text_value = F.when(F.col("kind").isin("string", "boolean"), F.col("text")).alias(
        "text_value"
    )
    leaves = _explode_paths(records).select("*", F.inline("values"))
    return leaves.select(
        *RECORD_KEY, "path", "kind", text_value, "number_value", "array_length"
    )


def _count_paths(records: DataFrame) -> DataFrame:
    """Aggregate record counts and value kinds per path.

    Each record also adds to ``counted`` exactly once, under a null path if it has no leaves.
    """
    paths = records.where("record_no IS NOT NULL").select(
        F.posexplode_outer("leaves").alias("index", "path", "values")
    )
    kinds = F.col("values.kind")
    return paths.groupBy("path").agg(
        F.count_if(F.zeroifnull("index") == 0).alias("counted"),
        F.count("*").alias("present"),
        F.count_if(F.arrays_overlap(kinds, F.lit(list(_VALUE_KINDS)))).alias(
            "non_null"
        ),
        F.concat_ws(
            ",",
            *(
                F.when(F.bool_or(F.array_contains(kinds, kind)), kind)
                for kind in _VALUE_KINDS
            ),
        ).alias("kinds"),
    )


def profile_paths(records: DataFrame) -> DataFrame:
    """Return each path's present and non-null counts and its value kinds, along with the total record count."""
    path_counts = materialize(_count_paths(records))
    total_records = path_counts.agg(F.sum("counted")).scalar()
    return path_counts.where("path IS NOT NULL").select(
        "path", total_records.alias("records"), "present", "non_null", "kinds"
    )


def infer_path_types(records: DataFrame) -> dict[str, pa.DataType]:
    """Infer the narrowest lossless type (bigint, double, boolean or string) for each path, sorted by path."""
    predicates = {
        pa.int64(): "fits_bigint",
        pa.float64(): "fits_double",
        pa.bool_(): "kind = 'boolean'",
    }
    type_checks = (
        F.expr(f"every(({predicate}) IS TRUE) FILTER (WHERE kind != 'null')")
        for predicate in predicates.values()
    )
    rows = (
        _explode_paths(records)
        .select("path", F.inline("values"))
        .groupBy("path")
        .agg(*type_checks)
        .collect()
    )
    return {
        path: next(
            (dtype for dtype, fits in zip(predicates, results) if fits), pa.string()
        )
        for path, *results in sorted(rows)
    }


def resolve_path_collisions() -> Column:
    """Map each path in a record to its last non-null leaf, or to null if there is none."""

    def last_non_null(_: Column, values: Column) -> Column:
        return F.try_element_at(
            F.filter(values, lambda leaf: leaf["kind"] != "null"), F.lit(-1)
        )

    return F.transform_values("leaves", last_non_null)


def _pivot_batches(
    batches: Iterator[pa.RecordBatch], path_types: Mapping[str, pa.DataType]
) -> Iterator[pa.RecordBatch]:
    """Pivot each row's ``texts`` into the columns for its ``paths``, with a single lookup per leaf."""
    known_paths = pa.array(path_types, pa.string())
    chunk_size = _CELLS_PER_BATCH // (len(path_types) + 1) + 1
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        texts, text_indices = chunk["texts"].flatten(), np.full(
            (len(path_types), len(chunk)), -1
        )
        row_indices = np.repeat(
            np.arange(len(chunk)), pc.list_value_length(chunk["paths"])
        )
        text_indices[
            pc.index_in(chunk["paths"].flatten(), known_paths).to_numpy(), row_indices
        ] = np.arange(len(texts))
        path_columns = (
            texts.take(pa.array(idx, mask=idx < 0)).cast(dtype)
            for idx, dtype in zip(text_indices, path_types.values())
        )
        columns = [*chunk.drop_columns(["paths", "texts"]).columns, *path_columns]
        yield pa.record_batch(columns, [str(i) for i in range(len(columns))])


def pivot_paths(
    records: DataFrame,
    leading_cols: list[Column | str],
    path_types: Mapping[str, pa.DataType],
    existing_schema: StructType | None = None,
) -> DataFrame:
    """Return one row per record: ``leading_cols``, then one column per path, named as in ``existing_schema``."""
    texts = F.map_values(resolve_path_collisions())["text"].alias("texts")
    pivot_input = records.where("record_no IS NOT NULL").select(
        *leading_cols, F.map_keys("leaves").alias("paths"), texts
    )
    leading_schema = pivot_input.drop("paths", "texts").schema
    names = column_names(path_types, existing_schema or leading_schema)
    path_fields = (
        StructField(
            names[path], from_arrow_type(path_types[path]), True, {ORIGINAL_NAME: path}
        )
        for path in path_types
    )
    return pivot_input.mapInArrow(
        lambda batches: _pivot_batches(batches, path_types),
        StructType([*leading_schema, *path_fields]),
    )


def to_wide_table(records: DataFrame) -> DataFrame:
    """Return one row per record and one typed column per dotted path in any record. Arrays are kept as JSON."""
    return pivot_paths(records, list(RECORD_KEY), infer_path_types(records))


register_pickle_by_value(__name__)
