"""Helpers for joining per-document results back to their source rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.names import quote_identifier

BROADCAST_THRESHOLD_BYTES = 32 << 20


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def row_key(docs: DataFrame) -> Column:
    """Build a compact row key from ``doc_id`` and a ``digest`` of all columns.

    Exact duplicates share a key. Rows that only have the same id, or a null id, do not.
    """
    metadata_json = F.to_json(
        F.struct(*(quote_identifier(name) for name in docs.columns if name != "text"))
    )
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(metadata_json, "text").alias("digest"),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda in ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES) -> bool:
    """Check whether a materialized DataFrame is small enough to broadcast, using its JSON size as an upper bound."""
    size_bytes = df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})))
    ).first()[0]
    return (size_bytes or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame fits. Otherwise the join shuffles and Spark splits skewed keys."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Restore collapsed duplicates by repeating each row ``count_col`` times, then drop that column."""
    return df.withColumn(count_col, F.explode(F.sequence(F.lit(1), count_col))).drop(
        count_col
    )
