"""DataFrame helpers for unions, schema alignment, joins and deduplication."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rainledger.functions.names import quote_identifier

# Groups with more rows than this are treated as skewed and are not shuffled to a single task as is.
SKEW_THRESHOLD_ROWS = 250_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicate rows and filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. Missing columns become null; unknown ones raise ``ValueError``."""
    actual_types = {field.name: field.dataType for field in df.schema.toNullable()}
    if unknown_columns := actual_types.keys() - set(schema.names):
        raise ValueError(f"Unknown columns: {', '.join(sorted(unknown_columns))}")

    def conform_column(field: StructField) -> Column:
        value = (
            F.col(quote_identifier(field.name))
            if field.name in actual_types
            else F.lit(None)
        )
        return (
            value
            if actual_types.get(field.name) == field.dataType
            else value.cast(field.dataType).alias(field.name)
        )

    return df.select(*map(conform_column, schema.toNullable()))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join in which null keys match. The join keys appear once in the result.

    Also use this to join a per-key aggregate back to rows with a hot key. Adaptive query execution only
    splits a skewed join when both sides come directly from a shuffle. A plain join would reuse the
    aggregate's partitioning and lose that optimization; null-safe keys force a small extra shuffle.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"{quote_identifier(key)} <=> {quote_identifier(alias)}"
            for key, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys have a null-safe match in ``right``."""
    return null_safe_join(left, right.select(*keys), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys have no null-safe match in ``right``."""
    return null_safe_join(left, right.select(*keys), keys, "left_anti")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. Spark also applies the limit before the shuffle, so hot keys are safe."""
    ranked_df = df.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter("_rank = 1").drop("_rank")


def deduplicate_skewed_groups(
    df: DataFrame,
    group_by: Sequence[Column | str],
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Keep only the first row per key in groups larger than ``crowded_rows``. Other groups pass through unsorted.

    Eagerly counts the groups. Use it to reduce skew before shuffling for a step that keeps the first row per key.
    """
    group_hash = F.xxhash64(*group_by)
    counts_df = df.groupBy(group_hash.alias("digest")).count()
    if not (
        skewed_hashes := [
            row.digest
            for row in counts_df.filter(F.col("count") > crowded_rows).collect()
        ]
    ):
        return df
    is_skewed = group_hash.isin(skewed_hashes)
    return df.filter(~is_skewed).unionByName(
        first_per_key(df.filter(is_skewed), keys, order_by)
    )


def first_per_key_in_groups(
    df: DataFrame,
    group_by: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return the first row per key within each group, partitioned by group for downstream steps."""
    composite_key = [*group_by, *keys]
    return first_per_key(
        deduplicate_skewed_groups(
            df, group_by, composite_key, order_by, crowded_rows
        ).repartition(*group_by),
        composite_key,
        order_by,
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, such as job arguments, that can be scanned without a Python worker."""
    structs = [F.struct(*map(F.lit, row)) for row in rows]
    row_type = StructType.fromDDL(schema).simpleString()
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(f"array<{row_type}>"))
    )
