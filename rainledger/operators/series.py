"""Window operations on ordered series, including series too large for a single partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rainledger.operators.frames import null_safe_join
from rainledger.session import materialize

_BLOCK_BITS = 22
_SIGN_BIT = -(2**63)


def with_run_ids(
    df: DataFrame, partition_cols: Sequence[str], position: Column
) -> DataFrame:
    """Add a ``run`` ID shared by consecutive positions (gaps and islands). Positions must be distinct integers per series."""
    return df.withColumn(
        "run",
        position
        - F.row_number().over(Window.partitionBy(*partition_cols).orderBy(position)),
    )


def with_gaps_filled(
    df: DataFrame,
    partition_cols: Sequence[str],
    position: Column,
    fill_count: Callable[[Column], Column] = lambda gap: gap,
) -> DataFrame:
    """Forward-fill gaps by repeating each row for every missing integer position before the next row in its series.

    Adds ``gap``, the number of missing positions, and ``step``, which is 0 on the original row and numbers its copies.
    ``fill_count`` maps the gap size to the number of copies, allowing a partial fill.
    """
    next_position = F.lead(position).over(
        Window.partitionBy(*partition_cols).orderBy(position)
    )
    with_gaps = df.withColumn("gap", F.zeroifnull(next_position - position - 1))
    return with_gaps.withColumn(
        "step", F.explode(F.sequence(F.lit(0), fill_count(F.col("gap"))))
    )


def with_trailing_window(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[Column],
    block: Column,
    window_size: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns over the last ``window_size`` rows, without moving a whole series to one partition.

    ``block`` must split the ordered series into contiguous ranges. Rows whose window fits inside their
    block are computed there. Only the boundary rows of each block go through a series-wide window, where
    the first rows of a block are computed using the last rows of the preceding blocks.
    """
    block_window = Window.partitionBy(*partition_cols, "_block").orderBy(*order_cols)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = df.withColumn("_block", block).withColumns(
        {
            "_place": F.row_number().over(block_window),
            "_places": F.count("*").over(full_block_window),
        }
    )
    is_block_head = F.col("_place") < window_size
    is_block_tail = F.col("_places") - F.col("_place") + 1 < window_size
    interior_rows = numbered.withColumns(build_columns(block_window)).filter(
        ~is_block_head
    )
    boundary_rows = numbered.filter(is_block_head | is_block_tail).withColumns(
        build_columns(Window.partitionBy(*partition_cols).orderBy(*order_cols))
    )
    return interior_rows.unionByName(boundary_rows.filter(is_block_head)).drop(
        "_block", "_place", "_places"
    )


def with_running_sums(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Replace each value column with its cumulative sum per series, without moving a whole series to one partition.

    Each range partition is summed independently, then offset by the totals of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*partition_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_window = (
        Window.partitionBy(*partition_cols, "_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = partitioned.groupBy(*partition_cols, "_range").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(offset_window)).alias(name)
            for name in value_cols
        )
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(name).over(range_window) for name in value_cols}
    )
    joined = null_safe_join(
        local_sums,
        range_totals.select(*partition_cols, "_range", offsets.alias("_before")),
        [*partition_cols, "_range"],
    )
    running_sums = joined.withColumns(
        {name: F.col(name) + F.col("_before")[name] for name in value_cols}
    )
    return running_sums.drop("_range", "_before")


def running_totals(df: DataFrame, position_bits: int = 64) -> DataFrame:
    """Add ``total``, the table-wide cumulative sum of ``amount`` ordered by a unique bigint ``position``.

    Positions with the same high bits form a block, and block totals are summed recursively, so no window
    partition exceeds 2**22 rows. Non-negative positions with fewer bits need fewer recursion levels.
    """
    unsigned_position = F.col("position").bitwiseXOR(F.lit(_SIGN_BIT))
    with_blocks = df.withColumn(
        "_block", F.shiftrightunsigned(unsigned_position, _BLOCK_BITS)
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = with_blocks.withColumn("total", F.sum("amount").over(running_window))
    if position_bits <= _BLOCK_BITS:
        return local_sums.drop("_block")
    block_totals = with_blocks.groupBy(F.col("_block").alias("position")).agg(
        F.sum("amount").alias("amount")
    )
    offsets = running_totals(block_totals, position_bits - _BLOCK_BITS).select(
        F.col("position").alias("_block"),
        (F.col("total") - F.col("amount")).alias("_earlier"),
    )
    joined = local_sums.join(offsets, "_block")
    return joined.withColumn("total", F.col("total") + F.col("_earlier")).drop(
        "_block", "_earlier"
    )
