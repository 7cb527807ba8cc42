"""Operators that depend on row order: ordinals, head, tail, forward fill.

A table-wide running value (a row's position, the last non-null value above
it) cannot be computed by a window without a partition key: Spark would move
the whole table into one task. Instead the rows are range-partitioned on the
order column into balanced blocks, sorted inside each block and tagged with
their block id and position in the block. The blocks are materialised once
(checkpoint) so every later read sees the same blocks. Per-block summaries
(row counts, last non-null values) form a table with one row per block; a
running value over that small table gives each block its carry-in, which is
broadcast back. Its size is bounded by the block count: the count the caller
gives, or at most ``spark.sql.shuffle.partitions`` when adaptive execution
sizes the blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.session import checkpointed

BLOCK = "_block"
POS = "_pos"


def ordered_blocks(
    df: DataFrame, order_cols: list[str], num_blocks: int | None = None
) -> DataFrame:
    """Range-partition ``df`` on ``order_cols`` into sorted blocks.

    Adds ``_block`` (block id; blocks follow each other in order) and ``_pos``
    (0-based position inside the block). The result is checkpointed, so the
    ids are fixed however often it is read. Without ``num_blocks``, adaptive
    execution sizes the blocks from the data (merging neighbouring ranges,
    which keeps them in order), starting from ``spark.sql.shuffle.partitions``.
    """
    ranged = (
        df.repartitionByRange(num_blocks, *order_cols)
        if num_blocks
        else df.repartitionByRange(*order_cols)
    )
    ranged = (
        ranged
        .sortWithinPartitions(*order_cols)
        .withColumn(BLOCK, F.spark_partition_id())
        .withColumn(
            POS,
            F.monotonically_increasing_id()
            - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        )
    )
    return checkpointed(ranged)


def _block_offsets(blocks: DataFrame) -> DataFrame:
    """One row per block: the number of rows in all earlier blocks."""
    earlier = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.groupBy(BLOCK)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(BLOCK, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    )


def row_ordinal(
    df: DataFrame,
    order_cols: list[str] | str,
    out_col: str = "row_index",
    num_blocks: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the number of rows before each row in ``order_cols``
    order (0-based, dense). The order columns should form a unique key.

    No window over the data and no second shuffle: position in block plus the
    block's offset, joined from a broadcast table of one row per block.
    """
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    blocks = ordered_blocks(df, cols, num_blocks)
    offsets = _block_offsets(blocks)
    return (
        blocks.join(F.broadcast(offsets), BLOCK)
        .withColumn(out_col, F.col("_offset") + F.col(POS))
        .drop(BLOCK, POS, "_offset")
    )


def forward_fill(
    df: DataFrame,
    order_cols: list[str] | str,
    fill_cols: list[str],
    num_blocks: int | None = None,
    index_col: str | None = None,
) -> DataFrame:
    """Replace null in ``fill_cols`` by the nearest earlier non-null value of
    the same column in ``order_cols`` order, over the whole table. Rows before
    the first non-null value keep null. The result does not depend on how the
    input is partitioned. With ``index_col``, also add the row ordinal (as
    ``row_ordinal``) from the same blocks.
    """
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    blocks = ordered_blocks(df, cols, num_blocks)
    upto_row = (
        Window.partitionBy(BLOCK)
        .orderBy(POS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = blocks.withColumns(
        {c: F.last(F.col(c), ignorenulls=True).over(upto_row) for c in fill_cols}
    )
    # Last non-null value of each block, then carried into the next blocks.
    last_in_block = blocks.groupBy(BLOCK).agg(
        *[
            F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(POS))).alias(
                f"_last_{i}"
            )
            for i, c in enumerate(fill_cols)
        ]
    )
    earlier = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_block.select(
        BLOCK,
        *[
            F.last(F.col(f"_last_{i}"), ignorenulls=True).over(earlier).alias(f"_carry_{i}")
            for i in range(len(fill_cols))
        ],
    )
    if index_col:
        carry = carry.join(_block_offsets(blocks), BLOCK)
    out = filled.join(F.broadcast(carry), BLOCK).withColumns(
        {c: F.coalesce(F.col(c), F.col(f"_carry_{i}")) for i, c in enumerate(fill_cols)}
    )
    if index_col:
        out = out.withColumn(index_col, F.col("_offset") + F.col(POS)).drop("_offset")
    return out.drop(BLOCK, POS, *[f"_carry_{i}" for i in range(len(fill_cols))])


def head(df: DataFrame, order_cols: list[str] | str, n: int = 5) -> DataFrame:
    """The ``n`` first rows in order (top-k per partition, then merged)."""
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    return df.orderBy(*cols).limit(n)


def tail(df: DataFrame, order_cols: list[str] | str, n: int = 5) -> DataFrame:
    """The ``n`` last rows, returned in ascending order."""
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    last = df.orderBy(*[F.col(c).desc() for c in cols]).limit(n)
    return last.orderBy(*cols)
