"""Exact and approximate medians over a whole column.

The exact median is found by rank selection rather than by holding every
value in one task: values are first reduced to (value, count) pairs with a
map-side combined aggregate, the pairs are range-partitioned into sorted
blocks, and cumulative counts locate the one or two middle values. Memory per
task stays bounded by the block size, whatever the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_spark.functions.missing import is_missing
from retail_spark.operators.ordering import BLOCK, POS, ordered_blocks


def counts_below(
    counts: DataFrame, group: str, value: str, count: str, num_blocks: int | None = None
) -> DataFrame:
    """To distinct (group, value) rows that occur ``count`` times, add ``below``,
    how many rows of the group have a smaller value, and ``total``, the group's
    rows. The table is laid out in sorted blocks; only one row per block and
    group passes through a single task."""
    blocks = ordered_blocks(counts, [group, value], num_blocks)
    everything = Window.partitionBy(group).orderBy(BLOCK)
    offsets = blocks.groupBy(BLOCK, group).agg(F.sum(count).alias("_n")).select(
        BLOCK,
        group,
        F.coalesce(F.sum("_n").over(everything.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(group)).alias("total"),
    )
    within = Window.partitionBy(BLOCK, group).orderBy(POS).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum(count).over(within), F.lit(0))
    return (
        blocks.withColumn("_earlier", earlier)
        .join(offsets, [BLOCK, group])
        .select(group, value, count, (F.col("_offset") + F.col("_earlier")).alias("below"), "total")
    )


def exact_medians(df: DataFrame, cols: Sequence[str], num_blocks: int | None = None) -> dict[str, float | None]:
    """Median of the present (not null, not NaN) values of each column, repeats
    included: the middle value, or the mean of the two middle values for an
    even count. None when no value is present. All columns take one pass."""
    values = [F.when(~is_missing(df, c), F.struct(F.lit(c).alias("_g"), F.col(c).cast("double").alias("_v"))) for c in cols]
    present = df.select(F.inline(F.array_compact(F.array(*values))))
    counts = present.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    # A value is a middle one if at most half of the rows lie below it, and at most half above.
    below, above = F.col("below"), F.col("total") - F.col("below") - F.col("_c")
    middle = counts_below(counts, "_g", "_v", "_c", num_blocks).where(
        (2 * below <= F.col("total")) & (2 * above <= F.col("total"))
    )
    found = middle.groupBy("_g").agg(((F.min("_v") + F.max("_v")) / 2).alias("m")).collect()
    return dict.fromkeys(cols) | {r["_g"]: r["m"] for r in found}


def exact_median(df: DataFrame, col: str, num_blocks: int | None = None) -> float | None:
    """The median of one column; see ``exact_medians``."""
    return exact_medians(df, [col], num_blocks)[col]


def approx_median(df: DataFrame, col: str, accuracy: int = 10000):
    """One-pass approximate median of the present values of ``col``.

    ``percentile_approx`` returns a value of the column whose rank is within
    ``n / accuracy`` of the middle; the sketch merges across partitions, so
    the bound holds for any split. Returns None when no value is present.
    """
    present = df.where(~is_missing(df, col))
    row = present.agg(F.percentile_approx(F.col(col), 0.5, accuracy).alias("m")).first()
    return None if row is None or row["m"] is None else float(row["m"])
