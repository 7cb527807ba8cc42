"""A table layout that lets filters on any of several columns skip files.

Sorting on several columns helps only filters on the first one. Here each column's values
are ranked by how many rows lie below them, and the bits of the ranks are interleaved
to one place on a space-filling curve. Rows that are near on the curve are near in every column.
The table is partitioned by month, each month is cut into cells of the
curve, and rows are sorted along it, so every file covers a narrow part of each column.

``write_on_curve`` also stores the range of values in each file. ``read_on_curve`` asks
that table which files can hold a wanted value, and opens no others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.operators.layout import month_key
from retail_spark.operators.quantiles import counts_below

MONTH, CELL, CURVE = "order_month", "curve_cell", "_curve"
RANGES = "_file_ranges"
RANK_BITS = 3


def curve_place(df: DataFrame, cols: Sequence[str], bits: int = RANK_BITS) -> Column:
    """The place of a row on a curve over text columns, from ``bits`` bits of each rank.

    Ranks come from the counts of all values. Only the values that start each of
    the 2 ** bits parts of a column reach the driver. Null ranks lowest.
    """
    values = [F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in cols]
    counts = df.select(F.inline(F.array(*values))).where("value is not null").groupBy("name", "value").agg(F.count("*").alias("n"))
    middle = (F.col("below") + F.col("n") / 2) / F.col("total")
    ranked = counts_below(counts, "name", "value", "n").withColumn("part", F.floor(middle * 2**bits))
    starts = ranked.where("part > 0").groupBy("name", "part").agg(F.min("value").alias("value")).collect()
    place = F.lit(0)
    for i, c in enumerate(cols):
        rank = F.lit(0)
        for start in sorted((r for r in starts if r["name"] == c), key=lambda r: r["part"]):
            rank = F.when(F.col(c) >= start["value"], start["part"]).otherwise(rank)
        for bit in range(bits):
            place += F.shiftleft(F.shiftright(rank.cast("int"), bit).bitwiseAND(F.lit(1)), bit * len(cols) + len(cols) - 1 - i)
    return place


def file_ranges(table: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The rows ``n`` of each file of a written table, and the least and greatest value of each column."""
    # Equal rows are counted first, because Spark sorts all rows that it takes the least text of.
    values = table.groupBy(F.col("_metadata.file_path").alias("_file"), *cols).agg(F.count("*").alias("_rows"))
    file = F.regexp_extract("_file", "[^/]+/[^/]+/[^/]+$", 0).alias("file")
    bounds = [f(c).alias(f"{name}_{c}") for c in cols for name, f in (("least", F.min), ("greatest", F.max))]
    return values.groupBy(file).agg(F.sum("_rows").alias("n"), *bounds)


def write_on_curve(df: DataFrame, path: str, date_col: str, cols: Sequence[str], spread_cols: Sequence[str] = ()) -> None:
    """Write ``df`` by month of ``date_col``, each month along a curve over the text columns ``cols``.

    A month has at least one file for each half of each column that occurs. ``spread_cols`` end the sort
    key, so that many rows with equal values can spread over several tasks. Null dates have a folder of their own.
    """
    # The folders come first, so that the writer keeps this order instead of sorting again.
    order = [MONTH, CELL, CURVE, *spread_cols]
    placed = df.withColumns({MONTH: month_key(date_col), CURVE: curve_place(df, cols)})
    placed = placed.withColumn(CELL, F.shiftright(CURVE, len(cols) * (RANK_BITS - 1)))
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order).drop(CURVE)
    placed.write.partitionBy(MONTH, CELL).parquet(path)

    table = df.sparkSession.read.schema(placed.schema).parquet(path)
    file_ranges(table, [date_col, *cols]).write.parquet(f"{path}/{RANGES}")


def files_with(spark: SparkSession, path: str, wanted: Mapping[str, object]) -> list[str]:
    """The files whose ranges hold all wanted values; a pair of values is a range, both ends included."""
    ranges = spark.read.parquet(f"{path}/{RANGES}")
    for c, value in wanted.items():
        low, high = value if isinstance(value, tuple) else (value, value)
        ranges = ranges.where((F.col(f"least_{c}") <= F.lit(high)) & (F.col(f"greatest_{c}") >= F.lit(low)))
    return sorted(r.file for r in ranges.select("file").collect())


def read_on_curve(spark: SparkSession, path: str, wanted: Mapping[str, object] | None = None) -> DataFrame:
    """The rows whose columns equal the ``wanted`` values, or lie in a pair of them.

    Only files that can hold such rows are opened. Without ``wanted``, the whole table.
    """
    table = spark.read.parquet(path)
    if not wanted:
        return table.drop(MONTH, CELL)
    files = [f"{path}/{f}" for f in files_with(spark, path, wanted)]
    table = spark.read.schema(table.schema).option("basePath", path).parquet(*files) if files else table.limit(0)
    for c, value in wanted.items():
        table = table.where(F.col(c).between(*value) if isinstance(value, tuple) else F.col(c) == value)
    return table.drop(MONTH, CELL)
