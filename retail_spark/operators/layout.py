"""Writing a table laid out for selective reads.

The table is partitioned by a coarse time key (order month), so a date-range
filter prunes whole folders. Inside each month the rows are range-partitioned
and sorted on the secondary filter columns, so each file covers a narrow
range of them and Parquet's per-file and per-row-group min/max statistics
let a filter on those columns skip files. Range partitioning on the month
first keeps every task writing to one or two months, so the write makes a
few files per month instead of one per task per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def month_key(date_col: str) -> Column:
    """yyyymm of a date as an integer; null for a null date."""
    return F.year(date_col) * 100 + F.month(date_col)


def write_clustered(
    df: DataFrame,
    path: str,
    date_col: str,
    cluster_cols: Sequence[str],
    partition_col: str = "order_month",
    num_files: int | None = None,
    spread_cols: Sequence[str] = (),
) -> None:
    """Write ``df`` partitioned by the month of ``date_col`` and clustered
    on ``cluster_cols`` inside each month. Rows with a null date land in the
    default (null) partition and are kept. ``spread_cols`` (such as a row
    id) end the range key, so rows sharing one hot (month, cluster, date)
    value can still be spread over several tasks and files."""
    keyed = df.withColumn(partition_col, month_key(date_col))
    order = [partition_col, *cluster_cols, date_col, *spread_cols]
    # Without a file count, adaptive execution sizes the ranges from the data.
    ranged = keyed.repartitionByRange(num_files, *order) if num_files else keyed.repartitionByRange(*order)
    (
        ranged.sortWithinPartitions(*order)
        .write.partitionBy(partition_col)
        .parquet(path)
    )


def read_clustered(spark: SparkSession, path: str, partition_col: str = "order_month") -> DataFrame:
    """Read a clustered table; the partition column stays available for
    pruning (see ``date_range_filter``)."""
    return spark.read.parquet(path)


def date_range_filter(
    date_col: str, lo, hi, partition_col: str = "order_month"
) -> Column:
    """A filter on [lo, hi] that also names the month partitions, so the
    scan prunes folders as well as row groups."""
    months = F.col(partition_col).between(lo.year * 100 + lo.month, hi.year * 100 + hi.month)
    return months & F.col(date_col).between(lo, hi)
