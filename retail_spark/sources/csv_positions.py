"""Rows of CSV files with their position, read in parallel.

Spark reads a CSV with quoted line breaks as one task per file, and its rows carry
no position. Here the files are read as plain lines in splits of any size, and
whole records are put together again:

1. One pass counts the quotes of each split and the records that would start in
   it, once for a split that begins outside quotes and once for one that begins
   inside. Running sums over that table, one row per split, tell how each split
   really begins and how many records lie before it.
2. A second pass joins the lines of each record. Records that a split boundary
   cuts, at most one per split, are put together across tasks; to find them the
   lines are read once more.

Nothing is sorted, and no data row is shuffled but the cut ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_spark.session import checkpointed

WHOLE, OPENED, CONTINUED = 0, 1, 2
"""A record that lies in one split, the part that starts in one, and what follows in later ones."""


def _split_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: its quotes, and its records if it begins outside and inside quotes."""
    for batch in batches:
        ends = np.flatnonzero(_changes(batch, 2))
        quotes, filled = _quotes_and_filled(batch.column(2))
        for a, b in zip(ends, np.append(ends[1:], batch.num_rows)):
            before = np.cumsum(quotes[a:b]) - quotes[a:b]
            # A batch may begin within a split, so the sums are ordered by the line's number.
            outside, inside = ((before + k) % 2 == 0 for k in (0, 1))
            columns = [quotes[a:b].sum(), (outside & filled[a:b]).sum(), (inside & filled[a:b]).sum()]
            yield pa.record_batch([batch.column(0)[a : a + 1], batch.column(1)[a : a + 1], batch.column(3)[a : a + 1], *(pa.array([int(x)]) for x in columns)], ["file", "start", "line", "quotes", "outside", "inside"])


def _changes(batch: pa.RecordBatch, columns: int) -> np.ndarray:
    """Marks the first row of each split in a batch; the first columns name the split."""
    new = np.zeros(batch.num_rows, bool)
    new[:1] = True
    for column in batch.columns[:columns]:
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return new


def _quotes_and_filled(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many quotes each line holds, and whether it holds anything."""
    empty = pc.is_in(lines, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
    return pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64), ~empty


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join lines to records; positions count within the split."""
    split, inside, n = None, 0, 0
    open_lines: list[pa.Array] = []
    open_kind, open_row = WHOLE, 0

    def row(kind: int) -> pa.RecordBatch:
        text = "\n".join(x for part in open_lines for x in part.to_pylist())
        return pa.record_batch([pa.array([split]), pa.array([open_row]), pa.array([kind], pa.int32()), pa.array([text])], ["split", "row", "kind", "record"])

    for batch in batches:
        firsts = np.flatnonzero(_changes(batch, 1))
        quotes, filled = _quotes_and_filled(batch.column(2))
        for a, b in zip(firsts, np.append(firsts[1:], batch.num_rows)):
            if batch.column(0)[a].as_py() != split:
                if open_lines:
                    yield row(OPENED if open_kind == WHOLE else CONTINUED)
                split, inside, n, open_lines = batch.column(0)[a].as_py(), batch.column(1)[a].as_py(), 0, []
                open_kind, open_row = (CONTINUED if inside else WHOLE), -1
            lines, outside = batch.column(2)[a:b], (inside + np.cumsum(quotes[a:b]) - quotes[a:b]) % 2 == 0
            starts = np.flatnonzero(outside)
            until = starts[0] if len(starts) else b - a
            if until:
                open_lines.append(lines[:until])
            if not len(starts):
                inside = (inside + quotes[a:b].sum()) % 2
                continue
            if open_lines:
                yield row(open_kind)
                open_lines = []
            inside = (inside + quotes[a:b].sum()) % 2
            numbers = n + np.cumsum(filled[a:b][starts]) - 1
            n = int(numbers[-1]) + 1
            whole = len(starts) - inside
            if inside:
                open_lines, open_kind, open_row = [lines[starts[-1] :]], WHOLE, int(numbers[-1])
            if whole:
                offsets = pa.array(np.append(starts, b - a)[: whole + 1].astype(np.int32))
                texts = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
                found = pa.record_batch([pa.array([split] * whole), pa.array(numbers[:whole]), pa.array([WHOLE] * whole, pa.int32()), texts], ["split", "row", "kind", "record"])
                yield found.filter(pa.array(filled[a:b][starts[:whole]]))
    if open_lines:
        yield row(OPENED if open_kind == WHOLE else CONTINUED)


def read_csv_numbered(spark: SparkSession, path: str | list[str], schema: StructType, index_col: str = "row_index") -> DataFrame:
    """Read UTF-8 CSV files with a header, and number their rows from 0 over all files.

    Files count in name order. Fields map to ``schema`` by position and may hold commas,
    doubled quotes and line breaks if they are quoted. Empty fields are null; blanks are kept. Empty lines
    between records don't count. A field that doesn't fit its type fails the read.
    The numbers are dense and don't depend on how files are split for reading.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    kinds = "file string, start long, line long, quotes long, outside long, inside long"
    sizes = lines.withColumn("line", F.monotonically_increasing_id()).mapInArrow(_split_sizes, kinds)

    # One row for each part of a split, then running sums within the file and over all files.
    parts = Window.partitionBy("file").orderBy("start", "line").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("within", F.coalesce(F.sum("quotes").over(parts), F.lit(0)) % 2)
    splits = sizes.groupBy("file", "start").agg(F.min_by("within", "line").alias("within"), F.sum(F.when(F.col("within") == 0, F.col("outside")).otherwise(F.col("inside"))).alias("n"))
    order = Window.orderBy("file", "start")
    first = F.row_number().over(Window.partitionBy("file").orderBy(F.col("n") == 0, "start")) == 1
    splits = splits.withColumn("header", (first & (F.col("n") > 0)).cast("long"))
    before = F.coalesce(F.sum(F.col("n") - F.col("header")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    splits = checkpointed(splits.select("file", "start", "within", "header", before.alias("before"), F.row_number().over(order).cast("long").alias("split")))

    # One row per split, as many as the reader plans tasks for.
    records = lines.join(F.broadcast(splits), ["file", "start"]).select("split", "within", "value").mapInArrow(_records, "split long, row long, kind int, record string")
    cut = records.where(F.col("kind") != WHOLE)
    # A record's later parts lie in the splits that follow the one it starts in.
    owner = F.last(F.when(F.col("kind") == OPENED, F.col("split")), ignorenulls=True).over(Window.orderBy("split", F.desc("kind")))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("split", "record"))), lambda x: x.record), "\n")
    cut = cut.withColumn("owner", owner).groupBy("owner").agg(F.max("row").alias("row"), joined.alias("record"))
    whole = records.where(F.col("kind") == WHOLE).select("split", "row", "record").union(cut.select("owner", "row", "record"))

    options = {"quote": '"', "escape": '"', "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}
    # Files from Windows end their lines in a carriage return as well.
    record = F.when(F.endswith("record", F.lit("\r")), F.expr("left(record, length(record) - 1)")).otherwise(F.col("record"))
    fields = F.from_csv(record, ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in schema), options)
    placed = whole.join(F.broadcast(splits.select("split", "before", "header")), "split").where(F.col("row") >= F.col("header"))
    index = F.col("before") + F.col("row") - F.col("header")
    return placed.select(index.alias(index_col), fields.alias("fields")).select(index_col, "fields.*")
