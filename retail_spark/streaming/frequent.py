"""The most frequent products of a stream, in a summary of fixed size.

The summary holds a bounded number of counters. Each batch adds its counts. If more products
are left than there are counters, the count of the first one too many is taken off all, and those
that reach zero go. Every count is then too low by at most the sum taken off, which never exceeds
the number of all lines divided by the number of counters. Summaries of any
parts can be combined in the same way, so the bound holds for any order of the lines.
"""

from __future__ import annotations

import math
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.streaming.corrected import read_months as read_newest
from retail_spark.streaming.ingest import order_line_stream

SUMMARY = "product_id string, n bigint, error bigint, lines bigint"


def combine(counts: DataFrame, counters: int) -> DataFrame:
    """One summary from several: rows of product, count, and on the row without a product the
    counts taken off so far (``error``) and all ``lines``."""
    whole = counts.where("lines is not null").agg(F.sum("error").alias("error"), F.sum("lines").alias("lines"))
    products = counts.where("lines is null").groupBy("product_id").agg(F.sum("n").alias("n"))
    # At most one row more than there are counters passes through the driver or one task.
    top = products.orderBy(F.desc("n"), "product_id").limit(counters + 1).collect()
    off = top[-1].n if len(top) > counters else 0
    error, lines = whole.first()
    rows = [(None, None, (error or 0) + off, lines or 0), *((r.product_id, r.n - off, None, None) for r in top if r.n > off)]
    return counts.sparkSession.createDataFrame(rows, SUMMARY)


def summarise(lines: DataFrame) -> DataFrame:
    """Exact counts of a batch, in the form that ``combine`` takes."""
    known = lines.where("product_id is not null")
    counts = known.groupBy("product_id").agg(F.count("*").alias("n"))
    total = lines.agg(F.count("*").alias("lines"))
    return counts.selectExpr("product_id", "n", "null AS error", "null AS lines").union(total.selectExpr("null", "null", "0L", "lines"))


def _add(out_dir: str, counters: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = summarise(batch)
        if batch_id:
            before = read_newest(batch.sparkSession, f"{out_dir}/batch={batch_id - 1}")
            counts = before.select("product_id", "n", "error", "lines").union(counts)
        combine(counts, counters).coalesce(1).write.parquet(f"{out_dir}/batch={batch_id}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    return write


def frequent_products(spark: SparkSession, source_dir: str, out_dir: str, share: float = 0.001, files_per_batch: int | None = None) -> DataFrame:
    """Process all order lines now in ``source_dir``; return the products with at least ``share`` of all lines.

    A later call with the same ``out_dir`` goes on where the last one stopped and must give the same ``share``.
    ``line_count`` is at least a product's number of lines, and too high by at most ``max_error``, which
    stays below half of ``share`` of all lines. A product with less than half of ``share`` is never listed. Lines
    without a product count as lines only.
    """
    lines = order_line_stream(spark, source_dir, files_per_batch).select("product_id")
    writer = lines.writeStream.foreachBatch(_add(f"{out_dir}/summaries", math.ceil(2 / share)))
    writer.option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    summary = read_newest(spark, f"{out_dir}/summaries")
    whole = summary.where("lines is not null").select(F.col("error").alias("max_error"), F.col("lines").alias("total"))
    listed = summary.where("lines is null").select("product_id", "n").crossJoin(F.broadcast(whole))
    listed = listed.select("product_id", (F.col("n") + F.col("max_error")).alias("line_count"), "max_error", "total")
    return listed.where(F.col("line_count") >= share * F.col("total")).drop("total")
