"""Streaming ingest of order lines into a typed table and a quarantine.

Order lines arrive as files in a folder, in arrival order. Good lines are
typed (dates parsed) and appended to a Parquet table; bad lines (unreadable
dates, missing sales or quantity) go, raw and with their reasons, to a
quarantine table. Both outputs are file sinks: each micro-batch's files are
committed in the sink's log together with the source offsets in the
checkpoint, so a restart from the checkpoint neither loses nor repeats a
line, and readers of a sink folder see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retail_spark.operators.loading import (
    ORDER_LINE_COLUMNS,
    RAW_ORDER_LINE_SCHEMA,
    line_problems,
    type_order_lines,
)


def order_line_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Raw order lines arriving as Parquet files in ``source_dir``; files are
    taken oldest first, ``files_per_batch`` at a time when given."""
    reader = spark.readStream.schema(RAW_ORDER_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def start_ingest(
    lines: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the two sink queries over the raw line stream ``lines``."""
    checked = lines.withColumn("_problems", line_problems(lines))
    good = type_order_lines(checked.where(F.size("_problems") == 0)).select(*ORDER_LINE_COLUMNS)
    bad = checked.where(F.size("_problems") > 0).select(
        *ORDER_LINE_COLUMNS, F.array_join("_problems", "; ").alias("reason")
    )
    queries = []
    for name, frame, out in (("typed", good, table_dir), ("quarantine", bad, quarantine_dir)):
        writer = (
            frame.writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries


def ingest_order_lines(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest everything now in ``source_dir`` (resuming from the checkpoint
    under ``out_dir``) and return the typed table."""
    lines = order_line_stream(spark, source_dir, files_per_batch)
    for q in start_ingest(lines, f"{out_dir}/typed", f"{out_dir}/quarantine", f"{out_dir}/_checkpoints"):
        q.awaitTermination()
    return spark.read.parquet(f"{out_dir}/typed")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine")
