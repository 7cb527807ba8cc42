"""Dropping re-sent copies from the order-line stream.

A copy equals an earlier line in every column, arrival time included, so only
lines that arrived on the same day can be copies of each other. The output is
laid out by arrival day, and each micro-batch passes on its distinct lines that
the output does not hold yet, reading only the days that occur in the batch. No
state is kept and no line is dropped for being late.

A batch counts once its row is in the commit table. One that is run again after
a stop ignores what it wrote before and replaces it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from retail_spark.streaming.ingest import order_line_stream

DAY, ATTEMPT = "arrival_day", "attempt"


def _committed(spark: SparkSession, out_dir: str, lines: StructType, before: int | None = None) -> DataFrame | None:
    """The lines of committed batches, or of those before one, with their day."""
    try:
        log = spark.read.parquet(f"{out_dir}/commits")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    log = log if before is None else log.where(F.col("batch") < before)
    # Attempts at one batch hold the same lines, so any one of them will do.
    one = log.groupBy("batch").agg(F.max(ATTEMPT).alias(ATTEMPT))
    schema = StructType([*lines, StructField(ATTEMPT, StringType()), StructField(DAY, StringType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/lines").join(one, ATTEMPT, "left_semi").drop(ATTEMPT)


def _pass_on_new(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = batch.withColumn(DAY, F.date_format("ingested_at", "yyyy-MM-dd"))
        fresh = dated.distinct()
        earlier = _committed(spark, out_dir, batch.schema, before=batch_id)
        if earlier is not None:
            days = [r[0] for r in dated.select(DAY).distinct().collect()]
            held = earlier.where(F.col(DAY).isin([d for d in days if d]) | F.col(DAY).isNull())
            fresh = dated.subtract(held.select(dated.columns))
        attempt = uuid.uuid4().hex
        fresh.withColumn(ATTEMPT, F.lit(attempt)).write.mode("append").partitionBy(ATTEMPT, DAY).parquet(f"{out_dir}/lines")
        done = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch"), F.lit(attempt).alias(ATTEMPT))
        done.write.mode("append").parquet(f"{out_dir}/commits")

    return write


def start_dedup(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Start passing on each distinct line once to the table in ``out_dir``."""
    return (
        lines.writeStream.foreachBatch(_pass_on_new(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def dedup_order_lines(
    spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """De-duplicate everything now in ``source_dir`` and return the output."""
    lines = order_line_stream(spark, source_dir, files_per_batch)
    start_dedup(lines, out_dir, f"{out_dir}/_checkpoint").awaitTermination()
    passed = _committed(spark, out_dir, lines.schema)
    return spark.createDataFrame([], lines.schema) if passed is None else passed.select(lines.columns)
