"""Revenue per order month, kept current while order lines stream in.

The grouping key is the order month, not the arrival time, so a line that
arrives a year after its order still updates its month: there is no
watermark and no line is dropped for being late. The state holds one row
per calendar month that has lines, which stays small. Sums are exact
decimals, rounded half away from zero to cents when written.

Each micro-batch writes the complete current table into a new folder under
its batch id. A batch replayed after a restart produces the same complete
table again, so nothing is ever overwritten or double counted: readers take
the newest batch, and any of its attempts.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retail_spark.functions.dates import parse_mdy_date
from retail_spark.functions.money import exact_sum, round_half_up
from retail_spark.streaming.ingest import order_line_stream
from retail_spark.streaming.state import start_with_state_partitions


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Exact revenue and line count per (year, month) of the order date."""
    d = parse_mdy_date("order_date")
    return (
        lines.withColumn("_d", d)
        .where(F.col("_d").isNotNull())
        .groupBy(F.year("_d").alias("year"), F.month("_d").alias("month"))
        .agg(exact_sum("sales").alias("revenue_exact"), F.count(F.lit(1)).alias("line_count"))
    )


def _publish(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        (
            batch.select(
                "year",
                "month",
                round_half_up(F.col("revenue_exact"), 2).cast("double").alias("revenue"),
                "line_count",
            )
            .coalesce(1)
            .write.parquet(f"{out_dir}/batch={batch_id}/attempt={attempt}")
        )

    return write


# The state holds one row per calendar month, so a few state partitions
# serve any data volume; more would only add per-batch overhead.
STATE_PARTITIONS = 4


def start_monthly_revenue(
    lines: DataFrame, out_dir: str, checkpoint_dir: str, state_partitions: int = STATE_PARTITIONS
) -> StreamingQuery:
    """Start the query. A stream fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when it first starts (and keeps it in
    its checkpoint), so the setting is applied for the start only."""
    writer = (
        monthly_totals(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(_publish(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    return start_with_state_partitions(writer, lines.sparkSession, state_partitions)


def read_monthly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete monthly table."""
    snapshots = spark.read.parquet(out_dir)
    newest = snapshots.agg(F.max(F.struct("batch", "attempt")).alias("n")).first()["n"]
    if newest is None:
        return snapshots.drop("batch", "attempt")
    return snapshots.where(
        (F.col("batch") == newest["batch"]) & (F.col("attempt") == newest["attempt"])
    ).drop("batch", "attempt")


def monthly_revenue_stream(
    spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Process everything now in ``source_dir`` and return the current table."""
    lines = order_line_stream(spark, source_dir, files_per_batch)
    start_monthly_revenue(lines, f"{out_dir}/months", f"{out_dir}/_checkpoint").awaitTermination()
    return read_monthly_revenue(spark, f"{out_dir}/months")
