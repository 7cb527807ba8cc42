"""Revenue per order month that follows corrections while order lines stream in.

A line id may come again with other amounts, or another order date. The stream keeps the current
version of every id as state. When a newer version arrives, the old one is taken
out of its month and the new one added to its own. Lines that are sent again or come
after their correction change nothing.

State is kept in blocks of consecutive ids, so one read and one write of state serve
thousands of lines, and a batch touches only the blocks that its ids fall into. Months are summed as exact
decimals. Each batch writes the complete table of months on top of the
batch before it; one that is run again after a stop starts from the same state and
writes the same table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from retail_spark.functions.dates import parse_mdy_date
from retail_spark.functions.money import exact_sum, round_half_up
from retail_spark.streaming.ingest import order_line_stream

BLOCK_IDS = 4096
STATE_PARTITIONS = 8
NEWEST_LAST = ["ingested_at", "sales", "profit", "order_id", "order_day"]
"""What decides which version of a line is current; null is lowest."""
_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class CurrentLines(StatefulProcessor):
    """Holds the current version of each line of a block; returns what enters and leaves the sums."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._lines = handle.getValueState("lines", "lines binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(rows).drop(columns="block").assign(held=False)
        if self._lines.exists():
            held = pa.ipc.open_stream(self._lines.get()[0]).read_pandas().assign(held=True)
            # Of equal versions the last one stays, which is the one held.
            arrived = pd.concat([arrived, held], ignore_index=True)
        arrived = arrived.sort_values(NEWEST_LAST, na_position="first", kind="stable", ignore_index=True)
        current = ~arrived.duplicated("row_id", keep="last")
        table = pa.Table.from_pandas(arrived[current].drop(columns="held"), preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        self._lines.update((sink.getvalue().to_pybytes(),))
        changed = arrived[current != arrived["held"]]
        yield pd.DataFrame({"order_day": changed["order_day"], "sales": changed["sales"], "sign": 1 - 2 * changed["held"].astype("int32")})

    def close(self) -> None:
        pass


def _add_to_months(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date(F.col("order_day").cast("int"))
        sales = F.col("sales") * F.col("sign")
        months = batch.where("order_day is not null").groupBy(F.year(day).alias("year"), F.month(day).alias("month"))
        months = months.agg(exact_sum(sales).alias("revenue"), F.sum(F.when(F.col("sales").isNotNull(), F.col("sign"))).alias("n_sales"), F.sum("sign").alias("line_count"))
        if batch_id:
            before = read_months(batch.sparkSession, f"{out_dir}/batch={batch_id - 1}").select(months.columns)
            months = before.union(months).groupBy("year", "month").agg(*(F.sum(c).cast(months.schema[c].dataType).alias(c) for c in months.columns[2:]))
        months.coalesce(1).write.parquet(f"{out_dir}/batch={batch_id}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    return write


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """The newest table of months below a folder of batches or attempts."""
    found = spark.read.parquet(path)
    for part in ("batch", "attempt"):
        if part in found.columns:
            found = found.where(F.col(part) == F.lit(found.agg(F.max(part)).first()[0])).drop(part)
    return found


def corrected_monthly_revenue(spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None, state_partitions: int = STATE_PARTITIONS) -> DataFrame:
    """Process all order lines now in ``source_dir`` and return revenue and lines per order month.

    A later call with the same ``out_dir`` goes on where the last one stopped. Each ``row_id`` counts once,
    with its newest version; lines without an id or a readable order date don't count. ``revenue`` is
    null for a month without any sales value. ``state_partitions`` is fixed when the stream first starts.
    """
    # A session of its own keeps the stream's settings from other queries.
    own = spark.newSession()
    own.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    own.conf.set("spark.sql.streaming.stateStore.providerClass", _STORE)
    own.conf.set("spark.sql.shuffle.partitions", state_partitions)
    lines = order_line_stream(own, source_dir, files_per_batch).where("row_id is not null").select(
        F.floor(F.col("row_id") / BLOCK_IDS).alias("block"),
        "row_id",
        F.coalesce(F.unix_micros("ingested_at"), F.lit(-(1 << 62))).alias("ingested_at"),
        "sales",
        "profit",
        "order_id",
        F.unix_date(parse_mdy_date("order_date")).cast("double").alias("order_day"),
    )
    changes = lines.groupBy("block").transformWithStateInPandas(CurrentLines(), "order_day double, sales double, sign int", "Update", "None")
    writer = changes.writeStream.outputMode("update").foreachBatch(_add_to_months(f"{out_dir}/months"))
    writer.option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    months = read_months(spark, f"{out_dir}/months").where("line_count > 0")
    revenue = F.when(F.col("n_sales") > 0, round_half_up(F.coalesce("revenue", F.lit(0)), 2).cast("double"))
    return months.select("year", "month", revenue.alias("revenue"), "line_count")
