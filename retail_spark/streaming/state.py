"""Starting stateful streaming queries with a chosen number of state
partitions."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_with_state_partitions(writer, spark: SparkSession, partitions: int) -> StreamingQuery:
    """Start a streaming query whose stateful operators use ``partitions``
    state partitions. A query takes that number from
    ``spark.sql.shuffle.partitions`` when it first starts and keeps it in its
    checkpoint, so the setting is applied for the start only and restored."""
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)
