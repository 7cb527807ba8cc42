"""A keyed table that keeps the latest version of each key, merged
incrementally.

Rows are grouped into buckets of consecutive key values (``bucket_width``
keys each). Keys such as exporter line numbers grow with time, so new lines
and corrections of recent ones fall in the newest buckets. A merge touches
only the buckets its incoming rows fall in: it reads their current files,
unions the incoming rows, keeps one row per key with ``latest_per_key`` (an
order-independent reduction, combined map-side so a heavily repeated key
cannot overload one task) and writes the result as a new version of just
those buckets, range-partitioned so each task writes one or two buckets. A
small manifest table records, per merge, the version written for each
touched bucket; readers take each bucket's newest recorded version. A merge that stops before its manifest
rows are written leaves the table as it was, and because the reduction is
associative and commutative, merging the same input again, or merging slices
in any order, gives the same table. The cost of a merge grows with the
buckets it touches, not with the size of the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.operators.versions import latest_per_key

MANIFEST = "_manifest"
BUCKET = "key_bucket"


def _manifest(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{target}/{MANIFEST}")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _current_versions(spark: SparkSession, target: str) -> dict[int, tuple[int, str]]:
    """Each bucket's newest committed version and its folder (one row per bucket)."""
    log = _manifest(spark, target)
    if log is None:
        return {}
    rows = log.groupBy("bucket").agg(F.max(F.struct("version", "folder")).alias("newest")).collect()
    return {r.bucket: tuple(r.newest) for r in rows}


def _bucket_path(target: str, folder: str, bucket: int) -> str:
    return f"{target}/{folder}/{BUCKET}={bucket}"


def read_latest(spark: SparkSession, target: str, schema=None) -> DataFrame | None:
    """The table as of its newest committed merge, or None if empty."""
    current = _current_versions(spark, target)
    if not current:
        return None
    paths = [_bucket_path(target, folder, b) for b, (_, folder) in sorted(current.items())]
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def merge_latest(
    spark: SparkSession,
    incoming: DataFrame,
    target: str,
    key: str,
    order_cols: Sequence[str],
    bucket_width: int = 1_000_000,
) -> DataFrame:
    """Merge ``incoming`` into the keyed table at ``target`` (an integer key)
    and return the table after the merge. ``bucket_width`` is fixed when the
    table is created; rows with a null key share one bucket. Each merge writes a
    folder of its own name, so one that stopped half-way is never in the way."""

    def bucket(df: DataFrame) -> DataFrame:
        return df.withColumn(
            BUCKET, F.coalesce(F.floor(F.col(key) / bucket_width), F.lit(-1)).cast("long")
        )

    keyed = bucket(incoming)
    touched = sorted(r[0] for r in keyed.select(BUCKET).distinct().collect())
    current = _current_versions(spark, target)
    if not touched:
        return read_latest(spark, target, incoming.schema) if current else spark.createDataFrame([], incoming.schema)
    merged = keyed
    old = [_bucket_path(target, current[b][1], b) for b in touched if b in current]
    if old:
        merged = bucket(spark.read.schema(incoming.schema).parquet(*old)).unionByName(keyed)
    version = max([0, *(v for v, _ in current.values())]) + 1
    folder = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
    latest = latest_per_key(merged, key, order_cols)
    (
        latest.repartitionByRange(BUCKET, key)
        .write.partitionBy(BUCKET)
        .parquet(f"{target}/{folder}")
    )
    spark.createDataFrame(
        [(b, version, folder) for b in touched], "bucket bigint, version int, folder string"
    ).coalesce(1).write.mode("append").parquet(f"{target}/{MANIFEST}")
    return read_latest(spark, target, incoming.schema)
