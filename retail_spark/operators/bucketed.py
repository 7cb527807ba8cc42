"""Lasting keyed tables that take checked inserts without being rewritten or shuffled.

A table lies in a fixed number of buckets by its key. To find out which keys
of an insert it already holds, only the inserted rows are dealt out to those
buckets; stored rows are read where they lie, and only their key column. New rows are added as further files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_spark.operators.constraints import TableSpec
from retail_spark.session import checkpointed

BUCKETS = 16


def open_bucketed(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = BUCKETS) -> str:
    """The name of the keyed table at ``path``, which is created if there is none.

    ``buckets`` belongs to the files, so every run has to give the same number.
    """
    name = f"keyed_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{place}'")
    return name


def append_rows(rows: DataFrame, table: str, key: str, buckets: int = BUCKETS) -> None:
    """Add rows to a keyed table, one file for each bucket they fall into."""
    spark = rows.sparkSession
    rows.repartition(buckets, key).select(spark.table(table).columns).write.insertInto(table)


def held_keys(rows: DataFrame, table: str, key: str) -> DataFrame:
    """The distinct keys of ``rows`` that the table holds already."""
    stored = rows.sparkSession.table(table).select(key)
    return rows.select(key).distinct().join(stored, key, "left_semi")


def _any(conditions: list[Column]) -> Column:
    return F.coalesce(F.greatest(F.lit(False), F.lit(False), *(F.coalesce(c, F.lit(False)) for c in conditions)))


def insert_checked(spark: SparkSession, table: str, spec: TableSpec, inserts: DataFrame, parents: Mapping[str, DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Insert rows one by one, as far as each keeps the rules of its table.

    Rows apply by batch, then by their other columns (null lowest). Each is stored if it breaks no
    rule; ``parents`` holds the tables that it may refer to. Which row of an id comes first is settled for all
    ids at once, by the least row that breaks no other rule.

    Returns one row per insert with ``accepted`` and ``violations``: of ``primary key`` (the id is
    stored by then), ``not null``, ``length``, ``check`` and ``foreign key`` those broken.
    """
    order = [spec.batch_col, *(c for c in inserts.columns if c != spec.batch_col)]
    known = F.lit(True)
    rows = inserts
    for i, ref in enumerate(spec.references):
        found = parents[ref.parent].select(F.col(ref.parent_key).alias(f"_parent{i}")).distinct()
        rows = rows.join(found, F.col(ref.column) == F.col(f"_parent{i}"), "left")
        known &= F.col(ref.column).isNull() | F.col(f"_parent{i}").isNotNull()
    rules = {
        "not null": _any([F.col(c.name).isNull() for c in spec.columns if c.required]),
        "length": _any([F.length(c.name) > c.max_length for c in spec.columns if c.max_length]),
        "check": _any([~check.test(F.col(check.column)) for check in spec.checks]),
        "foreign key": ~known,
    }
    broken = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in rules.items())))
    # Equal rows are told apart by a number that the checkpoint fixes.
    rows = checkpointed(rows.select(*inserts.columns, broken.alias("_broken"), F.monotonically_increasing_id().alias("_n")))
    place = F.struct(*order, "_n")
    first = rows.where(F.size("_broken") == 0).groupBy(F.col(spec.key).alias("_key")).agg(F.min(place).alias("_first"))
    held = held_keys(rows, table, spec.key).select(F.col(spec.key).alias("_held"))
    taken = F.col("_held").isNotNull() | F.coalesce(place > F.col("_first"), F.lit(False))
    violations = F.concat(F.when(taken, F.array(F.lit("primary key"))).otherwise(F.array().cast("array<string>")), "_broken")
    judged = rows.join(first, F.col(spec.key) == F.col("_key"), "left").join(held, F.col(spec.key) == F.col("_held"), "left")
    judged = judged.select(*inserts.columns, (F.size(violations) == 0).alias("accepted"), violations.alias("violations"))
    # Judged once, before the table changes.
    judged = checkpointed(judged)
    append_rows(judged.where("accepted"), table, spec.key, buckets)
    return judged
