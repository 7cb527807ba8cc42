"""Choosing one version of a repeated key.

Both operators reduce with an ordinary grouped ``max`` over a struct
that leads with the ordering fields. That is an associative, commutative
reduction: Spark combines map-side before the shuffle, so a key repeated on
a third of all rows costs one row per map task, and the result is the same
for any split or arrival order of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_batch(
    df: DataFrame, key: str, columns: Sequence[str], batch_col: str = "batch_id"
) -> DataFrame:
    """One row per ``key``: its row with the lowest ``batch_col``, as the key,
    the batch and ``columns``. Among rows that share key and batch, the greatest
    counts, comparing ``columns`` one after another, null lowest. Null keys are
    dropped. Only these columns are read and shuffled."""
    packed = F.struct((-F.col(batch_col)).alias("_age"), *columns)
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_r"))
        .select(key, (-F.col("_r._age")).alias(batch_col), *[F.col(f"_r.{c}").alias(c) for c in columns])
    )


def _nulls_lowest(col: str) -> list[Column]:
    """Sort fields that put null below every value, for max()."""
    return [F.col(col).isNotNull().alias(f"_has_{col}"), F.col(col).alias(f"_v_{col}")]


def latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that is greatest on ``order_cols`` (in
    that priority, null lowest). Rows still tied must be equal; the remaining
    columns break any tie so the result is deterministic."""
    rank_fields = [f for c in order_cols for f in _nulls_lowest(c)]
    rest = [c for c in df.columns if c != key]
    packed = F.struct(*rank_fields, *[F.col(c).alias(c) for c in rest])
    return (
        df.groupBy(key)
        .agg(F.max(packed).alias("_r"))
        .select(key, *[F.col(f"_r.{c}").alias(c) for c in rest])
        .select(*df.columns)
    )
