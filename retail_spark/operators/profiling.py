"""Profiling: shapes, schemas, missing-value masks and counts, key audits.

Counts for every column come from a single aggregate pass, and per-column
results are laid out as rows with ``stack`` rather than by looping over
columns with one job each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from retail_spark.functions.missing import is_missing


def null_mask(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Same rows, every non-key column replaced by ``true`` where missing
    (null, or NaN in a float column)."""
    return df.select(
        *[F.col(k) for k in key_cols],
        *[is_missing(df, c).alias(c) for c in df.columns if c not in key_cols],
    )


def _rows_per_column(values: Mapping[str, Sequence[Column]], names: Sequence[str]):
    """Build a stack() that turns per-column aggregate values into rows."""
    parts = []
    for i, (col_name, exprs) in enumerate(values.items()):
        parts.append(F.lit(i + 1))
        parts.append(F.lit(col_name))
        parts.extend(exprs)
    return F.stack(F.lit(len(values)), *parts).alias("position", "column_name", *names)


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark SQL type name and
    nullability."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def missing_counts_after(
    df: DataFrame, after_counts: Mapping[str, Column]
) -> DataFrame:
    """Like ``missing_counts`` with filled_null_count given, per column, by
    an aggregate expression over ``df`` itself (columns not named keep their
    null_count). One pass over the table, no copy of it."""
    names = df.columns
    aggs = [F.count(F.when(is_missing(df, c), 1)).alias(f"_b{i}") for i, c in enumerate(names)]
    aggs += [
        (after_counts[c] if c in after_counts else F.count(F.when(is_missing(df, c), 1))).alias(
            f"_a{i}"
        )
        for i, c in enumerate(names)
    ]
    values = {
        c: [
            F.lit(df.schema[c].dataType.simpleString()),
            F.col(f"_b{i}"),
            F.col(f"_a{i}").cast("long"),
        ]
        for i, c in enumerate(names)
    }
    return (
        df.agg(*aggs)
        .select(_rows_per_column(values, ["data_type", "null_count", "filled_null_count"]))
        .withColumn("position", F.col("position").cast("int"))
    )


def missing_counts(df: DataFrame, after: DataFrame | None = None) -> DataFrame:
    """One row per column of ``df``: position, column_name, data_type and
    null_count (null, or NaN in floats). When ``after`` (the same table after
    a transformation) is given, adds filled_null_count, the same count there.
    Each table is read once; the two small per-column tables join on name."""
    names = df.columns
    before = df.agg(
        *[F.count(F.when(is_missing(df, c), 1)).alias(f"_b{i}") for i, c in enumerate(names)]
    )
    values = {
        c: [F.lit(df.schema[c].dataType.simpleString()), F.col(f"_b{i}")]
        for i, c in enumerate(names)
    }
    out = before.select(_rows_per_column(values, ["data_type", "null_count"])).withColumn(
        "position", F.col("position").cast("int")
    )
    if after is None:
        return out
    after_counts = after.agg(
        *[F.count(F.when(is_missing(after, c), 1)).alias(f"_a{i}") for i, c in enumerate(names)]
    )
    after_rows = after_counts.select(
        _rows_per_column(
            {c: [F.col(f"_a{i}")] for i, c in enumerate(names)}, ["filled_null_count"]
        )
    ).drop("position")
    return out.join(after_rows, "column_name").select(
        "position", "column_name", "data_type", "null_count", "filled_null_count"
    )


def null_and_blank_counts(df: DataFrame) -> DataFrame:
    """One row per column: position, column_name, null_count (NaN is not
    null) and blank_count (text that is empty or only blanks; 0 for other
    types). One aggregate pass."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"_n{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count(F.when(F.trim(c) == "", 1)).alias(f"_e{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_e{i}"))
    counts = df.agg(*aggs)
    values = {f.name: [F.col(f"_n{i}"), F.col(f"_e{i}")] for i, f in enumerate(df.schema.fields)}
    return counts.select(_rows_per_column(values, ["null_count", "blank_count"])).withColumn(
        "position", F.col("position").cast("int")
    )


def duplicate_audit(df: DataFrame, key: str) -> DataFrame:
    """Total rows, distinct non-null keys and their difference (so a null key
    counts as a duplicate)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct(F.col(key)).alias("unique_rows")
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("unique_rows"))
