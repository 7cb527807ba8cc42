"""Missing-value tests that treat floating-point NaN like null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def is_missing(df: DataFrame, name: str) -> Column:
    """True where ``name`` is null, or NaN for a float column."""
    c = F.col(name)
    if _is_float(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in the float columns named (default: all floats)."""
    targets = [n for n in (names or df.columns) if _is_float(df, n)]
    if not targets:
        return df
    return df.withColumns(
        {n: F.when(~F.isnan(F.col(n)), F.col(n)) for n in targets}
    )
