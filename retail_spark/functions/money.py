"""Exact money arithmetic.

Order-line amounts are doubles holding at most four decimals. Summing them as
doubles makes totals depend on row order, which changes with partitioning, so
sums are taken over decimals and rounded half away from zero at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def exact_sum(col: str | Column, scale: int = 4) -> Column:
    """Exact sum of a double column holding at most ``scale`` decimals.

    Each value is cast to a decimal of that scale (which recovers the written
    decimal exactly) and the decimals are summed. Null, NaN and infinity are no
    amounts and are skipped; a group with no value gives null. An amount too
    large for 28 digits fails the query instead of being left out.
    """
    c = F.col(col) if isinstance(col, str) else col
    amount = c.try_cast(DecimalType(28, scale))
    too_large = F.raise_error(F.concat(F.lit("amount too large to sum exactly: "), c.cast("string")))
    return F.sum(F.when(F.abs(c) < float("inf"), F.coalesce(amount, too_large.cast(DecimalType(28, scale)))))


def round_half_up(col: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(col, places)
