"""A left outer join that stays balanced when the right side is skewed.

Adaptive execution splits a skewed partition only on a side whose rows may
be duplicated across tasks: both sides of an inner join, but only the left
side of a left outer join. When one key holds a large share of the right
side (a customer placing a third of all orders), ``left.join(right, "left")``
would put all of that key's right rows in one task. The same result is the
inner join (splittable on either side) plus the left rows without a match,
found by an anti-join against the right side's distinct keys, which are
reduced map-side before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_skew_safe(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_cols: Sequence[str],
    right_cols: Sequence[tuple[str, str]],
) -> DataFrame:
    """Rows of ``left`` with each matching ``right`` row (equal keys), plus
    one row per unmatched ``left`` row with the right columns null.

    ``left_cols`` are taken from ``left``; ``right_cols`` are (column of
    ``right``, output name) pairs.
    """
    lt, rt = left.alias("_l"), right.alias("_r")
    right_out: list[Column] = [F.col(f"_r.{c}").alias(n) for c, n in right_cols]
    matched = lt.join(rt, F.col(f"_l.{left_key}") == F.col(f"_r.{right_key}")).select(
        *[F.col(f"_l.{c}").alias(c) for c in left_cols], *right_out
    )
    present = right.select(F.col(right_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    types = dict(right.dtypes)
    unmatched = left.join(present, left[left_key] == present["_k"], "left_anti").select(
        *[F.col(c) for c in left_cols],
        *[F.lit(None).cast(types[c]).alias(n) for c, n in right_cols],
    )
    return matched.unionByName(unmatched)
