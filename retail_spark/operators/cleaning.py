"""Cleaning operators for a scraped listing file.

Every operator keeps the explicit order column (``line_no``) so order-based
steps (forward fill, keep-first deduplication, row index) are defined by data,
not by how Spark happened to split the file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_spark.functions.missing import is_missing, nan_to_null
from retail_spark.operators.ordering import forward_fill
from retail_spark.operators.quantiles import approx_median, exact_medians

# Fill values of the listing clean-up: discount 0, and placeholders for the
# seller fields.
LISTING_FILLS = {
    "discount": 0.0,
    "seller_name": "Unknown Seller",
    "seller_information": "No Information",
}

# Right-closed discount bands (lower edge excluded, upper edge included) and
# their labels; values outside every band get null.
SALE_EDGES = (-1.0, 0.0, 20.0, 50.0, 100.0)
SALE_LABELS = ("No Sale", "Limited Offer", "Special Offer", "Mega Sale")


def fill_constants(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace missing values (null, or NaN in float columns) by constants;
    a ``None`` constant leaves the gaps as null."""
    return df.withColumns(
        {
            c: F.when(is_missing(df, c), F.lit(v).cast(df.schema[c].dataType)).otherwise(
                F.col(c)
            )
            for c, v in fills.items()
        }
    )


def fill_median(
    df: DataFrame, cols: Sequence[str], num_blocks: int | None = None
) -> DataFrame:
    """Fill missing values of each column with that column's exact median.

    A column without any present value keeps its gaps as null.
    """
    return fill_constants(df, exact_medians(df, cols, num_blocks))


def fill_median_approx(
    df: DataFrame, cols: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Fill missing values with a one-pass approximate median per column
    (rank error at most ``n / accuracy``)."""
    medians = {c: approx_median(df, c, accuracy) for c in cols}
    return fill_constants(df, medians)


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows in which none of ``subset`` (default: all columns) is
    missing; NaN counts as missing in float columns, empty text does not."""
    cols = list(subset) if subset else df.columns
    keep = F.lit(True)
    for c in cols:
        keep = keep & ~is_missing(df, c)
    return df.where(keep)


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Drop a column; naming a column that does not exist is an error
    (Spark's own ``drop`` silently ignores unknown names)."""
    if name not in df.columns:
        raise ValueError(f"no column named {name!r}; columns are {df.columns}")
    return df.drop(name)


def dedupe_first(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Remove rows equal to an earlier row on every column but ``order_cols``.

    Null equals null and NaN equals NaN (Spark's grouping semantics). The
    kept row is the first copy: the smallest value of each order column, which
    all belong to the same row when they increase together. One shuffle on the
    data columns, with map-side combining, so a heavily repeated row is
    reduced before it is shuffled.
    """
    data_cols = [c for c in df.columns if c not in order_cols]
    kept = df.groupBy(*data_cols).agg(*[F.min(c).alias(c) for c in order_cols])
    return kept.select(*df.columns)


def labelled_bins(
    col: str | Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Label values with right-closed bins: ``labels[i]`` for
    ``edges[i] < value <= edges[i + 1]``; null outside every bin and for
    null. One CASE expression, evaluated in generated code (Spark's
    ``Bucketizer`` bins are left-closed, so it does not fit)."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need exactly one more edge than labels")
    c = F.col(col) if isinstance(col, str) else col
    band = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        band = F.when(cond, label) if band is None else band.when(cond, label)
    return band.otherwise(F.lit(None).cast("string"))


def sale_band(col: str | Column = "discount") -> Column:
    """Label a discount with its sale band (right-closed), null outside."""
    return labelled_bins(col, SALE_EDGES, SALE_LABELS)


def fill_listing_gaps(
    df: DataFrame,
    order_col: str = "line_no",
    index_col: str | None = None,
    num_blocks: int | None = None,
) -> DataFrame:
    """The gap fills of the listing clean-up, in order: NaN to null, constant
    fills, then ``variations`` carried down in ``order_col`` order. With
    ``index_col`` the 0-based file position is added in the same pass."""
    df = nan_to_null(df)
    df = fill_constants(df, LISTING_FILLS)
    return forward_fill(df, [order_col], ["variations"], num_blocks, index_col=index_col)


def clean_listings(
    df: DataFrame,
    order_col: str = "line_no",
    index_col: str = "row_index",
    sale_col: str = "sale",
    num_blocks: int | None = None,
) -> DataFrame:
    """The listing clean-up job.

    Adds ``index_col``, each input row's 0-based position in ``order_col``
    order, which survives deduplication. Fills run first, so they can make
    rows equal; then rows equal to an earlier one on every column but the
    index and order columns are removed; finally the discount band is added.
    The result does not depend on partitioning.
    """
    filled = fill_listing_gaps(df, order_col, index_col, num_blocks)
    kept = dedupe_first(filled, [index_col, order_col])
    return kept.withColumn(sale_col, sale_band("discount"))
