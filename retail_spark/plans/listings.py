"""Jobs over the scraped product-listing file.

The file's row order is its ``line_no`` column. Missing means null, or NaN
in the float columns ``rating`` and ``discount``; empty text and ``N/A`` are
values. Each job takes the Spark session and the folder holding the
``listings`` table.

The ``*_SQL`` constants state the same results in plain SQL over a view named
``listings``; the tests run them on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from retail_spark.functions.missing import is_missing, nan_to_null
from retail_spark.operators.cleaning import (
    LISTING_FILLS,
    SALE_LABELS,
    clean_listings,
    dedupe_first,
    drop_column,
    drop_null_rows,
    fill_constants,
    fill_median,
    fill_median_approx,
    sale_band,
)
from retail_spark.operators.ordering import forward_fill, head, row_ordinal, tail
from retail_spark.operators.profiling import missing_counts_after, null_mask
from retail_spark.session import new_output_dir
from retail_spark.sources.csv import read_csv_with_schema, write_csv_ordered
from retail_spark.sources.csv_positions import read_csv_numbered
from retail_spark.sources.tables import read_table

TABLE = "listings"
ORDER = "line_no"

# Schema of the cleaned listing file as written and read back.
CLEAN_SCHEMA = StructType(
    [
        StructField("row_index", LongType()),
        StructField("line_no", LongType()),
        StructField("product_id", LongType()),
        StructField("title", StringType()),
        StructField("rating", DoubleType()),
        StructField("ratings_count", LongType()),
        StructField("discount", DoubleType()),
        StructField("seller_name", StringType()),
        StructField("seller_information", StringType()),
        StructField("variations", StringType()),
        StructField("what_customers_said", StringType()),
        StructField("sale", StringType()),
    ]
)

_DATA_COLS = (
    "product_id, title, rating, ratings_count, discount, seller_name, "
    "seller_information, variations, what_customers_said"
)


def _listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def numbered_listings(spark: SparkSession, path: str) -> DataFrame:
    """Listing files without a line number, each row with its position over all
    files in name order (``row_index``), which the clean-up can order by.
    NaN and empty text are missing; text such as ``N/A`` stays."""
    schema = StructType([f for f in CLEAN_SCHEMA if f.name not in ("row_index", ORDER, "sale")])
    rows = nan_to_null(read_csv_numbered(spark, path, schema))
    return rows.withColumns({f.name: F.nullif(F.col(f.name), F.lit("")) for f in schema if isinstance(f.dataType, StringType)})


# --- the clean-up job ----------------------------------------------------------


def cleaned_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned listings (fills, forward fill, first-copy dedupe, sale
    band), with each kept row's 0-based position in the input."""
    cleaned = clean_listings(_listings(spark, base_dir), order_col=ORDER)
    return cleaned.select(*CLEAN_SCHEMA.fieldNames())


def listings_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the listing file and write it as a CSV folder with a header,
    ``row_index`` first, rows in file order. Returns the written CSV read
    back with its schema, so the result is what a consumer of the file sees.
    """
    out = new_output_dir(spark, "listings_clean")
    write_csv_ordered(cleaned_listings(spark, base_dir), out, "row_index")
    return read_csv_with_schema(spark, out, CLEAN_SCHEMA)


_CLEAN_CTE = (
    "WITH filled AS (SELECT row_number() OVER (ORDER BY line_no) - 1 AS row_index, line_no, "
    "product_id, title, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, "
    "ratings_count, CASE WHEN discount IS NULL OR isnan(discount) THEN 0.0 ELSE discount END "
    "AS discount, coalesce(seller_name, 'Unknown Seller') AS seller_name, "
    "coalesce(seller_information, 'No Information') AS seller_information, "
    "last_value(variations IGNORE NULLS) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED "
    "PRECEDING AND CURRENT ROW) AS variations, what_customers_said FROM listings), "
    f"kept AS (SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY {_DATA_COLS} "
    "ORDER BY line_no) = 1) "
)

LISTINGS_CLEAN_SQL = _CLEAN_CTE + (
    "SELECT *, CASE WHEN discount > -1 AND discount <= 0 THEN 'No Sale' "
    "WHEN discount > 0 AND discount <= 20 THEN 'Limited Offer' "
    "WHEN discount > 20 AND discount <= 50 THEN 'Special Offer' "
    "WHEN discount > 50 AND discount <= 100 THEN 'Mega Sale' END AS sale FROM kept"
)


def listings_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before and after the clean-up's deduplication, and the column
    count of the listing file."""
    df = _listings(spark, base_dir)
    after = clean_listings(df, order_col=ORDER).select(F.count(F.lit(1))).scalar()
    return df.agg(F.count(F.lit(1)).alias("row_count_before")).select(
        "row_count_before",
        after.alias("row_count_after"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


LISTINGS_SHAPE_SQL = _CLEAN_CTE + (
    "SELECT (SELECT count(*) FROM listings) AS row_count_before, "
    "(SELECT count(*) FROM kept) AS row_count_after, CAST(10 AS INTEGER) AS column_count"
)


# The column the clean-up carries down the file.
FORWARD_FILLED = "variations"


def listings_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column: position, type, missing count, and missing count after
    the clean-up's fills (before any row is removed).

    Computed without running the fills: constant fills leave no gaps, and
    after the forward fill the only gaps are the rows before the first known
    value, counted against that row's position (a scalar subquery). One pass
    over the table instead of a materialised, re-shuffled copy.
    """
    df = _listings(spark, base_dir)
    first_known = df.where(F.col(FORWARD_FILLED).isNotNull()).select(F.min(ORDER)).scalar()
    before_first = F.coalesce(F.col(ORDER) < first_known, F.lit(True))
    after = {c: F.lit(0).cast("long") for c in LISTING_FILLS}
    after[FORWARD_FILLED] = F.count(F.when(F.col(FORWARD_FILLED).isNull() & before_first, 1))
    return missing_counts_after(df, after)


# --- inspection ----------------------------------------------------------------


def listings_head(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in file order, exactly as stored."""
    return head(_listings(spark, base_dir), ORDER, n)


LISTINGS_HEAD_SQL = "SELECT * FROM listings ORDER BY line_no LIMIT 5"


def listings_tail(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The last ``n`` rows, in file order."""
    return tail(_listings(spark, base_dir), ORDER, n)


LISTINGS_TAIL_SQL = (
    "SELECT * FROM (SELECT * FROM listings ORDER BY line_no DESC LIMIT 5) ORDER BY line_no"
)


def listings_null_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every row and column, whether the value is missing."""
    return null_mask(_listings(spark, base_dir), [ORDER])


LISTINGS_NULL_MASK_SQL = (
    "SELECT line_no, product_id IS NULL AS product_id, title IS NULL AS title, "
    "(rating IS NULL OR isnan(rating)) AS rating, ratings_count IS NULL AS ratings_count, "
    "(discount IS NULL OR isnan(discount)) AS discount, seller_name IS NULL AS seller_name, "
    "seller_information IS NULL AS seller_information, variations IS NULL AS variations, "
    "what_customers_said IS NULL AS what_customers_said FROM listings"
)


def listings_row_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's 0-based position in file order."""
    return row_ordinal(_listings(spark, base_dir).select(ORDER), ORDER, "row_index")


LISTINGS_ROW_ORDINAL_SQL = (
    "SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS row_index FROM listings"
)


# --- fills -----------------------------------------------------------------------


def listings_fill_constants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing discount to 0, seller name and information to placeholders."""
    return fill_constants(_listings(spark, base_dir), LISTING_FILLS)


LISTINGS_FILL_CONSTANTS_SQL = (
    "SELECT line_no, product_id, title, rating, ratings_count, "
    "CASE WHEN discount IS NULL OR isnan(discount) THEN 0.0 ELSE discount END AS discount, "
    "coalesce(seller_name, 'Unknown Seller') AS seller_name, "
    "coalesce(seller_information, 'No Information') AS seller_information, "
    "variations, what_customers_said FROM listings"
)


def listings_forward_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """``variations`` carried down over missing rows, in file order."""
    return forward_fill(
        _listings(spark, base_dir).select(ORDER, "variations"), [ORDER], ["variations"]
    )


LISTINGS_FORWARD_FILL_SQL = (
    "SELECT line_no, last_value(variations IGNORE NULLS) OVER (ORDER BY line_no "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS variations FROM listings"
)


def listings_fill_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing rating and discount filled with each column's exact median."""
    df = _listings(spark, base_dir).select(ORDER, "rating", "discount")
    return fill_median(df, ["rating", "discount"])


LISTINGS_FILL_MEDIAN_SQL = (
    "WITH m AS (SELECT median(rating) FILTER (WHERE NOT isnan(rating)) AS mr, "
    "median(discount) FILTER (WHERE NOT isnan(discount)) AS md FROM listings) "
    "SELECT line_no, CASE WHEN rating IS NULL OR isnan(rating) THEN mr ELSE rating END AS rating, "
    "CASE WHEN discount IS NULL OR isnan(discount) THEN md ELSE discount END AS discount "
    "FROM listings, m"
)


def listings_fill_median_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing rating and discount filled with a one-pass approximate median."""
    df = _listings(spark, base_dir).select(ORDER, "rating", "discount")
    return fill_median_approx(df, ["rating", "discount"])


# --- filters, projections, dedupe -------------------------------------------------------


def listings_drop_null_rows(
    spark: SparkSession, base_dir: str, columns: list[str] | None = None
) -> DataFrame:
    """Rows with no missing value in ``columns`` (default all)."""
    return drop_null_rows(_listings(spark, base_dir), columns)


LISTINGS_DROP_NULL_ROWS_SQL = (
    "SELECT * FROM listings WHERE line_no IS NOT NULL AND product_id IS NOT NULL "
    "AND title IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) "
    "AND ratings_count IS NOT NULL AND discount IS NOT NULL AND NOT isnan(discount) "
    "AND seller_name IS NOT NULL AND seller_information IS NOT NULL "
    "AND variations IS NOT NULL AND what_customers_said IS NOT NULL"
)


def listings_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first copy, in file order, of every distinct row (line_no aside)."""
    return dedupe_first(_listings(spark, base_dir), [ORDER])


LISTINGS_DEDUPE_SQL = (
    f"SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY {_DATA_COLS} "
    "ORDER BY line_no) = 1"
)


def listings_sale_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's discount (NaN as null) and its sale band."""
    df = nan_to_null(_listings(spark, base_dir).select(ORDER, "discount"))
    return df.withColumn("sale", sale_band("discount"))


LISTINGS_SALE_BINS_SQL = (
    "SELECT line_no, d AS discount, CASE WHEN d > -1 AND d <= 0 THEN 'No Sale' "
    "WHEN d > 0 AND d <= 20 THEN 'Limited Offer' WHEN d > 20 AND d <= 50 THEN 'Special Offer' "
    "WHEN d > 50 AND d <= 100 THEN 'Mega Sale' END AS sale "
    "FROM (SELECT line_no, CASE WHEN isnan(discount) THEN NULL ELSE discount END AS d "
    "FROM listings)"
)


def listings_top_rated(
    spark: SparkSession,
    base_dir: str,
    min_rating: float = 4.5,
    min_ratings_count: int = 100,
) -> DataFrame:
    """Rows rated at least ``min_rating`` with more than ``min_ratings_count``
    ratings. NaN ratings fail (Spark orders NaN above every number)."""
    df = _listings(spark, base_dir)
    return df.where(
        ~is_missing(df, "rating")
        & (F.col("rating") >= min_rating)
        & (F.col("ratings_count") > min_ratings_count)
    )


LISTINGS_TOP_RATED_SQL = (
    "SELECT * FROM listings WHERE NOT isnan(rating) AND rating >= 4.5 AND ratings_count > 100"
)


def listings_product_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product id, title and rating of every row."""
    return _listings(spark, base_dir).select(ORDER, "product_id", "title", "rating")


LISTINGS_PRODUCT_TITLES_SQL = "SELECT line_no, product_id, title, rating FROM listings"


def listings_without_reviews(
    spark: SparkSession, base_dir: str, column: str = "what_customers_said"
) -> DataFrame:
    """The listing file without ``column``; an unknown name is an error."""
    return drop_column(_listings(spark, base_dir), column)


LISTINGS_WITHOUT_REVIEWS_SQL = (
    "SELECT line_no, product_id, title, rating, ratings_count, discount, seller_name, "
    "seller_information, variations FROM listings"
)


def listings_seller_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seller of the cleaned listing file (missing sellers become
    'Unknown Seller'): listings, mean rating over present ratings, and how
    many listings fall in each sale band. One aggregation over the cleaned
    rows, the bands counted with conditional sums."""
    cleaned = cleaned_listings(spark, base_dir)
    band_counts = [
        F.count(F.when(F.col("sale") == label, 1)).alias(label.lower().replace(" ", "_"))
        for label in SALE_LABELS
    ]
    return cleaned.groupBy("seller_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("rating").alias("avg_rating"),
        *band_counts,
        F.count(F.when(F.col("sale").isNull(), 1)).alias("no_band"),
    )


LISTINGS_SELLER_SUMMARY_SQL = _CLEAN_CTE + (
    ", banded AS (SELECT *, CASE WHEN discount > -1 AND discount <= 0 THEN 'No Sale' "
    "WHEN discount > 0 AND discount <= 20 THEN 'Limited Offer' "
    "WHEN discount > 20 AND discount <= 50 THEN 'Special Offer' "
    "WHEN discount > 50 AND discount <= 100 THEN 'Mega Sale' END AS sale FROM kept) "
    "SELECT seller_name, count(*) AS listings, avg(rating) AS avg_rating, "
    "count(CASE WHEN sale = 'No Sale' THEN 1 END) AS no_sale, "
    "count(CASE WHEN sale = 'Limited Offer' THEN 1 END) AS limited_offer, "
    "count(CASE WHEN sale = 'Special Offer' THEN 1 END) AS special_offer, "
    "count(CASE WHEN sale = 'Mega Sale' THEN 1 END) AS mega_sale, "
    "count(CASE WHEN sale IS NULL THEN 1 END) AS no_band FROM banded GROUP BY seller_name"
)
