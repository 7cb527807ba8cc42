"""Typing of the flat order-line export.

The export stores dates as month/day/year text. Loading parses both dates
into real dates and keeps every other value exactly as it came, so a typed
table has the same rows (repeats included) as the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from retail_spark.functions.dates import parse_mdy_date

DATE_COLUMNS = ("order_date", "ship_date")

# The typed order-line table, in export column order.
ORDER_LINE_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("order_id", StringType()),
        StructField("order_date", DateType()),
        StructField("ship_date", DateType()),
        StructField("ship_mode", StringType()),
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("segment", StringType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("postal_code", IntegerType()),
        StructField("region", StringType()),
        StructField("product_id", StringType()),
        StructField("category", StringType()),
        StructField("sub_category", StringType()),
        StructField("product_name", StringType()),
        StructField("sales", DoubleType()),
        StructField("quantity", IntegerType()),
        StructField("discount", DoubleType()),
        StructField("profit", DoubleType()),
        StructField("ingested_at", TimestampType()),
    ]
)
ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINE_SCHEMA.fields]

# The export as delivered: the same columns with both dates as text.
RAW_ORDER_LINE_SCHEMA = StructType(
    [
        StructField(f.name, StringType() if f.name in DATE_COLUMNS else f.dataType)
        for f in ORDER_LINE_SCHEMA.fields
    ]
)


def type_order_lines(raw: DataFrame) -> DataFrame:
    """Parse both date columns; keep every other column and every row."""
    return raw.select(
        *[
            parse_mdy_date(c).alias(c) if c in DATE_COLUMNS else F.col(c)
            for c in ORDER_LINE_COLUMNS
        ]
    )


def line_problems(raw: DataFrame):
    """Why a raw line cannot be loaded, as a list of reasons (empty if none):
    an unreadable order date, a present but unreadable ship date, or a
    missing sales or quantity."""
    reasons = [
        (parse_mdy_date("order_date").isNull(), "bad order_date"),
        (F.col("ship_date").isNotNull() & parse_mdy_date("ship_date").isNull(), "bad ship_date"),
        (F.col("sales").isNull(), "missing sales"),
        (F.col("quantity").isNull(), "missing quantity"),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(text)) for cond, text in reasons]))


def bad_date_lines(raw: DataFrame) -> DataFrame:
    """Lines whose order date is missing or unreadable, or whose ship date is
    present but unreadable; raw texts and a flag per date."""
    bad_order = parse_mdy_date("order_date").isNull()
    bad_ship = F.col("ship_date").isNotNull() & parse_mdy_date("ship_date").isNull()
    return raw.where(bad_order | bad_ship).select(
        "row_id",
        "order_id",
        "order_date",
        "ship_date",
        bad_order.alias("bad_order_date"),
        bad_ship.alias("bad_ship_date"),
        "ingested_at",
    )
