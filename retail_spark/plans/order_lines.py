"""Reports and audits over the flat order-line export.

Each job takes the Spark session and the folder holding the ``order_lines``
table and returns a DataFrame. Money is summed exactly (see
``retail_spark.functions.money``) and rounded half away from zero, so totals
do not depend on partitioning. Ties in top-k reports break on the group key
ascending, so every limit has a total order.

The ``*_SQL`` constants state the same results in plain SQL over a view named
``order_lines``; the tests run them on DuckDB as an independent check.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark.functions.dates import parse_mdy_date
from retail_spark.functions.money import exact_sum, round_half_up
from retail_spark.functions.text import fold_key
from retail_spark.operators.curve_layout import read_on_curve, write_on_curve
from retail_spark.operators.loading import ORDER_LINE_COLUMNS, bad_date_lines, type_order_lines
from retail_spark.operators.snapshots import merge_latest
from retail_spark.operators.profiling import (
    duplicate_audit,
    null_and_blank_counts,
    schema_report,
)
from retail_spark.session import new_output_dir
from retail_spark.sources.tables import read_table

TABLE = "order_lines"

# Shared SQL fragments: month/day/year text to a date, and exact money sums.
_MDY_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN try_strptime(trim({c}), '%m/%d/%Y')::DATE END"
)
TYPED_LINES_SQL = (
    "SELECT row_id, order_id, {od} AS order_date, {sd} AS ship_date, ship_mode, "
    "customer_id, customer_name, segment, country, city, state, postal_code, region, "
    "product_id, category, sub_category, product_name, sales, quantity, discount, "
    "profit, ingested_at FROM order_lines"
).format(od=_MDY_SQL.format(c="order_date"), sd=_MDY_SQL.format(c="ship_date"))


def _money(col: str) -> F.Column:
    """Exact sum of a money column, rounded to cents, as double."""
    return round_half_up(exact_sum(col), 2).cast("double")


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def typed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order lines with both dates parsed (see ``type_order_lines``)."""
    return type_order_lines(_lines(spark, base_dir))


# --- load, shape and schema -------------------------------------------------


def order_lines_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the export into a typed Parquet table and return the table.

    Map-only: parse the dates and write, one output file per input split.
    """
    out = new_output_dir(spark, "order_lines_typed")
    typed_lines(spark, base_dir).write.parquet(out)
    return spark.read.parquet(out)


ORDER_LINES_LOAD_SQL = TYPED_LINES_SQL

# Columns the clustered copy is laid out for, after the order month.
CLUSTER_COLUMNS = ("ship_mode", "region", "category")


def order_lines_clustered_write(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the typed lines by order month, each month laid out so that filters on
    ship mode, region or category open few files, and return the table read back.
    Name a ``target`` folder to keep the table; ``read_on_curve`` reads it."""
    out = target or new_output_dir(spark, "order_lines_clustered")
    write_on_curve(typed_lines(spark, base_dir), out, "order_date", CLUSTER_COLUMNS, spread_cols=["row_id"])
    return read_on_curve(spark, out).select(*ORDER_LINE_COLUMNS)


ORDER_LINES_CLUSTERED_WRITE_SQL = TYPED_LINES_SQL

# Which version of a row id wins: latest arrival, then greatest sales, then
# greatest profit.
LATEST_ORDER = ("ingested_at", "sales", "profit")


def order_lines_upsert_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the typed lines into a table keyed by row_id where later
    arrivals replace earlier versions; return the merged table."""
    target = new_output_dir(spark, "order_lines_latest")
    return merge_latest(spark, typed_lines(spark, base_dir), target, "row_id", LATEST_ORDER)


# Ties on the ordering fields are broken on the remaining columns in table
# order, null lowest, as the merge does.
ORDER_LINES_UPSERT_LATEST_SQL = (
    f"SELECT * FROM ({TYPED_LINES_SQL}) QUALIFY row_number() OVER (PARTITION BY row_id "
    "ORDER BY ingested_at DESC NULLS LAST, sales DESC NULLS LAST, profit DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in ORDER_LINE_COLUMNS if c != "row_id")
    + ") = 1"
)


def order_lines_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of order lines, repeats included."""
    return _lines(spark, base_dir).agg(F.count(F.lit(1)).alias("rows_count"))


ORDER_LINES_ROW_COUNT_SQL = "SELECT count(*) AS rows_count FROM order_lines"


def order_lines_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name, type and nullability of each typed column. Every
    column of a loaded export may hold nulls."""
    return schema_report(typed_lines(spark, base_dir)).withColumn("nullable", F.lit(True))


def order_lines_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls and blank texts per column of the export, before loading."""
    return null_and_blank_counts(_lines(spark, base_dir))


def row_id_duplicate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total lines, distinct row ids and the surplus of lines over ids."""
    return duplicate_audit(_lines(spark, base_dir), "row_id")


ROW_ID_DUPLICATE_AUDIT_SQL = (
    "SELECT count(*) AS total_rows, count(DISTINCT row_id) AS unique_rows, "
    "count(*) - count(DISTINCT row_id) AS duplicate_rows FROM order_lines"
)


def order_lines_bad_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine lines whose order date or present ship date is unreadable."""
    return bad_date_lines(_lines(spark, base_dir))


ORDER_LINES_BAD_DATES_SQL = (
    "SELECT row_id, order_id, order_date, ship_date, bad_order_date, bad_ship_date, "
    "ingested_at FROM (SELECT *, ({od}) IS NULL AS bad_order_date, "
    "ship_date IS NOT NULL AND ({sd}) IS NULL AS bad_ship_date FROM order_lines) "
    "WHERE bad_order_date OR bad_ship_date"
).format(od=_MDY_SQL.format(c="order_date"), sd=_MDY_SQL.format(c="ship_date"))


# --- row selections ----------------------------------------------------------


def order_lines_preview(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` lines in arrival order (ingested_at, then row_id)."""
    return (
        _lines(spark, base_dir)
        .orderBy("ingested_at", "row_id")
        .limit(n)
        .select("order_id", "customer_id", "customer_name", "country", "profit")
    )


def order_lines_in_period(
    spark: SparkSession,
    base_dir: str,
    date_from: str = "2016-01-01",
    date_to: str = "2017-01-01",
) -> DataFrame:
    """Typed lines whose order date lies in [date_from, date_to]."""
    lo, hi = dt.date.fromisoformat(date_from), dt.date.fromisoformat(date_to)
    return typed_lines(spark, base_dir).where(F.col("order_date").between(lo, hi))


ORDER_LINES_IN_PERIOD_SQL = (
    f"SELECT * FROM ({TYPED_LINES_SQL}) "
    "WHERE order_date BETWEEN DATE '2016-01-01' AND DATE '2017-01-01'"
)


def first_class_lines(
    spark: SparkSession, base_dir: str, ship_mode: str = "First Class"
) -> DataFrame:
    """Lines shipped by ``ship_mode`` (exact match), with order id and date.
    The equality filter is pushed into the Parquet scan."""
    return (
        _lines(spark, base_dir)
        .where(F.col("ship_mode") == ship_mode)
        .select("order_id", parse_mdy_date("order_date").alias("order_date"), "ship_mode")
    )


FIRST_CLASS_LINES_SQL = (
    "SELECT order_id, {od} AS order_date, ship_mode FROM order_lines "
    "WHERE ship_mode = 'First Class'"
).format(od=_MDY_SQL.format(c="order_date"))


def negative_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed lines with negative sales (returns); null sales are not negative."""
    return typed_lines(spark, base_dir).where(F.col("sales") < 0)


NEGATIVE_SALES_LINES_SQL = f"SELECT * FROM ({TYPED_LINES_SQL}) WHERE sales < 0"


# --- grouped reports ---------------------------------------------------------


def category_line_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: line count and exact, unrounded sales total."""
    return _lines(spark, base_dir).groupBy("category").agg(
        F.count(F.lit(1)).alias("no_of_orders"),
        exact_sum("sales").cast("double").alias("sales"),
    )


CATEGORY_LINE_TOTALS_SQL = (
    "SELECT category, count(*) AS no_of_orders, "
    "CAST(sum(CAST(sales AS DECIMAL(18,4))) AS DOUBLE) AS sales "
    "FROM order_lines GROUP BY category"
)


def category_sales_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category: exact total, mean, highest and lowest line sales."""
    total = exact_sum("sales")
    return (
        _lines(spark, base_dir)
        .groupBy("category")
        .agg(
            total.cast("double").alias("total_sales"),
            (total.cast("double") / F.count("sales")).alias("avg_sales"),
            F.max("sales").alias("highest_sale"),
            F.min("sales").alias("lowest_sale"),
        )
    )


CATEGORY_SALES_STATS_SQL = (
    "SELECT category, CAST(sum(CAST(sales AS DECIMAL(18,4))) AS DOUBLE) AS total_sales, "
    "CAST(sum(CAST(sales AS DECIMAL(18,4))) AS DOUBLE) / count(sales) AS avg_sales, "
    "max(sales) AS highest_sale, min(sales) AS lowest_sale "
    "FROM order_lines GROUP BY category"
)


def region_unique_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region: exact number of distinct customer ids. The distinct step
    aggregates (region, customer) pairs map-side first, so a customer with a
    large share of the lines does not overload one task."""
    return _lines(spark, base_dir).groupBy("region").agg(
        F.count_distinct("customer_id").alias("unique_customers")
    )


REGION_UNIQUE_CUSTOMERS_SQL = (
    "SELECT region, count(DISTINCT customer_id) AS unique_customers "
    "FROM order_lines GROUP BY region"
)


def region_unique_customers_approx(
    spark: SparkSession, base_dir: str, relative_error: float = 0.01
) -> DataFrame:
    """Per region: HyperLogLog++ estimate of distinct customers in one pass.
    Sketches merge across partitions, so the error bound holds for any
    split of the rows."""
    return _lines(spark, base_dir).groupBy("region").agg(
        F.approx_count_distinct("customer_id", relative_error)
        .cast("double")
        .alias("unique_customers")
    )


def category_sales_quantiles_approx(
    spark: SparkSession, base_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Per category: approximate 50th, 90th and 99th percentile of line
    sales, from mergeable sketches (rank error at most n / accuracy)."""
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy)
    return (
        _lines(spark, base_dir)
        .where(F.col("sales").isNotNull() & ~F.isnan("sales"))
        .groupBy("category")
        .agg(q.alias("_q"))
        .select("category", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def segment_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per segment: total profit rounded to cents, largest first."""
    return (
        _lines(spark, base_dir)
        .groupBy("segment")
        .agg(_money("profit").alias("total_profit"))
        .orderBy(F.col("total_profit").desc_nulls_last(), F.col("segment").asc_nulls_last())
    )


SEGMENT_PROFIT_SQL = (
    "SELECT segment, CAST(round(sum(CAST(profit AS DECIMAL(18,4))), 2) AS DOUBLE) "
    "AS total_profit FROM order_lines GROUP BY segment "
    "ORDER BY total_profit DESC NULLS LAST, segment"
)


def _top(df: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The k first groups by value descending (nulls last), then key
    ascending by code point; planned as a bounded top-k, not a full sort."""
    return df.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def top_products_by_revenue(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Product names with the highest revenue (names shared by several
    product ids merge)."""
    per_name = _lines(spark, base_dir).groupBy("product_name").agg(
        _money("sales").alias("revenue")
    )
    return _top(per_name, "product_name", "revenue", k)


TOP_PRODUCTS_BY_REVENUE_SQL = (
    "SELECT product_name, CAST(round(sum(CAST(sales AS DECIMAL(18,4))), 2) AS DOUBLE) "
    "AS revenue FROM order_lines GROUP BY product_name "
    "ORDER BY revenue DESC NULLS LAST, product_name NULLS LAST LIMIT 3"
)


def top_categories_by_profit(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Categories with the highest total profit."""
    per_cat = _lines(spark, base_dir).groupBy("category").agg(
        _money("profit").alias("total_profit")
    )
    return _top(per_cat, "category", "total_profit", k)


TOP_CATEGORIES_BY_PROFIT_SQL = (
    "SELECT category, CAST(round(sum(CAST(profit AS DECIMAL(18,4))), 2) AS DOUBLE) "
    "AS total_profit FROM order_lines GROUP BY category "
    "ORDER BY total_profit DESC NULLS LAST, category NULLS LAST LIMIT 5"
)


def top_customers_by_orders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Customer names with the most distinct orders (namesakes merge)."""
    per_name = _lines(spark, base_dir).groupBy("customer_name").agg(
        F.count_distinct("order_id").alias("orders_count")
    )
    return _top(per_name, "customer_name", "orders_count", k)


TOP_CUSTOMERS_BY_ORDERS_SQL = (
    "SELECT customer_name, count(DISTINCT order_id) AS orders_count FROM order_lines "
    "GROUP BY customer_name ORDER BY orders_count DESC, customer_name NULLS LAST LIMIT 10"
)


def top_customers_by_profit(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Customer names generating the most profit."""
    per_name = _lines(spark, base_dir).groupBy("customer_name").agg(
        _money("profit").alias("total_profit")
    )
    return _top(per_name, "customer_name", "total_profit", k)


TOP_CUSTOMERS_BY_PROFIT_SQL = (
    "SELECT customer_name, CAST(round(sum(CAST(profit AS DECIMAL(18,4))), 2) AS DOUBLE) "
    "AS total_profit FROM order_lines GROUP BY customer_name "
    "ORDER BY total_profit DESC NULLS LAST, customer_name NULLS LAST LIMIT 10"
)


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per calendar month name, all years pooled, largest first."""
    month = F.date_format(parse_mdy_date("order_date"), "MMMM")
    return (
        _lines(spark, base_dir)
        .groupBy(month.alias("month"))
        .agg(_money("sales").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("month").asc_nulls_last())
    )


MONTHLY_REVENUE_SQL = (
    "SELECT strftime({od}, '%B') AS month, "
    "CAST(round(sum(CAST(sales AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue "
    "FROM order_lines GROUP BY 1 ORDER BY revenue DESC NULLS LAST, month NULLS LAST"
).format(od=_MDY_SQL.format(c="order_date"))


def monthly_revenue_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and line count per (year, month) of the order date."""
    d = parse_mdy_date("order_date")
    return (
        _lines(spark, base_dir)
        .withColumn("_d", d)
        .where(F.col("_d").isNotNull())
        .groupBy(F.year("_d").alias("year"), F.month("_d").alias("month"))
        .agg(_money("sales").alias("revenue"), F.count(F.lit(1)).alias("line_count"))
    )


MONTHLY_REVENUE_BY_YEAR_SQL = (
    "SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, "
    "CAST(round(sum(CAST(sales AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue, "
    "count(*) AS line_count FROM (SELECT {od} AS d, sales FROM order_lines) "
    "WHERE d IS NOT NULL GROUP BY 1, 2"
).format(od=_MDY_SQL.format(c="order_date"))


def low_profit_cities(
    spark: SparkSession,
    base_dir: str,
    min_sales: float = 10000,
    max_profit: float = 1000,
) -> DataFrame:
    """Cities (by name alone) with sales above ``min_sales`` and profit below
    ``max_profit``, tested on exact unrounded sums, shown rounded."""
    sums = _lines(spark, base_dir).groupBy("city").agg(
        exact_sum("sales").alias("_s"), exact_sum("profit").alias("_p")
    )
    return (
        sums.where((F.col("_s") > min_sales) & (F.col("_p") < max_profit))
        .select(
            "city",
            round_half_up(F.col("_s"), 2).cast("double").alias("revenue"),
            round_half_up(F.col("_p"), 2).cast("double").alias("profit"),
        )
        .orderBy(F.col("revenue").desc(), F.col("city").asc_nulls_last())
    )


LOW_PROFIT_CITIES_SQL = (
    "SELECT city, CAST(round(s, 2) AS DOUBLE) AS revenue, CAST(round(p, 2) AS DOUBLE) AS profit "
    "FROM (SELECT city, sum(CAST(sales AS DECIMAL(18,4))) AS s, "
    "sum(CAST(profit AS DECIMAL(18,4))) AS p FROM order_lines GROUP BY city) "
    "WHERE s > 10000 AND p < 1000 ORDER BY revenue DESC, city NULLS LAST"
)


def city_revenue_case_insensitive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and line count per city, ignoring case, accents and
    surrounding blanks; same-named cities of different states merge."""
    return (
        _lines(spark, base_dir)
        .groupBy(fold_key("city", trim=True).alias("city_key"))
        .agg(_money("sales").alias("revenue"), F.count(F.lit(1)).alias("line_count"))
    )


CITY_REVENUE_CASE_INSENSITIVE_SQL = (
    "SELECT strip_accents(lower(trim(city))) AS city_key, "
    "CAST(round(sum(CAST(sales AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue, "
    "count(*) AS line_count FROM order_lines GROUP BY 1"
)


def ship_delay_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ship mode: lines with both dates, and mean, least and most days
    from order to shipment."""
    typed = typed_lines(spark, base_dir)
    days = F.date_diff("ship_date", "order_date")
    return (
        typed.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
        .groupBy("ship_mode")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.avg(days).alias("avg_days"),
            F.min(days).alias("min_days"),
            F.max(days).alias("max_days"),
        )
    )


SHIP_DELAY_BY_MODE_SQL = (
    "SELECT ship_mode, count(*) AS line_count, avg(days) AS avg_days, "
    "CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days "
    "FROM (SELECT ship_mode, ({sd}) - ({od}) AS days FROM order_lines) "
    "WHERE days IS NOT NULL GROUP BY ship_mode"
).format(od=_MDY_SQL.format(c="order_date"), sd=_MDY_SQL.format(c="ship_date"))


def region_segment_revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, profit and line count per (region, segment), with a subtotal
    row per region and a grand total, in one pass (grouping sets).
    ``total_level`` is 0 for a (region, segment) row, 1 for a region
    subtotal and 3 for the grand total, so a null region or segment in the
    data is never mistaken for a subtotal."""
    return (
        _lines(spark, base_dir)
        .rollup("region", "segment")
        .agg(
            _money("sales").alias("revenue"),
            _money("profit").alias("profit"),
            F.count(F.lit(1)).alias("line_count"),
            F.grouping_id().cast("int").alias("total_level"),
        )
    )


REGION_SEGMENT_REVENUE_ROLLUP_SQL = (
    "SELECT region, segment, CAST(round(sum(CAST(sales AS DECIMAL(18,4))), 2) AS DOUBLE) "
    "AS revenue, CAST(round(sum(CAST(profit AS DECIMAL(18,4))), 2) AS DOUBLE) AS profit, "
    "count(*) AS line_count, CAST(GROUPING(region, segment) AS INTEGER) AS total_level "
    "FROM order_lines GROUP BY ROLLUP (region, segment)"
)


def ship_sla_breaches(
    spark: SparkSession, base_dir: str, quantile: float = 0.9
) -> DataFrame:
    """Per ship mode and region: lines that took longer to ship than the
    ship mode's usual delay, the smallest number of days within which the share
    ``quantile`` of its lines shipped. Lines are counted per delay in one pass;
    only these few counts are ranked. Columns: ship_mode, region,
    threshold_days, line_count, breach_count, breach_rate. Lines without both
    dates are left out."""
    days = F.date_diff(parse_mdy_date("ship_date"), parse_mdy_date("order_date"))
    counts = (
        read_table(spark, base_dir, "order_lines")
        .select("ship_mode", "region", days.alias("days"))
        .where(F.col("days").isNotNull())
        .groupBy("ship_mode", "region", "days")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    mode = Window.partitionBy("ship_mode")
    needed = F.sum("n").over(mode) * F.lit(Decimal(str(quantile)))
    reached = F.sum("n").over(mode.orderBy("days").rangeBetween(Window.unboundedPreceding, 0))
    return (
        counts.withColumn("enough", reached >= needed)
        .withColumn("threshold_days", F.min(F.when(F.col("enough"), F.col("days"))).over(mode))
        .groupBy("ship_mode", "region", "threshold_days")
        .agg(
            F.sum("n").alias("line_count"),
            F.sum(F.when(F.col("days") > F.col("threshold_days"), F.col("n")).otherwise(0)).alias(
                "breach_count"
            ),
        )
        .select("ship_mode", "region", "threshold_days", "line_count", "breach_count")
        .withColumn("breach_rate", F.col("breach_count") / F.col("line_count"))
    )


SHIP_SLA_BREACHES_SQL = (
    "WITH timed AS (SELECT ship_mode, region, ({sd}) - ({od}) AS days FROM order_lines), "
    "usual AS (SELECT ship_mode, quantile_disc(days, 0.9) AS threshold FROM timed "
    "WHERE days IS NOT NULL GROUP BY ship_mode) "
    "SELECT t.ship_mode, region, CAST(threshold AS INTEGER) AS threshold_days, "
    "count(*) AS line_count, count(CASE WHEN days > threshold THEN 1 END) AS breach_count, "
    "count(CASE WHEN days > threshold THEN 1 END) / count(*) AS breach_rate "
    "FROM timed t JOIN usual u ON t.ship_mode IS NOT DISTINCT FROM u.ship_mode "
    "WHERE days IS NOT NULL GROUP BY t.ship_mode, region, threshold"
).format(od=_MDY_SQL.format(c="order_date"), sd=_MDY_SQL.format(c="ship_date"))


def returns_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product id and name: lines, returned lines (negative sales), the
    returned value (as a positive amount) and its share of the product's
    gross sales, exact and rounded to cents; products with returns only,
    most returned value first."""
    sales = F.col("sales")
    returned = F.when(sales < 0, -sales)
    gross = F.when(sales > 0, sales)
    per_product = (
        _lines(spark, base_dir)
        .groupBy("product_id", "product_name")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count(returned).alias("returned_lines"),
            exact_sum(returned).alias("_returned"),
            exact_sum(gross).alias("_gross"),
        )
        .where(F.col("returned_lines") > 0)
    )
    return per_product.select(
        "product_id",
        "product_name",
        "line_count",
        "returned_lines",
        round_half_up(F.col("_returned"), 2).cast("double").alias("returned_value"),
        F.round(F.col("_returned").cast("double") / F.col("_gross").cast("double"), 4).alias(
            "returned_share"
        ),
    ).orderBy(F.col("returned_value").desc(), "product_id", "product_name")


RETURNS_BY_PRODUCT_SQL = (
    "SELECT product_id, product_name, line_count, returned_lines, "
    "CAST(round(r, 2) AS DOUBLE) AS returned_value, "
    "round(CAST(r AS DOUBLE) / CAST(g AS DOUBLE), 4) AS returned_share FROM ("
    "SELECT product_id, product_name, count(*) AS line_count, "
    "count(CASE WHEN sales < 0 THEN 1 END) AS returned_lines, "
    "sum(CASE WHEN sales < 0 THEN CAST(-sales AS DECIMAL(18,4)) END) AS r, "
    "sum(CASE WHEN sales > 0 THEN CAST(sales AS DECIMAL(18,4)) END) AS g "
    "FROM order_lines GROUP BY product_id, product_name) WHERE returned_lines > 0 "
    "ORDER BY returned_value DESC, product_id, product_name"
)
