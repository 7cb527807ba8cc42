"""Reports, joins and rule audits over the shop tables as delivered.

The inputs are the four shop tables with every insert batch, re-sent rows
and rule breakers included (``shop_customers``, ``shop_products``,
``shop_orders``, ``shop_order_items``). Reports over them count every row as
given unless they say otherwise; the revenue reports that need one version
per id keep each id's row from its lowest batch.

Joins are plain equi-joins; Catalyst and adaptive execution pick broadcast
or sort-merge from measured sizes and split skewed keys (one customer places
a large share of the orders).

The ``*_SQL`` constants state the same results in plain SQL over views
named like the tables; the tests run them on DuckDB.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from retail_spark.operators.constraints import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    SPECS_BY_NAME,
    check_violations,
    folded_duplicates,
    key_violations,
    length_violations,
    not_null_violations,
    orphan_references,
)
from retail_spark.operators.joins import left_join_skew_safe
from retail_spark.operators.versions import first_by_batch
from retail_spark.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- scans, projections and filters ------------------------------------------


def shop_customers_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer row with all columns."""
    return _t(spark, base_dir, "shop_customers")


SHOP_CUSTOMERS_ALL_SQL = "SELECT * FROM shop_customers"


def shop_customer_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """First name, last name and city of every customer row."""
    return _t(spark, base_dir, "shop_customers").select("first_name", "last_name", "city")


SHOP_CUSTOMER_CITIES_SQL = "SELECT first_name, last_name, city FROM shop_customers"


def shop_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct product categories (null is one value)."""
    return _t(spark, base_dir, "shop_products").select("category").distinct()


SHOP_CATEGORIES_SQL = "SELECT DISTINCT category FROM shop_products"


def shop_delivered_orders(
    spark: SparkSession, base_dir: str, status: str = "Delivered"
) -> DataFrame:
    """Orders whose status equals ``status`` exactly (pushed to the scan)."""
    return _t(spark, base_dir, "shop_orders").where(F.col("status") == status)


SHOP_DELIVERED_ORDERS_SQL = "SELECT * FROM shop_orders WHERE status = 'Delivered'"


def shop_products_over_price(
    spark: SparkSession, base_dir: str, category: str = "Electronics", price: float = 2000
) -> DataFrame:
    """Products of ``category`` priced strictly above ``price``."""
    return _t(spark, base_dir, "shop_products").where(
        (F.col("category") == category) & (F.col("unit_price") > Decimal(str(price)))
    )


SHOP_PRODUCTS_OVER_PRICE_SQL = (
    "SELECT * FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000"
)


def shop_customers_joined(
    spark: SparkSession, base_dir: str, year: int = 2024, state: str = "Marricia"
) -> DataFrame:
    """Customers who joined in ``year`` and live in ``state``. The year is a
    date range, so the filter reaches the Parquet scan."""
    lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    return _t(spark, base_dir, "shop_customers").where(
        (F.col("join_date") >= lo) & (F.col("join_date") < hi) & (F.col("state") == state)
    )


SHOP_CUSTOMERS_JOINED_SQL = (
    "SELECT * FROM shop_customers WHERE year(join_date) = 2024 AND state = 'Marricia'"
)


def shop_active_orders(
    spark: SparkSession,
    base_dir: str,
    date_from: str = "2024-08-10",
    date_to: str = "2024-08-25",
    excluded_status: str = "Cancelled",
) -> DataFrame:
    """Orders in [date_from, date_to] whose status is not ``excluded_status``
    (a null status is dropped, other spellings kept)."""
    lo, hi = dt.date.fromisoformat(date_from), dt.date.fromisoformat(date_to)
    return _t(spark, base_dir, "shop_orders").where(
        F.col("order_date").between(lo, hi) & (F.col("status") != excluded_status)
    )


SHOP_ACTIVE_ORDERS_SQL = (
    "SELECT * FROM shop_orders WHERE order_date BETWEEN DATE '2024-08-10' AND "
    "DATE '2024-08-25' AND status <> 'Cancelled'"
)


def shop_price_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product row's name, price and tier: Budget below 1000, Mid-Range
    from 1000 to 3000, Premium above (and for an unknown price)."""
    p = F.col("unit_price")
    tier = F.when(p < 1000, "Budget").when(p.between(1000, 3000), "Mid-Range").otherwise("Premium")
    return _t(spark, base_dir, "shop_products").select(
        "product_name", "unit_price", tier.alias("price_tier")
    )


SHOP_PRICE_TIERS_SQL = (
    "SELECT product_name, unit_price, CASE WHEN unit_price < 1000 THEN 'Budget' "
    "WHEN unit_price BETWEEN 1000 AND 3000 THEN 'Mid-Range' ELSE 'Premium' END AS price_tier "
    "FROM shop_products"
)


# --- aggregates ----------------------------------------------------------------


def shop_order_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with an order id, re-sent rows included."""
    return _t(spark, base_dir, "shop_orders").agg(F.count("order_id").alias("order_count"))


SHOP_ORDER_COUNT_SQL = "SELECT count(order_id) AS order_count FROM shop_orders"


def shop_delivered_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact total amount of delivered orders."""
    return (
        _t(spark, base_dir, "shop_orders")
        .where(F.col("status") == "Delivered")
        .agg(F.sum("total_amount").alias("revenue"))
    )


SHOP_DELIVERED_REVENUE_SQL = (
    "SELECT sum(total_amount) AS revenue FROM shop_orders WHERE status = 'Delivered'"
)


def shop_category_avg_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mean unit price per category (decimal, 6 places, half up)."""
    return _t(spark, base_dir, "shop_products").groupBy("category").agg(
        F.avg("unit_price").alias("avg_unit_price")
    )


SHOP_CATEGORY_AVG_PRICE_SQL = (
    "SELECT category, round(avg(unit_price), 6) AS avg_unit_price "
    "FROM shop_products GROUP BY category"
)


def shop_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per status: orders and exact revenue, largest revenue first."""
    return (
        _t(spark, base_dir, "shop_orders")
        .groupBy("status")
        .agg(F.count("order_id").alias("count_of_orders"), F.sum("total_amount").alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("status").asc_nulls_last())
    )


SHOP_STATUS_SUMMARY_SQL = (
    "SELECT status, count(order_id) AS count_of_orders, sum(total_amount) AS revenue "
    "FROM shop_orders GROUP BY status ORDER BY revenue DESC NULLS LAST, status NULLS LAST"
)


def shop_category_price_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest and lowest unit price per category."""
    return _t(spark, base_dir, "shop_products").groupBy("category").agg(
        F.max("unit_price").alias("most_expensive"), F.min("unit_price").alias("cheapest")
    )


SHOP_CATEGORY_PRICE_RANGE_SQL = (
    "SELECT category, max(unit_price) AS most_expensive, min(unit_price) AS cheapest "
    "FROM shop_products GROUP BY category"
)


def shop_expensive_categories(
    spark: SparkSession, base_dir: str, price: float = 2000
) -> DataFrame:
    """Categories whose mean unit price is strictly above ``price``."""
    return (
        _t(spark, base_dir, "shop_products")
        .groupBy("category")
        .agg(F.sum("unit_price").alias("_sum"), F.count("unit_price").alias("_n"))
        .where(F.col("_sum") > F.lit(Decimal(str(price))) * F.col("_n"))  # a mean would be rounded
        .select("category")
    )


SHOP_EXPENSIVE_CATEGORIES_SQL = (
    "SELECT category FROM shop_products GROUP BY category HAVING avg(unit_price) > 2000"
)


def shop_delivery_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered and not-delivered orders counted in one pass; a null status
    is in neither, and both are null for an empty table."""
    s = F.col("status")
    return _t(spark, base_dir, "shop_orders").agg(
        F.sum(F.when(s == "Delivered", 1).otherwise(0)).cast("long").alias("delivered_orders"),
        F.sum(F.when(s.isNotNull() & (s != "Delivered"), 1).otherwise(0))
        .cast("long")
        .alias("not_delivered_orders"),
    )


SHOP_DELIVERY_SPLIT_SQL = (
    "SELECT CAST(sum(CASE WHEN status = 'Delivered' THEN 1 ELSE 0 END) AS BIGINT) "
    "AS delivered_orders, CAST(sum(CASE WHEN status <> 'Delivered' THEN 1 ELSE 0 END) "
    "AS BIGINT) AS not_delivered_orders FROM shop_orders"
)


# --- joins -----------------------------------------------------------------------


def shop_orders_with_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with their customer's names (inner join on customer id)."""
    o = _t(spark, base_dir, "shop_orders").alias("o")
    c = _t(spark, base_dir, "shop_customers").alias("c")
    return o.join(c, F.col("o.customer_id") == F.col("c.customer_id")).select(
        "o.order_id", "o.order_date", "c.first_name", "c.last_name", "o.total_amount"
    )


SHOP_ORDERS_WITH_CUSTOMER_SQL = (
    "SELECT o.order_id, o.order_date, c.first_name, c.last_name, o.total_amount "
    "FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id"
)


def shop_customer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer row with each of its orders, or one null-padded row.
    Skew-safe: a customer with a large share of the orders is split across
    tasks (see ``left_join_skew_safe``)."""
    return left_join_skew_safe(
        _t(spark, base_dir, "shop_customers"),
        _t(spark, base_dir, "shop_orders"),
        "customer_id",
        "customer_id",
        ["customer_id", "first_name", "last_name"],
        [("order_id", "order_id"), ("order_date", "order_date"), ("status", "status")],
    )


SHOP_CUSTOMER_ORDERS_SQL = (
    "SELECT c.customer_id, c.first_name, c.last_name, o.order_id, o.order_date, o.status "
    "FROM shop_customers c LEFT JOIN shop_orders o ON c.customer_id = o.customer_id"
)


def shop_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order items with their product name; the price is the item's own.
    The fact table (items) is written first, then its two parents."""
    i = _t(spark, base_dir, "shop_order_items").alias("i")
    o = _t(spark, base_dir, "shop_orders").select("order_id").alias("o")
    p = _t(spark, base_dir, "shop_products").select("product_id", "product_name").alias("p")
    return (
        i.join(o, F.col("i.order_id") == F.col("o.order_id"))
        .join(p, F.col("i.product_id") == F.col("p.product_id"))
        .select("i.order_id", "p.product_name", "i.quantity", "i.unit_price", "i.discount_pct")
    )


SHOP_ORDER_LINES_SQL = (
    "SELECT i.order_id, p.product_name, i.quantity, i.unit_price, i.discount_pct "
    "FROM shop_order_items i JOIN shop_orders o ON i.order_id = o.order_id "
    "JOIN shop_products p ON i.product_id = p.product_id"
)

_ORDER_COLS_RENAMED = ["order_id", "o_customer_id", "order_date", "status", "total_amount", "o_batch_id"]


def _orders_renamed(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "shop_orders").withColumnsRenamed(
        {"customer_id": "o_customer_id", "batch_id": "o_batch_id"}
    )


def shop_customers_left_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """All customer and order columns, keeping customers without orders.
    Skew-safe: a customer with a large share of the orders is split across
    tasks (see ``left_join_skew_safe``)."""
    c = _t(spark, base_dir, "shop_customers")
    return left_join_skew_safe(
        c,
        _orders_renamed(spark, base_dir),
        "customer_id",
        "o_customer_id",
        c.columns,
        [(x, x) for x in _ORDER_COLS_RENAMED],
    )


def shop_customers_right_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """All customer and order columns, keeping orders without a customer.
    Orders stream on the preserved side, which adaptive execution can split
    when one customer holds many of them."""
    c = _t(spark, base_dir, "shop_customers")
    o = _orders_renamed(spark, base_dir)
    return o.join(c, o["o_customer_id"] == c["customer_id"], "left").select(
        *[c[x] for x in c.columns], *[o[x] for x in _ORDER_COLS_RENAMED]
    )


_SIDE_BY_SIDE_SQL = (
    "SELECT c.*, o.order_id, o.customer_id AS o_customer_id, o.order_date, o.status, "
    "o.total_amount, o.batch_id AS o_batch_id FROM shop_customers c {how} JOIN shop_orders o "
    "ON c.customer_id = o.customer_id"
)
SHOP_CUSTOMERS_LEFT_ALL_SQL = _SIDE_BY_SIDE_SQL.format(how="LEFT")
SHOP_CUSTOMERS_RIGHT_ALL_SQL = _SIDE_BY_SIDE_SQL.format(how="RIGHT")


# --- revenue over one version per id --------------------------------------------

# Per table: its key, then the columns whose greatest values settle which row
# counts when several share the key and its lowest batch.
VERSION_ORDER = {
    "shop_orders": ("order_id", "status", "total_amount", "customer_id", "order_date"),
    "shop_order_items": ("item_id", "order_id", "quantity", "unit_price", "discount_pct", "product_id"),
    "shop_products": ("product_id", "category", "product_name", "stock_qty"),
    "shop_customers": ("customer_id", "first_name", "last_name", "join_date"),
}


def _first_versions(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One row per id of a shop table: its row from the lowest batch."""
    key, *columns = VERSION_ORDER[table]
    return first_by_batch(_t(spark, base_dir, table), key, columns)


def _item_value_x100() -> F.Column:
    """An item's value after discount, times 100 (exact; divided after summing)."""
    discount = F.coalesce(F.col("discount_pct"), F.lit(0))
    return F.col("quantity") * F.col("unit_price") * (F.lit(100) - discount)


def _cents(total_x100) -> F.Column:
    """Sum of values times 100, back to currency, half up, decimal(38,2)."""
    return F.round(total_x100 / 100, 2).cast(DecimalType(38, 2))


def shop_category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered revenue per product category from items after discount,
    one version per id (lowest batch)."""
    items = _first_versions(spark, base_dir, "shop_order_items")
    orders = _first_versions(spark, base_dir, "shop_orders")
    products = _first_versions(spark, base_dir, "shop_products")
    delivered = orders.where(F.col("status") == "Delivered").select("order_id")
    return (
        items.join(delivered, "order_id")
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(_cents(F.sum(_item_value_x100())).alias("revenue"), F.count(F.lit(1)).alias("item_count"))
    )


def _first_version_sql(table: str) -> str:
    """SQL for one row per id: its row from the lowest batch."""
    key, *ties = VERSION_ORDER[table]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ties)
    return (
        f"(SELECT * FROM {table} WHERE {key} IS NOT NULL QUALIFY row_number() OVER "
        f"(PARTITION BY {key} ORDER BY batch_id, {order}) = 1)"
    )


SHOP_CATEGORY_REVENUE_SQL = (
    "SELECT p.category, CAST(round(sum(i.quantity * i.unit_price * (100 - coalesce(i.discount_pct, 0))) "
    "* 0.01, 2) AS DECIMAL(38,2)) AS revenue, count(*) AS item_count "
    f"FROM {_first_version_sql('shop_order_items')} i "
    f"JOIN {_first_version_sql('shop_orders')} o ON i.order_id = o.order_id "
    f"JOIN {_first_version_sql('shop_products')} p "
    "ON i.product_id = p.product_id WHERE o.status = 'Delivered' GROUP BY p.category"
)


def shop_customer_spend_top(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Customers with the highest delivered order totals, one version per id;
    ties break on customer id."""
    orders = _first_versions(spark, base_dir, "shop_orders")
    customers = _first_versions(spark, base_dir, "shop_customers")
    spend = (
        orders.where(F.col("status") == "Delivered")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("spend"))
    )
    return (
        spend.join(customers.select("customer_id", "first_name", "last_name"), "customer_id")
        .orderBy(F.col("spend").desc_nulls_last(), F.col("customer_id"))
        .limit(k)
        .select("customer_id", "first_name", "last_name", "order_count", "spend")
    )


SHOP_CUSTOMER_SPEND_TOP_SQL = (
    "SELECT c.customer_id, c.first_name, c.last_name, s.order_count, s.spend FROM "
    "(SELECT customer_id, count(*) AS order_count, sum(total_amount) AS spend "
    f"FROM {_first_version_sql('shop_orders')} "
    "WHERE status = 'Delivered' GROUP BY customer_id) s "
    f"JOIN {_first_version_sql('shop_customers')} c "
    "ON s.customer_id = c.customer_id ORDER BY s.spend DESC NULLS LAST, c.customer_id LIMIT 10"
)


def shop_order_total_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose stated total is missing or differs from their items
    after discount (rounded to cents), one version per id."""
    orders = _first_versions(spark, base_dir, "shop_orders")
    items = _first_versions(spark, base_dir, "shop_order_items")
    per_order = items.groupBy("order_id").agg(
        _cents(F.sum(_item_value_x100())).alias("items_total"), F.count(F.lit(1)).alias("item_count")
    )
    joined = orders.select("order_id", "total_amount").join(per_order, "order_id", "left")
    return joined.where(
        F.col("total_amount").isNull()
        | F.col("items_total").isNull()
        | (F.col("total_amount") != F.col("items_total"))
    ).select(
        "order_id",
        "total_amount",
        "items_total",
        F.coalesce(F.col("item_count"), F.lit(0)).alias("item_count"),
    )


SHOP_ORDER_TOTAL_MISMATCH_SQL = (
    "SELECT o.order_id, o.total_amount, t.items_total, coalesce(t.item_count, 0) AS item_count "
    f"FROM {_first_version_sql('shop_orders')} o LEFT JOIN "
    "(SELECT order_id, CAST(round(sum(quantity * unit_price * (100 - coalesce(discount_pct, 0))) "
    "* 0.01, 2) AS DECIMAL(38,2)) AS items_total, count(*) AS item_count "
    f"FROM {_first_version_sql('shop_order_items')} GROUP BY order_id) t "
    "ON o.order_id = t.order_id WHERE o.total_amount IS NULL OR t.items_total IS NULL "
    "OR o.total_amount <> t.items_total"
)


# --- rule audits -------------------------------------------------------------------


def _sources(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {s.name: _t(spark, base_dir, s.source) for s in SHOP_TABLES}


def shop_not_null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required columns holding null, one row per (row, column)."""
    src = _sources(spark, base_dir)
    return _union_all([not_null_violations(src[s.name], s, s.source) for s in SHOP_TABLES])


def shop_primary_key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids held by two or more rows, and null ids, per table."""
    src = _sources(spark, base_dir)
    return _union_all([key_violations(src[s.name], s.key, s.source) for s in SHOP_TABLES])


SHOP_PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{s.source}' AS table_name, {s.key} AS id, count(*) AS row_count FROM {s.source} "
    f"GROUP BY {s.key} HAVING count(*) > 1 OR {s.key} IS NULL"
    for s in SHOP_TABLES
)


def shop_length_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text values longer than their column allows."""
    src = _sources(spark, base_dir)
    specs = [CUSTOMERS, PRODUCTS, ORDERS]
    return _union_all([length_violations(src[s.name], s, s.source) for s in specs])


SHOP_LENGTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{s.source}' AS table_name, '{c.name}' AS column_name, {s.key} AS id, "
    f"CAST(length({c.name}) AS INTEGER) AS length, {c.max_length} AS max_length FROM {s.source} "
    f"WHERE length({c.name}) > {c.max_length}"
    for s in (CUSTOMERS, PRODUCTS, ORDERS)
    for c in s.columns
    if c.max_length
)


def shop_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking a value rule of their table, one row per broken rule."""
    src = _sources(spark, base_dir)
    specs = [PRODUCTS, ORDERS, ORDER_ITEMS]
    return _union_all([check_violations(src[s.name], s, s.source) for s in specs])


SHOP_RULE_VIOLATIONS_SQL = (
    "SELECT 'shop_products' AS table_name, 'unit_price > 0' AS rule, product_id AS id, batch_id "
    "FROM shop_products WHERE unit_price <= 0 UNION ALL "
    "SELECT 'shop_products', 'stock_qty >= 0', product_id, batch_id FROM shop_products "
    "WHERE stock_qty < 0 UNION ALL "
    "SELECT 'shop_orders', 'status in list', order_id, batch_id FROM shop_orders "
    "WHERE status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled') UNION ALL "
    "SELECT 'shop_orders', 'total_amount >= 0', order_id, batch_id FROM shop_orders "
    "WHERE total_amount < 0 UNION ALL "
    "SELECT 'shop_order_items', 'quantity > 0', item_id, batch_id FROM shop_order_items "
    "WHERE quantity <= 0 UNION ALL "
    "SELECT 'shop_order_items', 'unit_price > 0', item_id, batch_id FROM shop_order_items "
    "WHERE unit_price <= 0 UNION ALL "
    "SELECT 'shop_order_items', 'discount_pct 0-100', item_id, batch_id FROM shop_order_items "
    "WHERE discount_pct < 0 OR discount_pct > 100"
)


def shop_orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows naming a customer, order or product that no row of the parent
    table has, one row per (row, reference)."""
    src = _sources(spark, base_dir)
    frames = []
    for s in SHOP_TABLES:
        for ref in s.references:
            parent = SPECS_BY_NAME[ref.parent]
            frames.append(
                orphan_references(src[s.name], s.key, ref, src[parent.name], s.source, s.batch_col)
            )
    return _union_all(frames)


SHOP_ORPHAN_REFERENCES_SQL = (
    "SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, order_id AS id, "
    "customer_id AS missing_id, batch_id FROM shop_orders o WHERE customer_id IS NOT NULL AND "
    "NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id) UNION ALL "
    "SELECT 'shop_order_items', 'order_id', item_id, order_id, batch_id FROM shop_order_items i "
    "WHERE order_id IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) UNION ALL "
    "SELECT 'shop_order_items', 'product_id', item_id, product_id, batch_id FROM shop_order_items i "
    "WHERE product_id IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)"
)


def shop_email_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail addresses shared by different customers when case and accents
    are ignored."""
    return folded_duplicates(_t(spark, base_dir, "shop_customers"), "email", "customer_id")


SHOP_EMAIL_DUPLICATES_SQL = (
    "SELECT strip_accents(lower(email)) AS email_key, "
    "list_sort(list_distinct(list(customer_id))) AS customer_ids, count(*) AS row_count "
    "FROM shop_customers WHERE email IS NOT NULL GROUP BY 1 "
    "HAVING count(DISTINCT customer_id) >= 2"
)


SHOP_NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{s.source}' AS table_name, {s.key} AS id, batch_id, '{c.name}' AS column_name "
    f"FROM {s.source} WHERE {c.name} IS NULL"
    for s in SHOP_TABLES
    for c in s.columns
    if c.required
)


def shop_low_stock_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose stock is below the quantity still awaited by pending
    orders, one version per id (lowest batch): product_id, product_name,
    stock_qty, pending_quantity, shortfall. Unknown stock counts as none."""
    items = _first_versions(spark, base_dir, "shop_order_items")
    orders = _first_versions(spark, base_dir, "shop_orders")
    products = _first_versions(spark, base_dir, "shop_products")
    pending = (
        items.join(orders.where(F.col("status") == "Pending").select("order_id"), "order_id")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("pending_quantity"))
    )
    stock = F.coalesce(F.col("stock_qty"), F.lit(0))
    return (
        products.join(pending, "product_id")
        .where(stock < F.col("pending_quantity"))
        .select(
            "product_id",
            "product_name",
            "stock_qty",
            "pending_quantity",
            (F.col("pending_quantity") - stock).alias("shortfall"),
        )
    )


SHOP_LOW_STOCK_PRODUCTS_SQL = (
    "SELECT p.product_id, p.product_name, p.stock_qty, q.pending_quantity, "
    "q.pending_quantity - coalesce(p.stock_qty, 0) AS shortfall "
    f"FROM {_first_version_sql('shop_products')} p JOIN "
    "(SELECT i.product_id, sum(i.quantity) AS pending_quantity "
    f"FROM {_first_version_sql('shop_order_items')} i "
    f"JOIN {_first_version_sql('shop_orders')} o ON i.order_id = o.order_id "
    "WHERE o.status = 'Pending' GROUP BY i.product_id) q ON p.product_id = q.product_id "
    "WHERE coalesce(p.stock_qty, 0) < q.pending_quantity"
)


def shop_customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per customer cohort (month of joining) and order
    month, one version per id (lowest batch), cancelled and unknown-status
    orders left out: cohort_month and order_month as yyyy-MM, customers
    (distinct ordering customers), orders and revenue (exact)."""
    orders = _first_versions(spark, base_dir, "shop_orders")
    customers = _first_versions(spark, base_dir, "shop_customers")
    live = orders.where(F.col("status").isNotNull() & (F.col("status") != "Cancelled"))
    return (
        live.join(customers, "customer_id")
        .groupBy(
            F.date_format("join_date", "yyyy-MM").alias("cohort_month"),
            F.date_format("order_date", "yyyy-MM").alias("order_month"),
        )
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").alias("revenue"),
        )
    )


SHOP_CUSTOMER_COHORTS_SQL = (
    "SELECT strftime(c.join_date, '%Y-%m') AS cohort_month, strftime(o.order_date, '%Y-%m') "
    "AS order_month, count(DISTINCT o.customer_id) AS customers, count(*) AS orders, "
    "sum(o.total_amount) AS revenue "
    f"FROM {_first_version_sql('shop_orders')} o "
    f"JOIN {_first_version_sql('shop_customers')} c "
    "ON o.customer_id = c.customer_id WHERE o.status IS NOT NULL AND o.status <> 'Cancelled' "
    "GROUP BY 1, 2"
)
