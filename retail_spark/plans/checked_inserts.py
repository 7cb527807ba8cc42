"""Single products and orders inserted into the filled shop tables, each checked on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.operators.bucketed import append_rows, insert_checked, open_bucketed
from retail_spark.operators.constraints import ORDERS, PRODUCTS, table_schema
from retail_spark.session import new_output_dir
from retail_spark.sources.tables import read_table


def shop_checked_inserts(spark: SparkSession, base_dir: str, from_batch: int = 5, target: str | None = None) -> DataFrame:
    """Store each later product and order that passes every rule; say what the others break.

    Rows of batches before ``from_batch`` fill new tables unchecked. Every other row is an
    insert of its own. Name a ``target`` folder to keep the tables: a later run goes on from what it finds there.
    """
    target = target or new_output_dir(spark, "shop_tables")
    customers = read_table(spark, base_dir, "shop_customers")
    results = []
    for spec in (PRODUCTS, ORDERS):
        rows = read_table(spark, base_dir, spec.source)
        table = open_bucketed(spark, f"{target}/{spec.name}", table_schema(rows.schema, spec), spec.key)
        if spark.table(table).isEmpty():
            append_rows(rows.where(F.col(spec.batch_col) < from_batch), table, spec.key)
        judged = insert_checked(spark, table, spec, rows.where(F.col(spec.batch_col) >= from_batch), {"customers": customers})
        results.append(judged.select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("id"), "batch_id", "accepted", "violations"))
    return results[0].union(results[1])


_JUDGED_SQL = """
SELECT '{name}' AS table_name, {key} AS id, batch_id, len(broken) = 0 AND NOT taken AS accepted,
  list_concat(CASE WHEN taken THEN ['primary key'] ELSE [] END, broken) AS violations
FROM (SELECT *, {key} IN (SELECT {key} FROM {source} WHERE batch_id < 5)
    OR coalesce(sum(CASE WHEN len(broken) = 0 THEN 1 END) OVER (PARTITION BY {key} ORDER BY batch_id, {order}
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS taken
  FROM (SELECT *, list_filter([CASE WHEN {nulls} THEN 'not null' END, CASE WHEN {length} THEN 'length' END,
      CASE WHEN {check} THEN 'check' END, CASE WHEN {foreign} THEN 'foreign key' END], lambda x: x IS NOT NULL) AS broken
    FROM {source} WHERE batch_id >= 5))
"""
SHOP_CHECKED_INSERTS_SQL = (
    _JUDGED_SQL.format(
        name="products",
        key="product_id",
        source="shop_products",
        order=", ".join(f"{c} NULLS FIRST" for c in PRODUCTS.column_names),
        nulls=" OR ".join(f"{c} IS NULL" for c in PRODUCTS.column_names),
        length="length(product_name) > 100 OR length(category) > 50 OR length(brand) > 50",
        check="unit_price <= 0 OR stock_qty < 0",
        foreign="false",
    )
    + " UNION ALL "
    + _JUDGED_SQL.format(
        name="orders",
        key="order_id",
        source="shop_orders",
        order=", ".join(f"{c} NULLS FIRST" for c in ORDERS.column_names),
        nulls=" OR ".join(f"{c} IS NULL" for c in ORDERS.column_names),
        length="length(status) > 20",
        check="status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled') OR total_amount < 0",
        foreign="customer_id NOT IN (SELECT customer_id FROM shop_customers)",
    )
)
