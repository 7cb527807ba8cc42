"""Which pending orders the stock can serve, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark.operators.versions import first_by_batch
from retail_spark.sources.tables import read_table


def allocate_stock(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Units of stock that each item of a pending order gets, and whether its order can be shipped in full.

    Each product's stock goes to its items by order date, order and item; an item gets its quantity or what
    is left. Missing products, and null or negative stocks and quantities, count as 0. A repeated id counts
    once, with its row of the lowest batch. One product may be in a large part of all orders, so its
    items are first summed by order date and only those of one date are sorted together.
    """
    orders = first_by_batch(orders, "order_id", ["status", "total_amount", "customer_id", "order_date"]).where("status = 'Pending'")
    items = first_by_batch(items, "item_id", ["order_id", "quantity", "unit_price", "discount_pct", "product_id"])
    wanted = items.join(orders.select("order_id", "order_date"), "order_id")
    wanted = wanted.select("item_id", "order_id", "product_id", "quantity", "order_date", F.greatest("quantity", F.lit(0)).cast("long").alias("units"))

    earlier = Window.partitionBy("product_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = wanted.groupBy("product_id", "order_date").agg(F.sum("units").alias("units"))
    days = days.select("product_id", "order_date", F.coalesce(F.sum("units").over(earlier), F.lit(0)).alias("before"))
    stock = first_by_batch(products, "product_id", ["stock_qty"]).select("product_id", F.greatest("stock_qty", F.lit(0)).cast("long").alias("stock"))
    left = days.join(stock, "product_id", "left").select(
        F.col("product_id").alias("product"), F.col("order_date").alias("day"), (F.coalesce("stock", F.lit(0)) - F.col("before")).alias("left")
    )

    same_day = Window.partitionBy("product_id", "order_date").orderBy("order_id", "item_id").rowsBetween(Window.unboundedPreceding, -1)
    queued = wanted.withColumn("ahead", F.coalesce(F.sum("units").over(same_day), F.lit(0)))
    queued = queued.join(left, F.col("product_id").eqNullSafe(F.col("product")) & F.col("order_date").eqNullSafe(F.col("day")))
    given = queued.withColumn("allocated", F.greatest(F.lit(0), F.least("units", F.col("left") - F.col("ahead"))))
    complete = given.groupBy("order_id").agg(F.bool_and(F.col("allocated") == F.col("units")).alias("order_complete"))
    return given.join(complete, "order_id").select("item_id", "order_id", "product_id", "quantity", "allocated", "order_complete")


def shop_stock_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock given to the items of pending orders."""
    return allocate_stock(*(read_table(spark, base_dir, t) for t in ("shop_orders", "shop_order_items", "shop_products")))


SHOP_STOCK_ALLOCATION_SQL = """
WITH orders AS (SELECT * FROM shop_orders WHERE order_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id,
  status DESC NULLS LAST, total_amount DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) = 1),
items AS (SELECT * FROM shop_order_items WHERE item_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY batch_id,
  order_id DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_pct DESC NULLS LAST, product_id DESC NULLS LAST) = 1),
products AS (SELECT * FROM shop_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_id, stock_qty DESC NULLS LAST) = 1),
wanted AS (SELECT i.*, greatest(coalesce(i.quantity, 0), 0) AS units, greatest(coalesce(p.stock_qty, 0), 0) AS stock,
    coalesce(sum(greatest(coalesce(i.quantity, 0), 0)) OVER (PARTITION BY i.product_id ORDER BY o.order_date NULLS FIRST, o.order_id, i.item_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead
  FROM items i JOIN orders o USING (order_id) LEFT JOIN products p USING (product_id) WHERE o.status = 'Pending'),
given AS (SELECT *, CAST(greatest(0, least(units, stock - ahead)) AS BIGINT) AS allocated FROM wanted)
SELECT item_id, order_id, product_id, quantity, allocated, bool_and(allocated = units) OVER (PARTITION BY order_id) AS order_complete FROM given
"""
