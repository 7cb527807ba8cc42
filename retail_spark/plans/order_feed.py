"""Order rows that later batches send as text: checks, merge and history.

A feed row repeats a whole order each time the order moves on. Its date and
total are text and may be anything, so they are checked against the order
table's types, rules and references before a row may change the table.

The ``*_SQL`` constants state the same results in plain SQL over views named
like the tables; the tests run them on DuckDB.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.operators.snapshots import merge_latest
from retail_spark.session import new_output_dir
from retail_spark.sources.tables import read_table

STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")
"""Order statuses in the order in which an order passes through them."""
TODAY = "CURRENT_DATE"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_AMOUNT = r"^-?[0-9]{1,10}([.][0-9]{1,2})?\z"


def _iso_date(text: Column) -> Column:
    return F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def _amount(text: Column) -> Column:
    return F.when(text.rlike(_AMOUNT), text.try_cast("decimal(12,2)"))


def _status_rank(status: Column) -> Column:
    """Place of a status in ``STATUSES``; other text comes after, null stays null."""
    rank = F.when(status.isNull(), F.lit(None).cast("int"))
    for i, s in enumerate(STATUSES):
        rank = rank.when(status == s, i)
    return rank.otherwise(len(STATUSES))


def with_faults(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``faults``: per column at fault, its name, its text and the rule broken
    (``required``, ``type``, ``value`` or ``reference``); empty for a sound row."""
    known = customers.select(F.col("customer_id").alias("_known")).distinct()
    date, total = F.trim("order_date"), F.trim("total_amount")
    rules = {
        "customer_id": F.when(F.col("_known").isNull(), "reference"),
        "order_date": F.when(date.isNull(), "required").when((date != TODAY) & _iso_date(date).isNull(), "type"),
        "status": F.when(F.col("status").isNull(), "required").when(~F.col("status").isin(*STATUSES), "value"),
        "total_amount": F.when(total.isNull(), "required")
        .when(_amount(total).isNull(), "type")
        .when(_amount(total) < 0, "value"),
    }
    faults = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), rule.alias("rule"))
        for c, rule in rules.items()
    ]
    return (
        feed.join(known, F.col("customer_id") == F.col("_known"), "left")
        .withColumn("faults", F.filter(F.array(*faults), lambda f: f["rule"].isNotNull()))
        .drop("_known")
    )


def shop_order_feed_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each feed row breaks: one row per feed row and column at fault."""
    checked = with_faults(read_table(spark, base_dir, "shop_order_feed"), read_table(spark, base_dir, "shop_customers"))
    return checked.select("order_id", "batch_id", F.inline("faults"))


_ISO_SQL = "regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(trim(order_date) AS DATE) IS NOT NULL"
_AMOUNT_SQL = "regexp_full_match(trim(total_amount), '-?[0-9]{1,10}([.][0-9]{1,2})?')"
SHOP_ORDER_FEED_VIOLATIONS_SQL = f"""
SELECT order_id, batch_id, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS value, 'reference' AS rule
FROM shop_order_feed f WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = f.customer_id)
UNION ALL
SELECT order_id, batch_id, 'order_date', order_date, CASE WHEN order_date IS NULL THEN 'required' ELSE 'type' END
FROM shop_order_feed WHERE order_date IS NULL OR NOT (trim(order_date) = 'CURRENT_DATE' OR {_ISO_SQL})
UNION ALL
SELECT order_id, batch_id, 'status', status, CASE WHEN status IS NULL THEN 'required' ELSE 'value' END
FROM shop_order_feed WHERE status IS NULL OR status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
UNION ALL
SELECT order_id, batch_id, 'total_amount', total_amount,
  CASE WHEN total_amount IS NULL THEN 'required' WHEN {_AMOUNT_SQL} THEN 'value' ELSE 'type' END
FROM shop_order_feed WHERE total_amount IS NULL OR NOT {_AMOUNT_SQL} OR try_cast(trim(total_amount) AS DECIMAL(12,2)) < 0
"""

# The version of an order that counts: the last batch, then the furthest status.
_NEWEST = ("batch_id", "status_rank", "status", "total_amount", "order_date", "customer_id")


def merge_order_feed(
    spark: SparkSession, orders: DataFrame, feed: DataFrame, customers: DataFrame, target: str, as_of: dt.date
) -> DataFrame:
    """Merge stored orders and the sound rows of a feed into the order table at
    ``target`` and return the table: one row per order, its newest version.

    ``CURRENT_DATE`` in the feed means ``as_of``. A later run with the same target
    continues from the table it finds; merging the same rows again changes nothing.
    Rejected rows go to ``target``/rejected with what they break, a folder per run.
    Totals carry no sign here, so that ``-0.00`` is no amount.
    """
    signed = F.struct(F.lit("total_amount").alias("column_name"), F.col("total_amount").alias("value"), F.lit("type").alias("rule"))
    zero = (F.size("faults") == 0) & F.startswith(F.trim("total_amount"), F.lit("-"))
    checked = with_faults(feed, customers).withColumn("faults", F.when(zero, F.array(signed)).otherwise(F.col("faults")))
    checked.where(F.size("faults") > 0).write.parquet(f"{target}/rejected/run={uuid.uuid4().hex}")
    date = F.trim("order_date")
    accepted = checked.where(F.size("faults") == 0).select(
        "order_id",
        "customer_id",
        F.when(date == TODAY, F.lit(as_of)).otherwise(_iso_date(date)).alias("order_date"),
        "status",
        _amount(F.trim("total_amount")).alias("total_amount"),
        "batch_id",
    )
    rows = orders.select(accepted.columns).unionByName(accepted).withColumn("status_rank", _status_rank(F.col("status")))
    return merge_latest(spark, rows, target, "order_id", _NEWEST).drop("status_rank")


def shop_order_feed_merge(
    spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2025, 1, 31), target: str | None = None
) -> DataFrame:
    """The shop's order table after the feed is merged into it. Name a ``target``
    folder to keep the table and continue it in later runs."""
    tables = [read_table(spark, base_dir, t) for t in ("shop_orders", "shop_order_feed", "shop_customers")]
    return merge_order_feed(spark, *tables, target or new_output_dir(spark, "shop_orders_merged"), as_of)


_RANK_SQL = "coalesce(list_position(['Pending', 'Shipped', 'Delivered', 'Cancelled'], status), 5)"
SHOP_ORDER_FEED_MERGE_SQL = f"""
WITH accepted AS (
  SELECT order_id, customer_id,
    CASE WHEN trim(order_date) = 'CURRENT_DATE' THEN DATE '2025-01-31' ELSE try_cast(trim(order_date) AS DATE) END AS order_date,
    status, try_cast(trim(total_amount) AS DECIMAL(12,2)) AS total_amount, batch_id
  FROM shop_order_feed
  WHERE (trim(order_date) = 'CURRENT_DATE' OR {_ISO_SQL}) AND status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')
    AND {_AMOUNT_SQL} AND trim(total_amount) NOT LIKE '-%'
    AND customer_id IN (SELECT customer_id FROM shop_customers))
SELECT * FROM (SELECT order_id, customer_id, order_date, status, total_amount, batch_id FROM shop_orders UNION ALL SELECT * FROM accepted)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC, CASE WHEN status IS NULL THEN 0 ELSE {_RANK_SQL} END DESC,
  status DESC NULLS LAST, total_amount DESC NULLS LAST, order_date DESC NULLS LAST, customer_id DESC NULLS LAST) = 1
"""


def shop_order_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, its statuses over the batches that send it: ``statuses`` without
    immediate repeats, ``batch_ids`` of each, and ``last_status``. Statuses of one
    batch follow the order of ``STATUSES``, then any other text."""
    sent = [read_table(spark, base_dir, t).select("order_id", "batch_id", "status") for t in ("shop_orders", "shop_order_feed")]
    status = F.col("status")
    step = F.when(status.isNotNull(), F.struct("batch_id", _status_rank(status).alias("rank"), "status"))
    steps = F.col("steps")
    return (
        sent[0].unionByName(sent[1])
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set(step)).alias("steps"))
        .withColumn("steps", F.filter(steps, lambda s, i: ~s["status"].eqNullSafe(F.get(steps, i - 1)["status"])))
        .select(
            "order_id",
            F.col("steps.status").alias("statuses"),
            F.col("steps.batch_id").alias("batch_ids"),
            F.get(F.col("steps.status"), F.size("steps") - 1).alias("last_status"),
        )
    )


SHOP_ORDER_STATUS_HISTORY_SQL = f"""
WITH sent AS (SELECT order_id, batch_id, status FROM shop_orders UNION SELECT order_id, batch_id, status FROM shop_order_feed),
steps AS (SELECT *, {_RANK_SQL} AS rank FROM sent WHERE status IS NOT NULL),
moves AS (SELECT * FROM steps QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY batch_id, rank, status)),
found AS (SELECT order_id, list(status ORDER BY batch_id, rank, status) AS statuses,
  list(batch_id ORDER BY batch_id, rank, status) AS batch_ids FROM moves GROUP BY order_id)
SELECT o.order_id, coalesce(statuses, []) AS statuses, coalesce(batch_ids, []) AS batch_ids, statuses[-1] AS last_status
FROM (SELECT DISTINCT order_id FROM sent) o LEFT JOIN found f ON o.order_id = f.order_id
"""
