"""When customers are lost: those whose last order lies more than a year back.

Each order date of a customer starts a gap that ends at the next one. A gap of more than a year means that
the customer was lost from some month end until the next order. Only the months in which
that begins and ends are counted, so no customer is repeated for every month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark.plans.order_lines import TYPED_LINES_SQL, typed_lines


def churn_by_month(lines: DataFrame) -> DataFrame:
    """Per calendar month, as of its last day: customers so far, those whose latest order is more than
    a year old (``churned_customers``), and those of them who weren't a month before (``newly_churned``).

    Lines without a customer or an order date don't count. Months without orders are included.
    """
    days = lines.where("customer_id is not null and order_date is not null").select("customer_id", "order_date").distinct()
    later = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.select("order_date", F.lead("order_date").over(later).alias("next"), (F.row_number().over(later) == 1).alias("first"))
    # The first month end that lies more than a year after the order.
    end = F.last_day(F.add_months("order_date", 12))
    lost = F.when(F.add_months(end, -12) > F.col("order_date"), F.trunc(end, "month")).otherwise(F.date_add(end, 1))
    back = F.trunc("next", "month")
    gaps = gaps.select("first", F.trunc("order_date", "month").alias("month"), lost.alias("lost"), back.alias("back"))
    was_lost = F.col("back").isNull() | (F.col("lost") < F.col("back"))

    def event(month: str, customers: int, churned: int, newly: int, happened: Column) -> Column:
        values = F.struct(F.col(month).alias("month"), F.lit(customers).alias("customers"), F.lit(churned).alias("churned"), F.lit(newly).alias("newly"))
        return F.when(happened & F.col(month).isNotNull(), values)

    events = F.array(event("month", 1, 0, 0, F.col("first")), event("lost", 0, 1, 1, was_lost), event("back", 0, -1, 0, was_lost))
    changes = gaps.select(F.inline(F.array_compact(events))).groupBy("month").agg(*(F.sum(c).alias(c) for c in ("customers", "churned", "newly")))
    ends = days.agg(F.trunc(F.min("order_date"), "month").alias("a"), F.trunc(F.max("order_date"), "month").alias("b")).where("a is not null")
    months = ends.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    # One row per month from here on.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.join(changes, "month", "left").select(
        F.year("month").alias("year"),
        F.month("month").alias("month"),
        F.coalesce(F.sum("customers").over(so_far), F.lit(0)).alias("customers"),
        F.coalesce(F.sum("churned").over(so_far), F.lit(0)).alias("churned_customers"),
        F.coalesce("newly", F.lit(0)).cast("long").alias("newly_churned"),
    )


def customer_churn_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers gained and lost per month."""
    return churn_by_month(typed_lines(spark, base_dir))


CUSTOMER_CHURN_BY_MONTH_SQL = f"""
WITH days AS (SELECT DISTINCT customer_id, order_date AS day FROM ({TYPED_LINES_SQL}) WHERE order_date IS NOT NULL),
months AS (SELECT last_day(CAST(m AS DATE)) AS today FROM (SELECT unnest(generate_series(
  date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS m FROM days)),
latest AS (SELECT today, customer_id, max(day) AS day FROM months JOIN days ON day <= today GROUP BY ALL),
judged AS (SELECT *, day < CAST(today - INTERVAL 12 MONTH AS DATE) AS lost FROM latest)
SELECT CAST(year(j.today) AS INT) AS year, CAST(month(j.today) AS INT) AS month, count(*) AS customers, count(*) FILTER (j.lost) AS churned_customers,
  count(*) FILTER (j.lost AND NOT coalesce(p.lost, false)) AS newly_churned
FROM judged j LEFT JOIN judged p ON p.customer_id = j.customer_id AND p.today = last_day(CAST(j.today - INTERVAL 1 MONTH AS DATE))
GROUP BY j.today
"""
