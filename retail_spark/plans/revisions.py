"""How each month's revenue changed after it was first reported.

Order lines arrive late and are corrected later. A version of a line counts from the month it arrived
until a newer one replaces it. Only these two changes are kept, so the table of reports is a running
sum over months and no line is repeated for every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark.functions.money import exact_sum, round_half_up
from retail_spark.plans.order_lines import TYPED_LINES_SQL, typed_lines


def revenue_by_report(lines: DataFrame) -> DataFrame:
    """Revenue and lines per order month, as known at the end of each report month (UTC).

    A report uses the lines that had arrived by then, and of each ``row_id`` (null is one too) only the newest;
    between lines of the same moment the greatest sales, profit, order id and order date decide. Lines without an arrival time or an
    order date are left out. ``revenue`` is null where no line has a sales value.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86_400).cast("int"))
    seen = lines.where("ingested_at is not null").withColumn("report_month", F.trunc(day, "month"))
    version = F.struct("ingested_at", "sales", "profit", "order_id", "order_date")
    newest = seen.groupBy("row_id", "report_month").agg(F.max(version).alias("line"))
    replaced = F.lead("report_month").over(Window.partitionBy("row_id").orderBy("report_month"))
    change = lambda month, sign: F.struct(month.alias("report_month"), F.lit(sign).alias("sign"))
    changes = newest.select("line.sales", F.trunc("line.order_date", "month").alias("order_month"), F.col("report_month"), replaced.alias("replaced"))
    changes = changes.where("order_month is not null").select("sales", "order_month", F.inline(F.array(change(F.col("report_month"), 1), change(F.col("replaced"), -1))))
    sums = changes.where("report_month is not null").groupBy("order_month", "report_month").agg(
        exact_sum(F.col("sales") * F.col("sign")).alias("revenue"),
        F.sum(F.when(F.abs("sales") < float("inf"), F.col("sign"))).alias("amounts"),
        F.sum("sign").alias("line_count"),
    )
    last = seen.agg(F.max("report_month")).scalar()
    reports = sums.groupBy("order_month").agg(F.min("report_month").alias("first")).withColumn("last", last)
    reports = reports.select("order_month", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("report_month"))
    so_far = Window.partitionBy("order_month").orderBy("report_month")
    totals = reports.join(sums, ["order_month", "report_month"], "left").select(
        "report_month", "order_month", *(F.sum(c).over(so_far).alias(c) for c in ("revenue", "amounts", "line_count"))
    )
    revenue = F.when(F.col("amounts") > 0, round_half_up(F.col("revenue"), 2).cast("double"))
    return totals.where("line_count > 0").select("report_month", "order_month", revenue.alias("revenue"), "line_count")


def monthly_revenue_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order month's revenue as every later month's report would have shown it."""
    return revenue_by_report(typed_lines(spark, base_dir))


MONTHLY_REVENUE_REVISIONS_SQL = f"""
WITH lines AS ({TYPED_LINES_SQL}),
reports AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(ingested_at)), date_trunc('month', max(ingested_at)), INTERVAL 1 MONTH)) AS DATE) AS report_month FROM lines),
current AS (SELECT report_month, lines.* FROM reports JOIN lines ON date_trunc('month', ingested_at) <= report_month
  QUALIFY row_number() OVER (PARTITION BY report_month, row_id ORDER BY ingested_at DESC,
    sales DESC NULLS LAST, profit DESC NULLS LAST, order_id DESC NULLS LAST, order_date DESC NULLS LAST) = 1)
SELECT report_month, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
  CAST(round(sum(CAST(sales AS DECIMAL(28, 4))), 2) AS DOUBLE) AS revenue, count(*) AS line_count
FROM current WHERE order_date IS NOT NULL GROUP BY ALL
"""
