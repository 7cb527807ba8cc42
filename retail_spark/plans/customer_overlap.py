"""How many customers two periods share, from stored daily summaries.

A theta sketch keeps the smallest hashes of the customers of a day. Sketches of any days can
be united, intersected and subtracted, so questions about any two periods are answered without reading
order lines again. The summaries of new days are added to the stored ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.plans.order_lines import typed_lines
from retail_spark.session import new_output_dir

SKETCH_BITS = 14
"""A sketch keeps up to 2 ** 14 hashes (128 KB), for a standard error below 1% of either period together."""


def daily_customers(lines: DataFrame) -> DataFrame:
    """One sketch of the distinct customers of each order date."""
    dated = lines.where("order_date is not null")
    return dated.groupBy("order_date").agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))


def _shared(first: Column, second: Column) -> dict[str, Column]:
    """Estimates for two sketches."""
    return {
        "in_either": F.theta_sketch_estimate(F.theta_union(first, second, SKETCH_BITS)).cast("double"),
        "in_both": F.theta_sketch_estimate(F.theta_intersection(first, second)).cast("double"),
        "only_first": F.theta_sketch_estimate(F.theta_difference(first, second)).cast("double"),
    }


def shared_customers(summaries: DataFrame, first: tuple[dt.date, dt.date], second: tuple[dt.date, dt.date]) -> DataFrame:
    """Customers in either, in both and only in the first of two date ranges, ends included."""
    sides = [F.theta_union_agg(F.when(F.col("order_date").between(*days), F.col("customers")), SKETCH_BITS) for days in (first, second)]
    united = summaries.agg(sides[0].alias("first"), sides[1].alias("second"))
    return united.select(*(c.alias(n) for n, c in _shared(F.col("first"), F.col("second")).items()))


def customers_shared_between_months_approx(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """For each two months with orders: customers in either, in both, and only in the first.

    The daily summaries are written to ``target``, or a new folder, and everything is answered from there.
    """
    target = target or new_output_dir(spark, "daily_customers")
    daily_customers(typed_lines(spark, base_dir)).write.parquet(target)
    month = F.trunc("order_date", "month")
    months = spark.read.parquet(target).groupBy(month.alias("month")).agg(F.theta_union_agg("customers", SKETCH_BITS).alias("customers"))
    first = months.select(F.col("month").alias("first_month"), F.col("customers").alias("a"))
    second = months.select(F.col("month").alias("second_month"), F.col("customers").alias("b"))
    pairs = first.join(second, F.col("first_month") < F.col("second_month"))
    return pairs.select("first_month", "second_month", *(c.alias(n) for n, c in _shared(F.col("a"), F.col("b")).items()))
