"""Revenue forecast per category by exponential smoothing with a trend and a yearly season.

Sales are summed to one number per category and month. From there on each category is one array of
months, over which Spark SQL folds the smoothing, so no row leaves the engine and the categories are
smoothed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.functions.money import exact_sum
from retail_spark.plans.order_lines import typed_lines

YEAR = 12
LEVEL_WEIGHT, TREND_WEIGHT, SEASON_WEIGHT = 0.3, 0.1, 0.2


def _next_year(revenue: Column) -> Column:
    """Forecasts for the twelve months after an array of at least twelve.

    ``seasons`` holds the latest season of each calendar month, that of the coming month first.
    """
    first = F.slice(revenue, 1, YEAR)
    mean = F.aggregate(first, F.lit(0.0), lambda total, y: total + y) / YEAR
    start = F.struct(mean.alias("level"), F.lit(0.0).alias("trend"), F.transform(first, lambda y: y - mean).alias("seasons"))

    def step(state: Column, y: Column) -> Column:
        season = state["seasons"][0]
        level = LEVEL_WEIGHT * (y - season) + (1 - LEVEL_WEIGHT) * (state["level"] + state["trend"])
        trend = TREND_WEIGHT * (level - state["level"]) + (1 - TREND_WEIGHT) * state["trend"]
        newest = SEASON_WEIGHT * (y - level) + (1 - SEASON_WEIGHT) * season
        return F.struct(level.alias("level"), trend.alias("trend"), F.concat(F.slice(state["seasons"], 2, YEAR - 1), F.array(newest)).alias("seasons"))

    forecast = lambda state: F.transform(state["seasons"], lambda season, i: state["level"] + (i + 1) * state["trend"] + season)
    return F.aggregate(F.slice(revenue, YEAR + 1, F.size(revenue)), start, step, forecast)


def forecast_by_category(lines: DataFrame) -> DataFrame:
    """Revenue and forecast per category for the last twelve months and the next twelve.

    The last twelve are forecast from the months before them; ``holdout_error`` is how far off that was on
    average. The next twelve are forecast from all months and have no ``revenue`` yet. Months run from the
    table's first order to its last; a category without sales in a month has 0 there. Lines without an order
    date don't count, null is a category, and fewer than 24 months give no rows.
    """
    months = lines.where("order_date is not null").groupBy("category", F.trunc("order_date", "month").alias("month"))
    months = months.agg(F.coalesce(exact_sum("sales").cast("double"), F.lit(0.0)).alias("revenue"))
    first, last = (lines.agg(F.trunc(end("order_date"), "month")).scalar() for end in (F.min, F.max))
    known = months.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("known"))
    known = known.withColumns({"first": first, "last": last}).withColumn("months", F.expr("sequence(first, last, interval 1 month)"))
    series = known.where(F.size("months") >= 2 * YEAR).select(
        "category",
        F.slice("months", -YEAR, YEAR).alias("held_out"),
        F.expr(f"sequence(add_months(last, 1), add_months(last, {YEAR}), interval 1 month)").alias("coming"),
        F.transform("months", lambda m: F.coalesce(F.col("known")[m], F.lit(0.0))).alias("revenue"),
    )
    series = series.select(
        "category",
        "held_out",
        "coming",
        F.slice("revenue", -YEAR, YEAR).alias("actual"),
        _next_year(F.slice("revenue", 1, F.size("revenue") - YEAR)).alias("tried"),
        _next_year(F.col("revenue")).alias("forecast"),
    )
    error = F.aggregate(F.zip_with("actual", "tried", lambda y, f: F.abs(y - f)), F.lit(0.0), lambda total, e: total + e) / YEAR
    row = lambda month, revenue, forecast: F.struct(month.alias("month"), revenue.alias("revenue"), forecast.alias("forecast"))
    past = F.transform("held_out", lambda m, i: row(m, F.col("actual")[i], F.col("tried")[i]))
    future = F.transform("coming", lambda m, i: row(m, F.lit(None).cast("double"), F.col("forecast")[i]))
    return series.select("category", error.alias("holdout_error"), F.inline(F.concat(past, future))).select("category", "month", "revenue", "forecast", "holdout_error")


def category_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next year's revenue per category and month, and how well the last year would have been forecast."""
    return forecast_by_category(typed_lines(spark, base_dir))
