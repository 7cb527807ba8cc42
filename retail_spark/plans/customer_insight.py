"""What the order lines say about customers, products and periods.

The ``*_SQL`` constants state the same results in plain SQL over a view named
``order_lines``; the tests run them on DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.functions.dates import parse_mdy_date
from retail_spark.functions.money import exact_sum, round_half_up
from retail_spark.operators.layout import date_range_filter, write_clustered
from retail_spark.operators.quantiles import counts_below
from retail_spark.operators.versions import latest_per_key
from retail_spark.plans.order_lines import TYPED_LINES_SQL, typed_lines
from retail_spark.session import checkpointed, new_output_dir
from retail_spark.sources.tables import read_table


def fifths(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Score rows from 1 to 5 on each measure (a double, greater is better, null
    worst): 1 plus the whole part of 5 times the share of rows with a worse value.

    Equal values share a score. The lowest value of each score is found by rank
    selection over the distinct values; only those, five a measure, are fetched."""
    worst = F.lit(float("-inf"))
    values = {name: F.coalesce(m.cast("double"), worst) for name, m in measures.items()}
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("name"), v.alias("value")) for n, v in values.items()])).alias("p"))
    counts = pairs.groupBy("p.name", "p.value").agg(F.count(F.lit(1)).alias("rows"))
    scored = counts_below(counts, "name", "value", "rows").withColumn("score", F.expr("CAST(1 + 5 * below DIV total AS INT)"))
    lowest = scored.groupBy("name", "score").agg(F.min("value").alias("value")).collect()
    return df.withColumns({
        name: F.greatest(F.lit(1), F.lit(1), *[F.when(v >= r.value, r.score) for r in lowest if r.name == name])
        for name, v in values.items()
    })


def customer_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's days since the last order, distinct orders and revenue,
    each with a score from 1 (worst) to 5."""
    lines = read_table(spark, base_dir, "order_lines")
    customers = lines.groupBy("customer_id").agg(
        F.max(parse_mdy_date("order_date")).alias("last_date"),
        F.count_distinct("order_id").alias("order_count"),
        round_half_up(exact_sum("sales"), 2).cast("double").alias("revenue"),
    )
    customers = checkpointed(customers)
    newest = customers.agg(F.max("last_date")).first()[0]
    customers = customers.withColumn("recency_days", F.date_diff(F.lit(newest).cast("date"), "last_date"))
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("revenue"),
    }
    return fifths(customers, measures).select("customer_id", "recency_days", "order_count", "revenue", *measures)


CUSTOMER_RFM_SCORES_SQL = f"""
WITH c AS (
  SELECT customer_id, max(order_date) AS last_date, count(DISTINCT order_id) AS order_count,
    CAST(round(sum(CAST(sales AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue
  FROM ({TYPED_LINES_SQL}) GROUP BY customer_id),
d AS (SELECT *, CAST((SELECT max(last_date) FROM c) - last_date AS INTEGER) AS recency_days FROM c)
SELECT customer_id, recency_days, order_count, revenue,
  1 + 5 * (rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY revenue NULLS FIRST) - 1) // count(*) OVER () AS monetary_score
FROM d
"""


def product_pairs_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products that share an order: orders with both and with each, and
    ``lift``, how much more often they meet than if orders picked at random."""
    held = checkpointed(read_table(spark, base_dir, "order_lines").select("order_id", "product_id").distinct())
    orders = held.agg(F.count_distinct("order_id").cast("double")).scalar()
    a, b = (held.select("order_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    pairs = (
        a.join(b, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    for x in "ab":
        each = held.groupBy(F.col("product_id").alias(f"product_{x}")).agg(F.count(F.lit(1)).alias(f"orders_{x}"))
        pairs = pairs.join(each, f"product_{x}")
    lift = F.col("order_count") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "order_count", "orders_a", "orders_b", lift.alias("lift"))


PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines),
each AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count,
  any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
  count(*) * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN each x ON x.product_id = a.product_id JOIN each y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""


def _year_earlier(day: dt.date) -> dt.date:
    """The same day a year earlier; 28 February for the 29th."""
    return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)


def order_lines_period_comparison(
    spark: SparkSession,
    base_dir: str,
    date_from: dt.date = dt.date(2016, 1, 1),
    date_to: dt.date = dt.date(2017, 1, 1),
) -> DataFrame:
    """Lines and revenue per state, city and category in a date range and in the
    same range a year earlier, and the change. The lines are written by order month
    and clustered on those columns; the report reads only the months it needs."""
    table = new_output_dir(spark, "order_lines_by_place")
    write_clustered(typed_lines(spark, base_dir), table, "order_date", ("state", "city", "category"), spread_cols=["row_id"])
    now, before = (F.col("order_date").between(*r) for r in ((date_from, date_to), (_year_earlier(date_from), _year_earlier(date_to))))
    needed = date_range_filter("order_date", date_from, date_to) | date_range_filter(
        "order_date", _year_earlier(date_from), _year_earlier(date_to)
    )
    revenue, prior = (round_half_up(exact_sum(F.when(period, F.col("sales"))), 2) for period in (now, before))
    return (
        spark.read.parquet(table).where(needed)
        .groupBy("state", "city", "category")
        .agg(
            F.count_if(now).alias("line_count"),
            revenue.cast("double").alias("revenue"),
            F.count_if(before).alias("prior_line_count"),
            prior.cast("double").alias("prior_revenue"),
            (revenue - prior).cast("double").alias("change"),
        )
    )


ORDER_LINES_PERIOD_COMPARISON_SQL = f"""
WITH l AS (SELECT *, CAST(sales AS DECIMAL(18,4)) AS amount,
    order_date BETWEEN DATE '2016-01-01' AND DATE '2017-01-01' AS now,
    order_date BETWEEN DATE '2015-01-01' AND DATE '2016-01-01' AS before FROM ({TYPED_LINES_SQL})),
g AS (SELECT state, city, category, count(*) FILTER (now) AS line_count, round(sum(amount) FILTER (now), 2) AS revenue,
    count(*) FILTER (before) AS prior_line_count, round(sum(amount) FILTER (before), 2) AS prior_revenue
  FROM l WHERE now OR before GROUP BY state, city, category)
SELECT state, city, category, line_count, CAST(revenue AS DOUBLE), prior_line_count, CAST(prior_revenue AS DOUBLE),
  CAST(revenue - prior_revenue AS DOUBLE) FROM g
"""

# The attributes of each table split off the order lines; the key comes first.
NORMAL_TABLES = {
    "customers": ("customer_id", "customer_name", "segment"),
    "products": ("product_id", "product_name", "category", "sub_category"),
    "orders": (
        "order_id", "customer_id", "order_date", "ship_date", "ship_mode", "country", "city", "state", "postal_code", "region",
    ),
}
ITEM_COLUMNS = ("row_id", "order_id", "product_id", "sales", "quantity", "discount", "profit")


def normalise_order_lines(lines: DataFrame, target: str) -> dict[str, DataFrame]:
    """Split typed order lines into customers, products, orders and items, written
    under ``target``, one row per id. Each attribute takes its most frequent value
    (the lowest of equals); an item is its row id's latest line."""
    tables = {
        name: lines.groupBy(key).agg(*[F.mode(c, deterministic=True).alias(c) for c in columns])
        for name, (key, *columns) in NORMAL_TABLES.items()
    }
    order = ("ingested_at", "sales", "profit", "order_id", "product_id", "quantity", "discount")
    tables["items"] = latest_per_key(lines.select(*ITEM_COLUMNS, "ingested_at"), "row_id", order).drop("ingested_at")
    for name, table in tables.items():
        table.write.parquet(f"{target}/{name}")
    return {name: lines.sparkSession.read.parquet(f"{target}/{name}") for name in tables}


def order_lines_normalise(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the four tables of ``normalise_order_lines`` and return every item
    with its order, that order's customer, and its product."""
    t = normalise_order_lines(typed_lines(spark, base_dir), target or new_output_dir(spark, "order_lines_normalised"))
    return (
        t["items"].join(t["orders"], "order_id", "left")
        .join(t["customers"], "customer_id", "left")
        .join(t["products"], "product_id", "left")
        .select(
            "row_id", "order_id", "order_date", "ship_date", "ship_mode", *NORMAL_TABLES["customers"], "country", "city", "state",
            "postal_code", "region", "product_id", "category", "sub_category", "product_name", *ITEM_COLUMNS[3:],
        )
    )


def _settled_sql(key: str, *columns: str) -> str:
    """SQL for one row per key with each column's most frequent value."""
    parts = " ".join(
        f"LEFT JOIN (SELECT {key}, {c} FROM l WHERE {c} IS NOT NULL GROUP BY {key}, {c} QUALIFY row_number() OVER "
        f"(PARTITION BY {key} ORDER BY count(*) DESC, {c}) = 1) t_{c} USING ({key})"
        for c in columns
    )
    return f"(SELECT {key}, {', '.join(columns)} FROM (SELECT DISTINCT {key} FROM l) k {parts})"


ORDER_LINES_NORMALISE_SQL = f"""
WITH l AS ({TYPED_LINES_SQL}),
items AS (SELECT {', '.join(ITEM_COLUMNS)} FROM l QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY ingested_at DESC NULLS LAST,
  sales DESC NULLS LAST, profit DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
  discount DESC NULLS LAST) = 1)
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state, postal_code,
  region, product_id, category, sub_category, product_name, sales, quantity, discount, profit
FROM items LEFT JOIN {_settled_sql(*NORMAL_TABLES['orders'])} o USING (order_id)
LEFT JOIN {_settled_sql(*NORMAL_TABLES['customers'])} c USING (customer_id)
LEFT JOIN {_settled_sql(*NORMAL_TABLES['products'])} p USING (product_id)
"""
