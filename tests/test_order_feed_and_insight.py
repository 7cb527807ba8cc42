"""Order feed jobs and customer reports against SQL (DuckDB), and merges in steps.

Rows that a test builds itself are made up."""

import datetime as dt

import pytest

from retail_spark.plans import customer_insight as insight
from retail_spark.plans import order_feed as feed
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (feed.shop_order_feed_violations, feed.SHOP_ORDER_FEED_VIOLATIONS_SQL),
    (feed.shop_order_feed_merge, feed.SHOP_ORDER_FEED_MERGE_SQL),
    (feed.shop_order_status_history, feed.SHOP_ORDER_STATUS_HISTORY_SQL),
    (insight.customer_rfm_scores, insight.CUSTOMER_RFM_SCORES_SQL),
    (insight.product_pairs_bought_together, insight.PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL),
    (insight.order_lines_period_comparison, insight.ORDER_LINES_PERIOD_COMPARISON_SQL),
    (insight.order_lines_normalise, insight.ORDER_LINES_NORMALISE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql, scale):
    base = f"{data_dir}/{scale}"
    assert_same_rows(job(spark, base).collect(), duckdb_rows(sql, base))


def test_feed_merge_continues_a_lasting_table(spark, scratch_dir):
    day = dt.date(2025, 1, 31)
    customers = spark.createDataFrame([(1,)], "customer_id long")
    orders = spark.createDataFrame(
        [(10, 1, dt.date(2024, 5, 1), "Pending", None, 10)],
        "order_id long, customer_id long, order_date date, status string, total_amount decimal(12,2), batch_id long",
    )
    columns = "order_id long, customer_id long, order_date string, status string, total_amount string, batch_id long"
    first = spark.createDataFrame([(10, 1, "2024-05-01", "Shipped", " 5.50", 20), (11, 1, "CURRENT_DATE", "Pending", "7", 20)], columns)
    later = spark.createDataFrame([(11, 1, "2025-02-30", "Shipped", "7", 30), (10, 1, "2024-05-01", "Delivered", "5.5", 30)], columns)
    target = f"{scratch_dir}/orders"
    feed.merge_order_feed(spark, orders, first, customers, target, day)
    for _ in range(2):
        got = feed.merge_order_feed(spark, orders.limit(0), later, customers, target, day)
        assert {(r.order_id, r.status, str(r.order_date), str(r.total_amount)) for r in got.collect()} == {
            (10, "Delivered", "2024-05-01", "5.50"),
            (11, "Pending", "2025-01-31", "7.00"),
        }
    rejected = spark.read.parquet(f"{target}/rejected").where("batch_id = 30").first()
    assert [(f.column_name, f.rule) for f in rejected.faults] == [("order_date", "type")]


def test_period_comparison_reads_only_the_months_it_needs(spark, data_dir):
    report = insight.order_lines_period_comparison(spark, f"{data_dir}/sf0.001", dt.date(2016, 2, 29), dt.date(2016, 3, 5))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "order_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
