"""Revenue revisions and stock allocation against SQL and their laws. Rows that a test builds itself are made up."""

import datetime as dt

import pytest

from retail_spark.plans.revisions import MONTHLY_REVENUE_REVISIONS_SQL, monthly_revenue_revisions, revenue_by_report
from retail_spark.plans.stock_allocation import SHOP_STOCK_ALLOCATION_SQL, allocate_stock, shop_stock_allocation
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(monthly_revenue_revisions, MONTHLY_REVENUE_REVISIONS_SQL), (shop_stock_allocation, SHOP_STOCK_ALLOCATION_SQL)])
def test_matches_sql(spark, data_dir, scale, job, sql):
    assert_same_rows(job(spark, f"{data_dir}/{scale}").collect(), duckdb_rows(sql, f"{data_dir}/{scale}"))


def test_corrections_move_revenue_from_one_month_to_another(spark):
    at = lambda month, day=1: dt.datetime(2016, month, day, tzinfo=dt.timezone.utc)
    january, march = dt.date(2016, 1, 9), dt.date(2016, 3, 9)
    lines = [
        (1, at(1), 10.0, january), (1, at(3), 4.0, march), (1, at(3), 4.0, march), (2, at(2), None, january),
        (3, at(1), 1.0, january), (3, at(1, 2), 2.0, january), (4, None, 9.0, january), (5, at(5), 9.0, None),
    ]
    frame = spark.createDataFrame([(i, "o", d, s, None, t) for i, t, s, d in lines], "row_id long, order_id string, order_date date, sales double, profit double, ingested_at timestamp")
    found = {(r.report_month.month, r.order_month.month): (r.revenue, r.line_count) for r in revenue_by_report(frame).collect()}
    assert found == {(1, 1): (12.0, 2), (2, 1): (12.0, 3), **{(m, 1): (2.0, 2) for m in (3, 4, 5)}, **{(m, 3): (4.0, 1) for m in (3, 4, 5)}}
    assert revenue_by_report(frame.limit(0)).count() == 0


def test_older_orders_come_first(spark):
    day = dt.date(2020, 1, 1)
    orders = [(1, day + dt.timedelta(1), "Pending", 0), (2, day, "Pending", 0), (3, day, "Shipped", 0), (3, day, "Pending", 1), (4, None, "Pending", 0)]
    items = [(10, 1, 7, 5), (11, 2, 7, 4), (12, 2, 8, 1), (13, 3, 7, 9), (14, 4, 7, 2), (15, 4, None, -1), (16, 1, 7, None)]
    orders = spark.createDataFrame([(i, 1, d, s, None, b) for i, d, s, b in orders], "order_id long, customer_id long, order_date date, status string, total_amount double, batch_id long")
    items = spark.createDataFrame([(*x, None, None, 0) for x in items], "item_id long, order_id long, product_id long, quantity int, unit_price double, discount_pct double, batch_id long")
    products = spark.createDataFrame([(7, 8, 0), (7, 100, 1), (8, -3, 0)], "product_id long, stock_qty int, batch_id long")
    found = {r.item_id: (r.allocated, r.order_complete) for r in allocate_stock(orders, items, products).collect()}
    assert found == {14: (2, True), 15: (0, True), 11: (4, False), 12: (0, False), 10: (2, False), 16: (0, False)}
