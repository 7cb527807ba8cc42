"""Shop reports and rule audits against SQL (DuckDB), and rule edge cases."""

import pytest

from retail_spark.plans import shop
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (shop.shop_customers_all, shop.SHOP_CUSTOMERS_ALL_SQL, False),
    (shop.shop_customer_cities, shop.SHOP_CUSTOMER_CITIES_SQL, False),
    (shop.shop_categories, shop.SHOP_CATEGORIES_SQL, False),
    (shop.shop_delivered_orders, shop.SHOP_DELIVERED_ORDERS_SQL, False),
    (shop.shop_products_over_price, shop.SHOP_PRODUCTS_OVER_PRICE_SQL, False),
    (shop.shop_customers_joined, shop.SHOP_CUSTOMERS_JOINED_SQL, False),
    (shop.shop_active_orders, shop.SHOP_ACTIVE_ORDERS_SQL, False),
    (shop.shop_price_tiers, shop.SHOP_PRICE_TIERS_SQL, False),
    (shop.shop_order_count, shop.SHOP_ORDER_COUNT_SQL, False),
    (shop.shop_delivered_revenue, shop.SHOP_DELIVERED_REVENUE_SQL, False),
    (shop.shop_category_avg_price, shop.SHOP_CATEGORY_AVG_PRICE_SQL, False),
    (shop.shop_status_summary, shop.SHOP_STATUS_SUMMARY_SQL, True),
    (shop.shop_category_price_range, shop.SHOP_CATEGORY_PRICE_RANGE_SQL, False),
    (shop.shop_expensive_categories, shop.SHOP_EXPENSIVE_CATEGORIES_SQL, False),
    (shop.shop_delivery_split, shop.SHOP_DELIVERY_SPLIT_SQL, False),
    (shop.shop_orders_with_customer, shop.SHOP_ORDERS_WITH_CUSTOMER_SQL, False),
    (shop.shop_customer_orders, shop.SHOP_CUSTOMER_ORDERS_SQL, False),
    (shop.shop_order_lines, shop.SHOP_ORDER_LINES_SQL, False),
    (shop.shop_customers_left_all, shop.SHOP_CUSTOMERS_LEFT_ALL_SQL, False),
    (shop.shop_customers_right_all, shop.SHOP_CUSTOMERS_RIGHT_ALL_SQL, False),
    (shop.shop_category_revenue, shop.SHOP_CATEGORY_REVENUE_SQL, False),
    (shop.shop_customer_spend_top, shop.SHOP_CUSTOMER_SPEND_TOP_SQL, True),
    (shop.shop_order_total_mismatch, shop.SHOP_ORDER_TOTAL_MISMATCH_SQL, False),
    (shop.shop_not_null_violations, shop.SHOP_NOT_NULL_VIOLATIONS_SQL, False),
    (shop.shop_primary_key_violations, shop.SHOP_PRIMARY_KEY_VIOLATIONS_SQL, False),
    (shop.shop_length_violations, shop.SHOP_LENGTH_VIOLATIONS_SQL, False),
    (shop.shop_rule_violations, shop.SHOP_RULE_VIOLATIONS_SQL, False),
    (shop.shop_orphan_references, shop.SHOP_ORPHAN_REFERENCES_SQL, False),
    (shop.shop_email_duplicates, shop.SHOP_EMAIL_DUPLICATES_SQL, False),
    (shop.shop_low_stock_products, shop.SHOP_LOW_STOCK_PRODUCTS_SQL, False),
    (shop.shop_customer_cohorts, shop.SHOP_CUSTOMER_COHORTS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, ordered, scale):
    base = f"{data_root()}/{scale}"
    got = job(spark, base).collect()
    assert_same_rows(got, duckdb_rows(sql, base), ordered=ordered)


def test_sql_over_registered_views_matches_jobs(spark):
    from retail_spark.plans import order_lines
    from retail_spark.sources.tables import register_views

    base = f"{data_root()}/sf0.01"
    assert "order_lines_typed" in register_views(spark, base)
    got = spark.sql(shop.SHOP_STATUS_SUMMARY_SQL).collect()
    assert_same_rows(got, shop.shop_status_summary(spark, base).collect(), ordered=True)
    monthly = spark.sql(
        "SELECT year(order_date) AS year, month(order_date) AS month, count(*) AS line_count "
        "FROM order_lines_typed WHERE order_date IS NOT NULL GROUP BY 1, 2"
    )
    want = order_lines.monthly_revenue_by_year(spark, base).select("year", "month", "line_count")
    assert_same_rows(monthly.collect(), want.collect())


def test_skew_safe_left_join_matches_plain_left_join(spark):
    from retail_spark.operators.joins import left_join_skew_safe

    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (1, "d")], "k long, x string")
    right = spark.createDataFrame(
        [(1, 10), (1, 11), (3, 30), (None, 99)] + [(1, i) for i in range(100, 140)],
        "k long, y int",
    )
    got = left_join_skew_safe(left, right, "k", "k", ["k", "x"], [("y", "y")])
    want = left.join(right, left.k == right.k, "left").select(left.k, left.x, right.y)
    assert_same_rows(got.collect(), want.collect())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "LeftOuter" not in plan
