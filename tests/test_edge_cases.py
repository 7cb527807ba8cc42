"""Boundary behaviour of the reports on small tables built here.

All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from retail_spark.functions.dates import parse_mdy_date
from retail_spark.operators.loading import RAW_ORDER_LINE_SCHEMA
from retail_spark.plans import order_lines as ol
from retail_spark.plans import shop

FIELDS = [f.name for f in RAW_ORDER_LINE_SCHEMA.fields]
T0 = dt.datetime(2016, 1, 1, 12)


def _line(**values):
    base = dict(
        row_id=1, order_id="US-1", order_date="1/2/2016", ship_date="1/5/2016",
        ship_mode="Standard Class", customer_id="AB-1", customer_name="Ana Test",
        segment="Consumer", country="United States", city="Elton", state="Arisia",
        postal_code=1, region="East", product_id="P-1", category="Toys",
        sub_category="Games", product_name="Puzzle", sales=1.0, quantity=1,
        discount=0.0, profit=0.5, ingested_at=T0,
    )
    base.update(values)
    return tuple(base[f] for f in FIELDS)


def _table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_having_tests_unrounded_sums_and_shows_rounded(spark, scratch_dir):
    rows = [
        _line(row_id=1, city="Kept", sales=20000.0, profit=999.996),
        _line(row_id=2, city="Too profitable", sales=20000.0, profit=1000.0),
        _line(row_id=3, city="Too small", sales=10000.0, profit=1.0),
        _line(row_id=4, city="No profit known", sales=50000.0, profit=None),
    ]
    _table(spark, scratch_dir, "order_lines", rows, RAW_ORDER_LINE_SCHEMA)
    got = [tuple(r) for r in ol.low_profit_cities(spark, scratch_dir).collect()]
    assert got == [("Kept", 20000.0, 1000.0)]


def test_top_k_tie_keeps_smaller_name(spark, scratch_dir):
    rows = [
        _line(row_id=1, product_name="b", sales=5.0),
        _line(row_id=2, product_name="a", sales=5.0),
        _line(row_id=3, product_name="c", sales=9.0),
        _line(row_id=4, product_name="d", sales=None),
    ]
    _table(spark, scratch_dir, "order_lines", rows, RAW_ORDER_LINE_SCHEMA)
    got = [tuple(r) for r in ol.top_products_by_revenue(spark, scratch_dir, k=2).collect()]
    assert got == [("c", 9.0), ("a", 5.0)]
    everything = [tuple(r) for r in ol.top_products_by_revenue(spark, scratch_dir, k=10).collect()]
    assert everything[-1] == ("d", None)


def test_duplicate_audit_counts_null_as_duplicate(spark, scratch_dir):
    rows = [_line(row_id=k) for k in (1, 1, 2, None)]
    _table(spark, scratch_dir, "order_lines", rows, RAW_ORDER_LINE_SCHEMA)
    assert tuple(ol.row_id_duplicate_audit(spark, scratch_dir).first()) == (4, 2, 2)


def test_month_names_and_half_cent_rounding(spark, scratch_dir):
    rows = [
        _line(row_id=1, order_date="9/1/2016", sales=0.005),
        _line(row_id=2, order_date="9/30/2017", sales=0.0),
        _line(row_id=3, order_date="bad", sales=2.0),
        _line(row_id=4, order_date="12/31/2015", sales=-0.005),
    ]
    _table(spark, scratch_dir, "order_lines", rows, RAW_ORDER_LINE_SCHEMA)
    got = [tuple(r) for r in ol.monthly_revenue(spark, scratch_dir).collect()]
    assert got == [(None, 2.0), ("September", 0.01), ("December", -0.01)]


def test_date_text_forms(spark):
    df = spark.createDataFrame(
        [("3/7/2019",), ("03/07/2019",), ("2/30/2019",), (" 3/7/2019 ",), ("2019-03-07",), (None,)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_mdy_date("s")).collect()]
    d = dt.date(2019, 3, 7)
    assert got == [d, d, None, d, None, None]


ORDERS = "order_id bigint, customer_id bigint, order_date date, status string, total_amount decimal(12,2), batch_id bigint"
PRODUCTS = (
    "product_id bigint, product_name string, category string, brand string, "
    "unit_price decimal(10,2), stock_qty int, batch_id bigint"
)


def test_delivery_split_null_status_and_empty_table(spark, scratch_dir):
    day = dt.date(2024, 8, 1)
    rows = [(1, 7, day, "Delivered", Decimal("1.00"), 0), (2, 7, day, None, None, 0),
            (3, 7, day, "delivered", Decimal("2.00"), 0)]
    _table(spark, scratch_dir, "shop_orders", rows, ORDERS)
    assert tuple(shop.shop_delivery_split(spark, scratch_dir).first()) == (1, 1)
    empty = f"{scratch_dir}/empty"
    _table(spark, empty, "shop_orders", [], ORDERS)
    assert tuple(shop.shop_delivery_split(spark, empty).first()) == (None, None)


def test_price_tier_edges(spark, scratch_dir):
    prices = ["999.99", "1000.00", "3000.00", "3000.01", None]
    rows = [(i, f"p{i}", "Home", "B", Decimal(p) if p else None, 1, 0) for i, p in enumerate(prices)]
    _table(spark, scratch_dir, "shop_products", rows, PRODUCTS)
    got = [r.price_tier for r in shop.shop_price_tiers(spark, scratch_dir).orderBy("product_name").collect()]
    assert got == ["Budget", "Mid-Range", "Mid-Range", "Premium", "Premium"]


def test_strict_date_parsing_fails_on_bad_text(spark):
    import pytest

    good = spark.createDataFrame([("3/7/2019",), (None,)], "s string")
    assert [r[0] for r in good.select(parse_mdy_date("s", strict=True)).collect()] == [
        dt.date(2019, 3, 7), None
    ]
    bad = spark.createDataFrame([("2/30/2019",)], "s string")
    with pytest.raises(Exception, match="unreadable month/day/year date: 2/30/2019"):
        bad.select(parse_mdy_date("s", strict=True)).collect()
