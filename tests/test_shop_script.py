"""A small shop end to end: five customers, six products, seven orders and
ten items, with every report's result worked out by hand, and two inserts
that must be rejected. All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from retail_spark.plans import shop
from retail_spark.plans.shop_load import setup_shop_catalog, validated_append
from tests.test_shop_load import CUST, ITEM, ORD, PROD

PRICES = {11: ("Electronics", 2450), 12: ("Electronics", 650), 13: ("Garden", 120),
          14: ("Garden", 3900), 15: ("Toys", 1040), 16: ("Toys", 75)}
ORDERS = [(71, 31, 4, "Pending", 770, [12, 13]), (72, 32, 9, "Delivered", 2450, [11]),
          (73, 32, 14, "Delivered", 4020, [13, 14]), (74, 33, 17, "Cancelled", 75, [16]),
          (75, 34, 21, "Shipped", 1115, [15, 16]), (76, 35, 23, "Delivered", 1040, [15]),
          (77, 31, 30, "Shipped", 650, [12])]


@pytest.fixture(scope="module")
def scenario(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("shop_scenario"))
    customers = [
        (i, f"First{i}", f"Last{i}", f"c{i}@example.test", f"City{i}",
         "Ohio" if i in (32, 35) else "Utah", dt.date(2023, i % 12 + 1, 5), False, 0)
        for i in range(31, 36)
    ]
    products = [(p, f"Item {p}", c, "Brand", Decimal(price), 10, 0) for p, (c, price) in PRICES.items()]
    orders = [(o, c, dt.date(2024, 8, d), s, Decimal(t), 0) for o, c, d, s, t, _ in ORDERS]
    items, n = [], 0
    for o, _, _, _, _, prods in ORDERS:
        for p in prods:
            n += 1
            items.append((n, o, p, 1, Decimal(PRICES[p][1]), Decimal("5.00"), 0))
    assert len(items) == 10
    for name, rows, schema in (("shop_customers", customers, CUST), ("shop_products", products, PROD),
                               ("shop_orders", orders, ORD), ("shop_order_items", items, ITEM)):
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return base


def _ids(df, col):
    return sorted(r[col] for r in df.collect())


def test_scans_and_filters(spark, scenario):
    assert shop.shop_customers_all(spark, scenario).count() == 5
    assert shop.shop_customer_cities(spark, scenario).count() == 5
    assert _ids(shop.shop_categories(spark, scenario), "category") == ["Electronics", "Garden", "Toys"]
    assert _ids(shop.shop_delivered_orders(spark, scenario), "order_id") == [72, 73, 76]
    assert _ids(shop.shop_products_over_price(spark, scenario), "product_id") == [11]
    joined = shop.shop_customers_joined(spark, scenario, year=2023, state="Ohio")
    assert _ids(joined, "customer_id") == [32, 35]
    assert _ids(shop.shop_active_orders(spark, scenario), "order_id") == [73, 75, 76]


def test_aggregates(spark, scenario):
    assert shop.shop_order_count(spark, scenario).first().order_count == 7
    assert shop.shop_delivered_revenue(spark, scenario).first().revenue == Decimal("7510.00")
    avg = {r.category: r.avg_unit_price for r in shop.shop_category_avg_price(spark, scenario).collect()}
    assert avg == {"Electronics": Decimal("1550.000000"), "Garden": Decimal("2010.000000"),
                   "Toys": Decimal("557.500000")}
    summary = [tuple(r) for r in shop.shop_status_summary(spark, scenario).collect()]
    assert summary == [("Delivered", 3, Decimal("7510.00")), ("Shipped", 2, Decimal("1765.00")),
                       ("Pending", 1, Decimal("770.00")), ("Cancelled", 1, Decimal("75.00"))]
    ranges = {r.category: (r.most_expensive, r.cheapest)
              for r in shop.shop_category_price_range(spark, scenario).collect()}
    assert ranges == {"Electronics": (Decimal("2450.00"), Decimal("650.00")),
                      "Garden": (Decimal("3900.00"), Decimal("120.00")),
                      "Toys": (Decimal("1040.00"), Decimal("75.00"))}
    assert _ids(shop.shop_expensive_categories(spark, scenario), "category") == ["Garden"]
    assert tuple(shop.shop_delivery_split(spark, scenario).first()) == (3, 4)


def test_joins_and_tiers(spark, scenario):
    for job in (shop.shop_orders_with_customer, shop.shop_customer_orders):
        rows = job(spark, scenario).collect()
        assert len(rows) == 7 and all(None not in tuple(r) for r in rows)
    assert shop.shop_order_lines(spark, scenario).count() == 10
    left = shop.shop_customers_left_all(spark, scenario).collect()
    right = shop.shop_customers_right_all(spark, scenario).collect()
    assert len(left) == len(right) == 7 and sorted(left) == sorted(right)
    assert len(left[0]) == 15
    tiers = {}
    for r in shop.shop_price_tiers(spark, scenario).collect():
        tiers.setdefault(r.price_tier, []).append(int(r.product_name.split()[-1]))
    assert {k: sorted(v) for k, v in tiers.items()} == {
        "Budget": [12, 13, 16], "Mid-Range": [11, 15], "Premium": [14]
    }


def test_bad_inserts_are_rejected(spark, scenario):
    from pyspark.sql import functions as F

    ns = "shop_scenario"
    sources = {n: spark.read.parquet(f"{scenario}/{n}.parquet")
               for n in ("shop_customers", "shop_products", "shop_orders", "shop_order_items")}
    setup_shop_catalog(spark, {k: v.schema for k, v in sources.items()}, ns)
    for name, table in (("shop_customers", "customers"), ("shop_products", "products"),
                        ("shop_orders", "orders"), ("shop_order_items", "order_items")):
        sources[name].drop("batch_id").write.insertInto(f"{ns}.{table}")
    product = spark.createDataFrame(
        [(17, "Unpriced kite", "Toys", "Brand", Decimal("0.00"), 3)],
        "product_id bigint, product_name string, category string, brand string, "
        "unit_price decimal(10,2), stock_qty int",
    )
    assert [r.rule for r in validated_append(spark, ns, "products", product).collect()] == ["unit_price > 0"]
    assert spark.table(f"{ns}.products").count() == 6
    order = spark.createDataFrame([(78, 40, "Shipped", Decimal("12.50"))],
                                  "order_id bigint, customer_id bigint, status string, total_amount decimal(12,2)")
    order = order.withColumn("order_date", F.current_date())
    assert [r.rule for r in validated_append(spark, ns, "orders", order).collect()] == ["foreign key"]
    assert spark.table(f"{ns}.orders").count() == 7
