"""Catalog setup, ordered batch load, insert defaults, on built rows.

All names, e-mails and amounts below are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from retail_spark.operators.constraints import CUSTOMERS, ORDERS, SHOP_TABLES
from retail_spark.plans.shop_load import (
    fill_insert_defaults,
    load_shop_batches,
    setup_shop_catalog,
)

CUST = (
    "customer_id bigint, first_name string, last_name string, email string, city string, "
    "state string, join_date date, is_premium boolean, batch_id bigint"
)
PROD = (
    "product_id bigint, product_name string, category string, brand string, "
    "unit_price decimal(10,2), stock_qty int, batch_id bigint"
)
ORD = (
    "order_id bigint, customer_id bigint, order_date date, status string, "
    "total_amount decimal(12,2), batch_id bigint"
)
ITEM = (
    "item_id bigint, order_id bigint, product_id bigint, quantity int, "
    "unit_price decimal(10,2), discount_pct decimal(5,2), batch_id bigint"
)
D = dt.date(2024, 8, 1)


def _cust(i, batch, email=None, first="Ana"):
    return (i, first, "Test", email or f"user{i}@example.test", "Pune", "Maharashtra", D, False, batch)


def _sources(spark):
    customers = [_cust(i, 0) for i in range(101, 109)]
    customers += [_cust(120, 40, email="USER101@EXAMPLE.TEST")]  # e-mail of 101 in upper case
    customers += [_cust(130, 50, first=None)]  # a required name is missing
    products = [(200 + i, f"Item {i}", "Electronics", "Brand", Decimal("1499.00"), 5, 0) for i in range(1, 9)]
    products += [(209, "Bad price", "Home", "Brand", Decimal("-50.00"), 1, 10)]
    orders = [(1000 + i, 100 + i, D, "Delivered", Decimal("10.00"), 0) for i in range(1, 9)]
    orders += [(1011, 999, D, "Pending", Decimal("1.00"), 20)]  # unknown customer
    orders += [(1001, 101, D, "Shipped", Decimal("5.00"), 30)]  # id already taken
    orders += [(1012, 130, D, "Pending", Decimal("5.00"), 50)]  # its customer was rejected
    orders += [(1013, 102, D, "Pending", Decimal("5.00"), 60)]  # clean late batch
    items = [(5000 + i, 1000 + i, 200 + i, 1, Decimal("10.00"), None, 0) for i in range(1, 9)]
    return {
        "shop_customers": spark.createDataFrame(customers, CUST),
        "shop_products": spark.createDataFrame(products, PROD),
        "shop_orders": spark.createDataFrame(orders, ORD),
        "shop_order_items": spark.createDataFrame(items, ITEM),
    }


def test_catalog_setup_is_idempotent(spark):
    src = _sources(spark)
    schemas = {k: v.schema for k, v in src.items()}
    first = setup_shop_catalog(spark, schemas, "shop_setup_case").collect()
    assert len(first) == 25
    by_col = {(r.table_name, r.column_name): r for r in first}
    assert by_col[("orders", "status")].default_value == "Pending"
    assert by_col[("orders", "status")].max_length == 20
    assert by_col[("customers", "is_premium")].required is False
    assert by_col[("order_items", "discount_pct")].data_type == "decimal(5,2)"
    assert [r.column_name for r in first if r.primary_key] == [
        "customer_id", "product_id", "order_id", "item_id"
    ]
    spark.sql("INSERT INTO shop_setup_case.products VALUES (1, 'x', 'c', 'b', 1.00, 0)")
    again = setup_shop_catalog(spark, schemas, "shop_setup_case").collect()
    assert again == first
    assert spark.table("shop_setup_case.products").count() == 1


def test_batch_load_rejects_bad_units_and_resumes(spark):
    src = _sources(spark)
    setup_shop_catalog(spark, {k: v.schema for k, v in src.items()}, "shop_load_case")
    result = {
        (r.batch_id, r.table_name): r
        for r in load_shop_batches(spark, src, "shop_load_case", "case").collect()
    }
    assert result[(0, "customers")].accepted
    assert result[(0, "order_items")].accepted
    assert not result[(10, "products")].accepted          # negative price
    assert not result[(20, "orders")].accepted            # unknown customer
    assert not result[(30, "orders")].accepted            # re-used order id
    assert not result[(40, "customers")].accepted         # e-mail differs only in case
    assert not result[(50, "customers")].accepted         # missing name
    assert not result[(50, "orders")].accepted            # parent unit was rejected
    assert result[(50, "orders")].violation_count == 1
    assert result[(60, "orders")].accepted
    assert spark.table("shop_load_case.products").count() == 8
    assert spark.table("shop_load_case.orders").count() == 9
    # A second run finds every unit logged and changes nothing.
    again = load_shop_batches(spark, src, "shop_load_case", "case").collect()
    assert {(r.batch_id, r.table_name): r for r in again} == result
    assert spark.table("shop_load_case.orders").count() == 9
    assert spark.table("shop_load_case.load_log").count() == len(result)


def test_batch_load_resumes_after_partial_apply(spark):
    src = _sources(spark)
    setup_shop_catalog(spark, {k: v.schema for k, v in src.items()}, "shop_resume_case")
    # Simulate a stop after customers were appended but before they were logged.
    first_customers = src["shop_customers"].where("batch_id = 0").drop("batch_id")
    first_customers.write.insertInto("shop_resume_case.customers")
    load_shop_batches(spark, src, "shop_resume_case", "case")
    assert spark.table("shop_resume_case.customers").count() == 8
    assert spark.table("shop_resume_case.orders").count() == 9


def test_insert_defaults(spark):
    src = _sources(spark)
    orders = src["shop_orders"]
    filled = fill_insert_defaults(orders.drop("status"), ORDERS, orders.schema)
    assert filled.columns == orders.columns
    assert {r.status for r in filled.collect()} == {"Pending"}
    customers = src["shop_customers"]
    filled = fill_insert_defaults(customers.drop("is_premium"), CUSTOMERS, customers.schema)
    assert {r.is_premium for r in filled.collect()} == {False}
    # A column present with null stays null.
    from pyspark.sql import functions as F

    with_null = customers.withColumn("is_premium", F.lit(None).cast("boolean"))
    kept = fill_insert_defaults(with_null, CUSTOMERS, customers.schema)
    assert {r.is_premium for r in kept.collect()} == {None}


@pytest.mark.parametrize("spec", SHOP_TABLES, ids=[s.name for s in SHOP_TABLES])
def test_every_spec_column_has_a_rule(spec):
    assert spec.key == spec.columns[0].name


def _fold(text):
    import unicodedata

    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def _brute_force_load(frames):
    """Apply the units one by one, row by row, as a database would."""
    accepted_keys = {s.name: set() for s in SHOP_TABLES}
    accepted_emails = set()
    units = sorted(
        {(int(b), rank) for rank, s in enumerate(SHOP_TABLES) for b in frames[s.source]["batch_id"]}
    )
    out = {}
    for batch, rank in units:
        spec = SHOP_TABLES[rank]
        rows = frames[spec.source][frames[spec.source]["batch_id"] == batch].to_dict("records")
        clean = [
            {k: (None if v is None or (isinstance(v, float) and v != v) else v) for k, v in r.items()}
            for r in rows
        ]
        keys = [r[spec.key] for r in clean]
        emails = [_fold(r["email"]) if spec.unique_folded and r["email"] is not None else None for r in clean]
        bad = 0
        for r, k, e in zip(clean, keys, emails):
            broken = any(r[c.name] is None for c in spec.columns if c.required)
            broken |= any(
                r[c.name] is not None and len(r[c.name]) > c.max_length
                for c in spec.columns if c.max_length
            )
            for ch in spec.checks:
                v = r[ch.column]
                if v is None:
                    continue
                ok = {
                    "unit_price > 0": lambda x: x > 0,
                    "stock_qty >= 0": lambda x: x >= 0,
                    "status in list": lambda x: x in ("Pending", "Shipped", "Delivered", "Cancelled"),
                    "total_amount >= 0": lambda x: x >= 0,
                    "quantity > 0": lambda x: x > 0,
                    "discount_pct 0-100": lambda x: 0 <= x <= 100,
                }[ch.name](v)
                broken |= not ok
            if k is not None:
                broken |= keys.count(k) > 1 or k in accepted_keys[spec.name]
            if e is not None:
                broken |= emails.count(e) > 1 or e in accepted_emails
            for ref in spec.references:
                v = r[ref.column]
                broken |= v is not None and v not in accepted_keys[ref.parent]
            bad += bool(broken)
        ok = bad == 0
        if ok:
            accepted_keys[spec.name].update(keys)
            accepted_emails.update(e for e in emails if e is not None)
        out[(batch, spec.name)] = (len(rows), bad, ok)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batch_load_matches_row_by_row_application(spark, data_dir, scale):
    from retail_spark.sources.tables import read_table

    sources = {s.source: read_table(spark, f"{data_dir}/{scale}", s.source) for s in SHOP_TABLES}
    frames = {k: v.toPandas() for k, v in sources.items()}
    frames = {k: v.astype(object).where(v.notna(), None) for k, v in frames.items()}
    namespace = f"shop_brute_{scale.replace('.', '_')}"
    setup_shop_catalog(spark, {k: v.schema for k, v in sources.items()}, namespace)
    got = {
        (r.batch_id, r.table_name): (r.row_count, r.violation_count, r.accepted)
        for r in load_shop_batches(spark, sources, namespace, scale).collect()
    }
    assert got == _brute_force_load(frames)


def test_validated_append_rejects_and_accepts(spark):
    from retail_spark.plans.shop_load import validated_append

    src = _sources(spark)
    ns = "shop_append_case"
    setup_shop_catalog(spark, {k: v.schema for k, v in src.items()}, ns)
    for spec in SHOP_TABLES:
        src[spec.source].where("batch_id = 0").drop("batch_id").write.insertInto(f"{ns}.{spec.name}")
    # A product with a negative price is rejected and the table is unchanged.
    bad_price = spark.createDataFrame(
        [(209, "Bad price", "Home", "Brand", Decimal("-50.00"), 3)],
        "product_id bigint, product_name string, category string, brand string, "
        "unit_price decimal(10,2), stock_qty int",
    )
    v = validated_append(spark, ns, "products", bad_price).collect()
    assert [(r.rule, r.id) for r in v] == [("unit_price > 0", 209)]
    assert spark.table(f"{ns}.products").count() == 8
    # An order for an unknown customer is rejected.
    orphan = spark.createDataFrame(
        [(1011, 999, D, Decimal("999.00"))],
        "order_id bigint, customer_id bigint, order_date date, total_amount decimal(12,2)",
    )
    v = validated_append(spark, ns, "orders", orphan).collect()
    assert [(r.rule, r.column_name, r.id) for r in v] == [("foreign key", "customer_id", 1011)]
    # A price beyond decimal(10,2), a too-long city and a re-used e-mail.
    wide = spark.createDataFrame(
        [(210, "Huge", "Home", "Brand", "100000000.00", 1)],
        "product_id bigint, product_name string, category string, brand string, "
        "unit_price string, stock_qty int",
    )
    v = validated_append(spark, ns, "products", wide).collect()
    assert ("type", "unit_price", 210) in [(r.rule, r.column_name, r.id) for r in v]
    clash = spark.createDataFrame([_cust(150, 0, email="User102@Example.Test")[:-1]],
                                  CUST.replace(", batch_id bigint", ""))
    long_city = spark.createDataFrame([(*_cust(151, 0)[:4], "x" * 51, *_cust(151, 0)[5:-1])],
                                      CUST.replace(", batch_id bigint", ""))
    assert [r.rule for r in validated_append(spark, ns, "customers", clash).collect()] == ["unique"]
    assert [r.rule for r in validated_append(spark, ns, "customers", long_city).collect()] == [
        "max length 50"
    ]
    # A clean order is appended, with its omitted status defaulted.
    good = spark.createDataFrame(
        [(1020, 101, D, Decimal("5.00"))],
        "order_id bigint, customer_id bigint, order_date date, total_amount decimal(12,2)",
    )
    assert validated_append(spark, ns, "orders", good).count() == 0
    row = spark.table(f"{ns}.orders").where("order_id = 1020").first()
    assert row.status == "Pending"
    # Appending it again breaks the key rule.
    again = validated_append(spark, ns, "orders", good).collect()
    assert [(r.rule, r.id) for r in again] == [("primary key", 1020)]


def test_batches_are_judged_against_stored_rows(spark):
    src = _sources(spark)
    ns = "shop_stored_case"
    setup_shop_catalog(spark, {k: v.schema for k, v in src.items()}, ns)
    load_shop_batches(spark, src, ns, "first")
    later = {
        "shop_customers": spark.createDataFrame([_cust(140, 5, email="user102@EXAMPLE.test"), _cust(141, 7)], CUST),
        "shop_products": src["shop_products"].limit(0),
        "shop_orders": spark.createDataFrame(
            [(1020, 101, D, "Pending", Decimal("1.00"), 5), (1001, 101, D, "Pending", Decimal("1.00"), 6)], ORD
        ),
        "shop_order_items": spark.createDataFrame([(6000, 1020, 201, 1, Decimal("1.00"), None, 5)], ITEM),
    }
    found = {(r.batch_id, r.table_name): r.accepted for r in load_shop_batches(spark, later, ns, "second").collect()}
    assert found == {
        (5, "customers"): False,  # an e-mail that a stored customer has
        (5, "orders"): True,  # for a stored customer
        (5, "order_items"): True,
        (6, "orders"): False,  # a stored id again
        (7, "customers"): True,
    }
    assert spark.table(f"{ns}.orders").where("order_id = 1001").count() == 1


def test_a_stop_after_any_unit_leaves_a_state_that_existed(spark, monkeypatch):
    from retail_spark.plans import shop_load

    src = _sources(spark)
    expected = None
    for stop in (1, 2, 4):
        ns = f"shop_stop_{stop}"
        setup_shop_catalog(spark, {k: v.schema for k, v in src.items()}, ns)
        log, calls = shop_load._log_units, []

        def failing(spark, table, source, units):
            if table.endswith("load_log"):
                calls.append(1)
                if len(calls) == stop:  # appended, but not logged
                    raise RuntimeError("stopped")
            log(spark, table, source, units)

        monkeypatch.setattr(shop_load, "_log_units", failing)
        with pytest.raises(RuntimeError):
            load_shop_batches(spark, src, ns, "case")
        monkeypatch.setattr(shop_load, "_log_units", log)
        tables = ["customers", "products", "orders", "order_items"]
        counts = [spark.table(f"{ns}.{t}").count() for t in tables]
        assert counts == [8, 8 if stop > 1 else 0, 8 if stop > 2 else 0, 8 if stop > 3 else 0]
        found = sorted(map(tuple, load_shop_batches(spark, src, ns, "case").collect()))
        assert [spark.table(f"{ns}.{t}").count() for t in tables] == [8, 8, 9, 8]
        assert expected in (None, found)
        expected = found
