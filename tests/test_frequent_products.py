"""Bounds of the frequent-product summary. All order lines are made up for the test."""

import random
from collections import Counter

import pytest

from retail_spark.operators.loading import RAW_ORDER_LINE_SCHEMA
from retail_spark.streaming.frequent import combine, frequent_products, summarise


@pytest.mark.parametrize("order", ["mixed", "rare first", "frequent first"])
def test_bounds_hold_over_restarts(spark, scratch_dir, order):
    share, rng = 0.05, random.Random(1)
    products = [f"p{i}" for i in range(12) for _ in range(2 + 12 * i)] + [f"rare{i}" for i in range(700)] + [None] * 5
    rng.shuffle(products)
    if order != "mixed":
        products.sort(key=lambda x: (x or "").startswith("rare"), reverse=order == "rare first")
    place = RAW_ORDER_LINE_SCHEMA.fieldNames().index("product_id")
    done = []
    for start in range(0, len(products), 400):
        part = products[start : start + 400]
        rows = [tuple(p if i == place else None for i in range(len(RAW_ORDER_LINE_SCHEMA))) for p in part]
        spark.createDataFrame(rows, RAW_ORDER_LINE_SCHEMA).repartition(2).write.mode("append").parquet(f"{scratch_dir}/lines")
        found = frequent_products(spark, f"{scratch_dir}/lines", f"{scratch_dir}/out", share, files_per_batch=1).collect()
        done += part
        true = Counter(done)
        listed = {r.product_id for r in found}
        assert {p for p, n in true.items() if p and n >= share * len(done)} <= listed
        for r in found:
            assert r.line_count - r.max_error <= true[r.product_id] <= r.line_count
            assert r.max_error <= share * len(done) / 2
            assert true[r.product_id] >= share * len(done) / 2
    assert found[0].max_error > 0 and len(listed) > 3


def test_summaries_of_parts_combine(spark):
    lines = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 'often', concat('p', id)) AS product_id")
    parts = [combine(summarise(lines.where(f"id % 2 = {x}")), 40) for x in (0, 1)]
    whole = combine(parts[0].union(parts[1]), 40).collect()
    assert len(whole) <= 41
    error, count = whole[0].error, {r.product_id: r.n for r in whole[1:]}["often"]
    assert count <= 3000 <= count + error and error <= whole[0].lines / 40
