"""Physical-plan checks: filters and projections reach the Parquet scan, no
Python UDF runs in a query, table-wide order work is partitioned by block."""

import pytest

from retail_spark.plans import listings, order_lines, shop
from tests.conftest import data_root


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


ALL_JOBS = [
    order_lines.top_products_by_revenue,
    order_lines.region_unique_customers,
    order_lines.city_revenue_case_insensitive,
    order_lines.monthly_revenue_by_year,
    order_lines.ship_delay_by_mode,
    listings.listings_top_rated,
    listings.listings_dedupe,
    shop.shop_category_revenue,
    shop.shop_order_total_mismatch,
    shop.shop_email_duplicates,
    shop.shop_not_null_violations,
]


@pytest.mark.parametrize("job", ALL_JOBS, ids=[j.__name__ for j in ALL_JOBS])
def test_no_python_in_plan(spark, job):
    plan = _plan(job(spark, f"{data_root()}/sf0.01"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_equality_filter_is_pushed(spark):
    plan = _plan(order_lines.first_class_lines(spark, f"{data_root()}/sf0.01"))
    assert "PushedFilters: [IsNotNull(ship_mode), EqualTo(ship_mode,First Class)]" in plan


def test_year_filter_becomes_a_pushed_date_range(spark):
    plan = _plan(shop.shop_customers_joined(spark, f"{data_root()}/sf0.01"))
    assert "GreaterThanOrEqual(join_date,2024-01-01)" in plan
    assert "LessThan(join_date,2025-01-01)" in plan
    assert "EqualTo(state,Marricia)" in plan


def test_projection_reads_only_needed_columns(spark):
    plan = _plan(order_lines.top_products_by_revenue(spark, f"{data_root()}/sf0.01"))
    assert "ReadSchema: struct<product_name:string,sales:double>" in plan


def test_aggregates_combine_map_side(spark):
    plan = _plan(order_lines.top_customers_by_profit(spark, f"{data_root()}/sf0.01"))
    assert "partial_sum" in plan
    assert "TakeOrderedAndProject" in plan


def test_forward_fill_window_is_per_block(spark):
    df = listings.listings_forward_fill(spark, f"{data_root()}/sf0.01")
    plan = _plan(df)
    assert "hashpartitioning(_block" in plan
    # The only single-partition step is the per-block carry table.
    assert plan.count("SinglePartition") <= 1


def test_row_ordinal_uses_a_broadcast_offset_table_not_a_window(spark):
    plan = _plan(listings.listings_row_ordinal(spark, f"{data_root()}/sf0.01"))
    assert "BroadcastHashJoin" in plan
    # The only window runs over the per-block counts, and the only shuffle
    # by block is that count, combined map-side to one row per block.
    assert plan.count("Window [") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count(1)" in plan


def test_skewed_outer_join_is_rewritten(spark):
    plan = _plan(shop.shop_customers_left_all(spark, f"{data_root()}/sf0.01"))
    assert "LeftOuter" not in plan and "LeftAnti" in plan
