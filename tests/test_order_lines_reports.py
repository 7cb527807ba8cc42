"""Order-line reports against the same questions stated in SQL (DuckDB)."""

import pytest

from retail_spark.plans import order_lines as ol
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (ol.order_lines_row_count, ol.ORDER_LINES_ROW_COUNT_SQL, False),
    (ol.row_id_duplicate_audit, ol.ROW_ID_DUPLICATE_AUDIT_SQL, False),
    (ol.order_lines_bad_dates, ol.ORDER_LINES_BAD_DATES_SQL, False),
    (ol.order_lines_in_period, ol.ORDER_LINES_IN_PERIOD_SQL, False),
    (ol.first_class_lines, ol.FIRST_CLASS_LINES_SQL, False),
    (ol.negative_sales_lines, ol.NEGATIVE_SALES_LINES_SQL, False),
    (ol.category_line_totals, ol.CATEGORY_LINE_TOTALS_SQL, False),
    (ol.category_sales_stats, ol.CATEGORY_SALES_STATS_SQL, False),
    (ol.region_unique_customers, ol.REGION_UNIQUE_CUSTOMERS_SQL, False),
    (ol.segment_profit, ol.SEGMENT_PROFIT_SQL, True),
    (ol.top_products_by_revenue, ol.TOP_PRODUCTS_BY_REVENUE_SQL, True),
    (ol.top_categories_by_profit, ol.TOP_CATEGORIES_BY_PROFIT_SQL, True),
    (ol.top_customers_by_orders, ol.TOP_CUSTOMERS_BY_ORDERS_SQL, True),
    (ol.top_customers_by_profit, ol.TOP_CUSTOMERS_BY_PROFIT_SQL, True),
    (ol.monthly_revenue, ol.MONTHLY_REVENUE_SQL, True),
    (ol.monthly_revenue_by_year, ol.MONTHLY_REVENUE_BY_YEAR_SQL, False),
    (ol.low_profit_cities, ol.LOW_PROFIT_CITIES_SQL, True),
    (ol.city_revenue_case_insensitive, ol.CITY_REVENUE_CASE_INSENSITIVE_SQL, False),
    (ol.ship_delay_by_mode, ol.SHIP_DELAY_BY_MODE_SQL, False),
    (ol.order_lines_load, ol.ORDER_LINES_LOAD_SQL, False),
    (ol.order_lines_clustered_write, ol.ORDER_LINES_CLUSTERED_WRITE_SQL, False),
    (ol.order_lines_upsert_latest, ol.ORDER_LINES_UPSERT_LATEST_SQL, False),
    (ol.region_segment_revenue_rollup, ol.REGION_SEGMENT_REVENUE_ROLLUP_SQL, False),
    (ol.ship_sla_breaches, ol.SHIP_SLA_BREACHES_SQL, False),
    (ol.returns_by_product, ol.RETURNS_BY_PRODUCT_SQL, True),
]


# Reports whose SQL cannot state the library's tie-break among non-identical
# tied rows; compared only where ties are copies.
TIE_SENSITIVE = set()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, ordered, scale):
    if scale == "odd" and job in TIE_SENSITIVE:
        pytest.skip("the latest version among non-identical tied lines is not unique")
    base = f"{data_root()}/{scale}"
    got = job(spark, base).collect()
    assert_same_rows(got, duckdb_rows(sql, base), ordered=ordered)


def test_upsert_is_idempotent_and_order_free(spark, scratch_dir):
    from pyspark.sql import functions as F

    from retail_spark.operators.snapshots import merge_latest, read_latest

    base = f"{data_root()}/odd"
    lines = ol.typed_lines(spark, base)
    target = f"{scratch_dir}/latest"
    once = merge_latest(spark, lines, target, "row_id", ol.LATEST_ORDER).collect()
    twice = merge_latest(spark, lines, target, "row_id", ol.LATEST_ORDER).collect()
    assert_same_rows(once, twice)
    # Slices merged newest first give the same table.
    other = f"{scratch_dir}/sliced"
    cut = F.col("ingested_at") < F.lit("2016-06-01").cast("timestamp")
    merge_latest(spark, lines.where(~cut), other, "row_id", ol.LATEST_ORDER)
    merge_latest(spark, lines.where(cut), other, "row_id", ol.LATEST_ORDER)
    assert_same_rows(read_latest(spark, other).collect(), once)
    assert len(once) == lines.select("row_id").distinct().count()
    # Narrow buckets: later slices touch only some buckets, with the same result.
    narrow = f"{scratch_dir}/narrow"
    for lo, hi in [(0, 6000), (12000, 10**9), (3000, 13000)]:
        part = lines.where((F.col("row_id") >= lo) & (F.col("row_id") < hi))
        merge_latest(spark, part, narrow, "row_id", ol.LATEST_ORDER, bucket_width=1000)
    assert_same_rows(read_latest(spark, narrow).collect(), once)


def test_clustered_write_filters_match(spark, scratch_dir):
    import datetime as dt

    from retail_spark.operators.layout import date_range_filter, read_clustered, write_clustered

    base = f"{data_root()}/odd"
    typed = ol.typed_lines(spark, base)
    path = f"{scratch_dir}/clustered"
    write_clustered(typed, path, "order_date", ol.CLUSTER_COLUMNS)
    table = read_clustered(spark, path)
    assert_same_rows(table.select(*typed.columns).collect(), typed.collect())
    lo, hi = dt.date(2016, 3, 1), dt.date(2016, 5, 31)
    got = table.where(date_range_filter("order_date", lo, hi)).select(*typed.columns)
    want = typed.where(typed.order_date.between(lo, hi))
    assert_same_rows(got.collect(), want.collect())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_month" in plan
    for col, value in [("ship_mode", "First Class"), ("region", "West"), ("category", "Toys")]:
        got = table.where(table[col] == value).select(*typed.columns)
        assert_same_rows(got.collect(), typed.where(typed[col] == value).collect())


def test_ship_sla_breaches_bounds_and_counts(spark):
    base = f"{data_root()}/sf0.01"
    rows = ol.ship_sla_breaches(spark, base).collect()
    typed = ol.typed_lines(spark, base).where("order_date IS NOT NULL AND ship_date IS NOT NULL")
    days = {}
    for r in typed.select("ship_mode", "region", "order_date", "ship_date").collect():
        days.setdefault(r.ship_mode, []).append((r.region, (r.ship_date - r.order_date).days))
    for mode, pairs in days.items():
        values = [d for _, d in pairs]
        n = len(values)
        t = {r.threshold_days for r in rows if r.ship_mode == mode}
        assert len(t) == 1
        t = t.pop()
        assert sum(v < t for v in values) <= 0.91 * n
        assert sum(v > t for v in values) <= 0.11 * n
        for r in (r for r in rows if r.ship_mode == mode):
            mine = [d for g, d in pairs if g == r.region]
            assert r.line_count == len(mine)
            assert r.breach_count == sum(d > t for d in mine)


def test_approximate_quantiles_meet_rank_bounds(spark):
    import math

    base = f"{data_root()}/odd"
    got = {r.category: r for r in ol.category_sales_quantiles_approx(spark, base).collect()}
    values = {}
    for r in ol._lines(spark, base).select("category", "sales").collect():
        if r.sales is not None and not math.isnan(r.sales):
            values.setdefault(r.category, []).append(r.sales)
    assert set(got) == set(values)
    for cat, vs in values.items():
        n = len(vs)
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            assert v in vs
            assert sum(x < v for x in vs) <= (q + 0.01) * n
            assert sum(x > v for x in vs) <= (1 - q + 0.01) * n


def test_approximate_distinct_customers_within_five_percent(spark):
    base = f"{data_root()}/sf0.01"
    exact = {r.region: r.unique_customers for r in ol.region_unique_customers(spark, base).collect()}
    approx = {r.region: r.unique_customers for r in ol.region_unique_customers_approx(spark, base).collect()}
    assert set(exact) == set(approx)
    for region, n in exact.items():
        assert abs(approx[region] - n) <= 0.05 * n


def test_clustered_files_have_narrow_ranges(spark, scratch_dir):
    import glob

    import pyarrow.parquet as pq

    from retail_spark.operators.layout import write_clustered

    typed = ol.typed_lines(spark, f"{data_root()}/sf0.01")
    path = f"{scratch_dir}/clustered"
    write_clustered(typed, path, "order_date", ol.CLUSTER_COLUMNS, num_files=64, spread_cols=["row_id"])
    files = glob.glob(f"{path}/order_month=*/*.parquet")
    covering = 0
    for f in files:
        meta = pq.ParquetFile(f).metadata
        col = meta.schema.names.index("ship_mode")
        for g in range(meta.num_row_groups):
            stats = meta.row_group(g).column(col).statistics
            if stats is not None and stats.has_min_max and stats.min <= "First Class" <= stats.max:
                covering += 1
                break
    # Each month's rows are split into ship-mode ranges, so a ship-mode filter
    # can skip most files by their footer statistics.
    assert len(files) > 0 and covering <= 0.6 * len(files)


def test_merge_after_one_that_stopped_half_way(spark, scratch_dir):
    from retail_spark.operators.snapshots import merge_latest

    rows = spark.createDataFrame([(1, 5)], "k long, v long")
    target = f"{scratch_dir}/t"
    assert merge_latest(spark, rows.limit(0), target, "k", ["v"]).collect() == []
    # Leftovers of a merge that ended before it was recorded.
    rows.write.parquet(f"{target}/v00000001")
    assert [tuple(r) for r in merge_latest(spark, rows, target, "k", ["v"]).collect()] == [(1, 5)]
