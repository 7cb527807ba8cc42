"""Listing jobs against SQL (DuckDB) and against hand-built edge cases."""

import math

import pytest
from pyspark.sql import Row

from retail_spark.operators.cleaning import dedupe_first, sale_band
from retail_spark.operators.ordering import forward_fill, row_ordinal
from retail_spark.operators.quantiles import approx_median, exact_median
from retail_spark.plans import listings as ls
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (ls.listings_head, ls.LISTINGS_HEAD_SQL, True),
    (ls.listings_tail, ls.LISTINGS_TAIL_SQL, True),
    (ls.listings_null_mask, ls.LISTINGS_NULL_MASK_SQL, False),
    (ls.listings_row_ordinal, ls.LISTINGS_ROW_ORDINAL_SQL, False),
    (ls.listings_fill_constants, ls.LISTINGS_FILL_CONSTANTS_SQL, False),
    (ls.listings_forward_fill, ls.LISTINGS_FORWARD_FILL_SQL, False),
    (ls.listings_fill_median, ls.LISTINGS_FILL_MEDIAN_SQL, False),
    (ls.listings_drop_null_rows, ls.LISTINGS_DROP_NULL_ROWS_SQL, False),
    (ls.listings_dedupe, ls.LISTINGS_DEDUPE_SQL, False),
    (ls.listings_sale_bins, ls.LISTINGS_SALE_BINS_SQL, False),
    (ls.listings_top_rated, ls.LISTINGS_TOP_RATED_SQL, False),
    (ls.listings_product_titles, ls.LISTINGS_PRODUCT_TITLES_SQL, False),
    (ls.listings_without_reviews, ls.LISTINGS_WITHOUT_REVIEWS_SQL, False),
    (ls.listings_shape, ls.LISTINGS_SHAPE_SQL, False),
    (ls.cleaned_listings, ls.LISTINGS_CLEAN_SQL, False),
    (ls.listings_clean, ls.LISTINGS_CLEAN_SQL, False),
    (ls.listings_seller_summary, ls.LISTINGS_SELLER_SUMMARY_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, ordered, scale):
    base = f"{data_root()}/{scale}"
    got = job(spark, base).collect()
    assert_same_rows(got, duckdb_rows(sql, base), ordered=ordered)


def test_profile_counts(spark):
    base = f"{data_root()}/odd"
    rows = {r.column_name: r for r in ls.listings_profile(spark, base).collect()}
    assert [rows[c].position for c in ["line_no", "what_customers_said"]] == [1, 10]
    assert rows["discount"].filled_null_count == 0
    assert rows["seller_name"].filled_null_count == 0
    assert rows["rating"].data_type == "double"
    assert rows["rating"].filled_null_count == rows["rating"].null_count
    assert rows["variations"].filled_null_count <= rows["variations"].null_count


def test_sale_band_edges(spark):
    vals = [-1.0, -0.5, 0.0, 20.0, 20.01, 50.0, 100.0, 101.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "d double")
    got = [r[0] for r in df.select(sale_band("d")).collect()]
    assert got == [None, "No Sale", "No Sale", "Limited Offer", "Special Offer",
                   "Special Offer", "Mega Sale", None, None]


@pytest.mark.parametrize("blocks", [1, 2, 3, 7])
def test_forward_fill_any_block_count(spark, blocks):
    vals = [None, "a", None, None, None, None, "b", None]
    df = spark.createDataFrame([(i * 10, v) for i, v in enumerate(vals)], "k long, v string")
    got = sorted(forward_fill(df.repartition(3), ["k"], ["v"], blocks).collect())
    assert [r.v for r in got] == [None, "a", "a", "a", "a", "a", "b", "b"]


@pytest.mark.parametrize("blocks", [1, 4, 9])
def test_row_ordinal_dense(spark, blocks):
    keys = [5, 3, 100, 7, 42, 8, 1000, 2]
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(4)
    got = {r.k: r.row_index for r in row_ordinal(df, "k", "row_index", blocks).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_exact_median_even_odd_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (2.0,), (float("nan"),)], "x double")
    assert exact_median(df, "x", 3) == 1.5
    df = spark.createDataFrame([(3.0,), (1.0,), (2.0,), (2.0,), (9.0,)], "x double")
    assert exact_median(df, "x", 2) == 2.0
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 1, 1, 7, 8]], "x double")
    assert exact_median(df, "x", 2) == 3.0
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_median(empty, "x", None) is None


def test_approx_median_rank_bound(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/listings.parquet")
    present = [r.discount for r in df.select("discount").collect()
               if r.discount is not None and not math.isnan(r.discount)]
    v = approx_median(df, "discount")
    n = len(present)
    assert sum(x < v for x in present) <= 0.51 * n
    assert sum(x > v for x in present) <= 0.51 * n


def test_dedupe_keeps_first_and_is_idempotent(spark):
    rows = [Row(k=3, a="x", b=None), Row(k=1, a="x", b=None), Row(k=2, a="x", b=1.0),
            Row(k=4, a="x", b=float("nan")), Row(k=5, a="x", b=float("nan"))]
    df = spark.createDataFrame(rows, "k long, a string, b double")
    once = dedupe_first(df, ["k"])
    assert sorted(r.k for r in once.collect()) == [1, 2, 4]
    assert sorted(r.k for r in dedupe_first(once, ["k"]).collect()) == [1, 2, 4]


def test_unknown_column_drop_is_error(spark, data_dir):
    with pytest.raises(ValueError):
        ls.listings_without_reviews(spark, f"{data_dir}/sf0.001", column="no_such_column")


def test_clean_up_is_idempotent(spark, data_dir):
    from retail_spark.operators.cleaning import fill_listing_gaps

    cleaned = ls.cleaned_listings(spark, f"{data_dir}/odd")
    again = dedupe_first(
        fill_listing_gaps(cleaned.drop("sale"), "line_no"), ["row_index", "line_no"]
    )
    assert_same_rows(again.collect(), cleaned.drop("sale").collect())


def test_labelled_bins_general_edges(spark):
    from retail_spark.operators.cleaning import labelled_bins

    df = spark.createDataFrame([(0.0,), (1.0,), (1.5,), (3.0,), (3.5,)], "x double")
    got = [r[0] for r in df.select(labelled_bins("x", [0, 1, 3], ["low", "high"])).collect()]
    assert got == [None, "low", "high", "high", None]
    with pytest.raises(ValueError):
        labelled_bins("x", [0, 1], ["a", "b"])


def test_collated_equality_ignores_case_and_accents(spark):
    from pyspark.sql import functions as F

    from retail_spark.functions.text import collated, fold_key

    df = spark.createDataFrame([("Émile",), ("emile",), ("EMILE",)], "s string")
    assert df.select(collated("s").alias("c")).distinct().count() == 1
    assert df.select(fold_key(F.col("s")).alias("k")).distinct().collect()[0].k == "emile"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_matches_counting_after_running_the_fills(spark, scale):
    from retail_spark.operators.cleaning import fill_listing_gaps
    from retail_spark.operators.profiling import missing_counts

    base = f"{data_root()}/{scale}"
    df = spark.read.parquet(f"{base}/listings.parquet")
    want = missing_counts(df, after=fill_listing_gaps(df, "line_no")).collect()
    assert_same_rows(ls.listings_profile(spark, base).collect(), want)
