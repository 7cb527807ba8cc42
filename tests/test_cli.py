"""The command-line runner."""

from retail_spark.__main__ import jobs, main
from tests.conftest import data_root


def test_jobs_are_discovered():
    found = jobs()
    for name in ("listings_clean", "top_products_by_revenue", "shop_batch_load", "shop_price_tiers", "shop_checked_inserts", "customer_rfm_scores"):
        assert name in found


def test_runs_a_job_to_parquet(spark, scratch_dir):
    out = f"{scratch_dir}/top"
    assert main(["top_products_by_revenue", f"{data_root()}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["product_name", "revenue"]


def test_nested_columns_are_refused_for_csv(spark, scratch_dir):
    import pytest

    with pytest.raises(SystemExit):
        main(["shop_email_duplicates", f"{data_root()}/odd", "--output", f"{scratch_dir}/x", "--format", "csv"])
