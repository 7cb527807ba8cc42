"""Lost customers against SQL, and around leap days. Orders that a test builds itself are made up."""

import datetime as dt

import pytest

from retail_spark.plans.churn import CUSTOMER_CHURN_BY_MONTH_SQL, churn_by_month, customer_churn_by_month
from tests.oracle import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    assert_same_rows(customer_churn_by_month(spark, base).collect(), duckdb_rows(CUSTOMER_CHURN_BY_MONTH_SQL, base))


def test_leap_days_and_returning_customers(spark):
    rows = [("a", dt.date(2016, 2, 28)), ("b", dt.date(2016, 2, 29)), ("a", dt.date(2018, 5, 31)), (None, dt.date(2010, 1, 1)), ("c", None), ("d", dt.date(2019, 7, 1))]
    found = {(r.year, r.month): tuple(r)[2:] for r in churn_by_month(spark.createDataFrame(rows, "customer_id string, order_date date")).collect()}
    assert len(found) == 3 * 12 + 6
    assert found[2017, 2] == (2, 0, 0)
    assert found[2017, 3] == (2, 2, 2)
    assert found[2018, 4] == (2, 2, 0)
    assert found[2018, 5] == (2, 1, 0)
    assert found[2019, 5] == (2, 1, 0)
    assert found[2019, 6] == (2, 2, 1)
    assert found[2019, 7] == (3, 2, 0)
    assert churn_by_month(spark.createDataFrame([], "customer_id string, order_date date")).count() == 0
