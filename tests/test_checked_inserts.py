"""Single inserts against the rules, on top of stored rows. Rows that a test builds itself are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from retail_spark.operators.bucketed import append_rows, held_keys, insert_checked, open_bucketed
from retail_spark.operators.constraints import ORDERS
from retail_spark.plans.checked_inserts import SHOP_CHECKED_INSERTS_SQL, shop_checked_inserts
from tests.oracle import assert_same_rows, duckdb_rows

SCHEMA = "order_id long, customer_id long, order_date date, status string, total_amount decimal(12,2), batch_id long"
DAY = dt.date(2024, 5, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    assert_same_rows(shop_checked_inserts(spark, base).collect(), duckdb_rows(SHOP_CHECKED_INSERTS_SQL, base))


def test_later_runs_find_what_was_stored(spark, scratch_dir):
    customers = {"customers": spark.createDataFrame([(1,), (1,)], "customer_id long")}
    five, seven = Decimal(5), Decimal(7)
    rows = spark.createDataFrame([(10, 1, DAY, "Pending", five, 0), (10, 1, DAY, "Shipped", five, 0)], SCHEMA)
    table = open_bucketed(spark, f"{scratch_dir}/o'rders", rows.drop("batch_id").schema, "order_id")
    append_rows(rows, table, "order_id")

    def judge(*inserts):
        found = insert_checked(spark, table, ORDERS, spark.createDataFrame(inserts, SCHEMA), customers).collect()
        return sorted((r.order_id or 0, r.batch_id, r.violations) for r in found)

    good = (11, 1, DAY, "Pending", seven, 6)
    assert judge((10, 1, DAY, "Pending", five, 5), (11, 2, DAY, "Pending", seven, 5), good, good, (None, 1, DAY, "gone" * 6, None, 5)) == [
        (0, 5, ["not null", "length", "check"]),
        (10, 5, ["primary key"]),
        (11, 5, ["foreign key"]),
        (11, 6, []),
        (11, 6, ["primary key"]),
    ]
    # Another session knows the files, not the name of the table.
    spark.sql(f"DROP TABLE {table}")
    assert open_bucketed(spark, f"{scratch_dir}/o'rders", rows.drop("batch_id").schema, "order_id") == table
    assert judge(good, (12, 1, DAY, "Cancelled", Decimal(0), 7)) == [(11, 6, ["primary key"]), (12, 7, [])]
    assert sorted(r[0] for r in spark.table(table).select("order_id").collect()) == [10, 10, 11, 12]


def test_stored_rows_are_not_shuffled(spark, scratch_dir):
    rows = spark.range(1000).withColumnRenamed("id", "order_id")
    table = open_bucketed(spark, f"{scratch_dir}/t", rows.schema, "order_id")
    append_rows(rows, table, "order_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = held_keys(spark.range(990, 1010).withColumnRenamed("id", "order_id"), table, "order_id")
        assert sorted(r[0] for r in found.collect()) == list(range(990, 1000))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joined, stored = plan.split("SortMergeJoin")[1].split("FileScan")[0], plan.split("FileScan")[1]
    assert "Bucketed: true" in stored
    # The operators above the stored scan, up to the join, come after the inserted side's.
    assert "Exchange" not in joined[joined.rindex("Range"):]
