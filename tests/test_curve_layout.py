"""Filters on any laid-out column open few files and return the right rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retail_spark.operators.curve_layout import file_ranges, files_with, read_on_curve, write_on_curve
from retail_spark.plans import order_lines as ol
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('curve')}/order lines"
    ol.order_lines_clustered_write(spark, f"{data_root()}/sf0.1", path)
    return path


@pytest.mark.parametrize(("column", "value"), [("ship_mode", "First Class"), ("ship_mode", "Standard Class"), ("region", "West"), ("region", "East"), ("category", "Electronics"), ("category", "Toys")])
def test_one_filter_opens_about_half_of_the_files_or_fewer(spark, table, column, value):
    everything = spark.read.parquet(table).select("_metadata.file_path").distinct().count()
    opened = files_with(spark, table, {column: value})
    # Boundaries between tasks cut a few cells into two files.
    assert len(opened) <= 0.51 * everything
    found = read_on_curve(spark, table, {column: value})
    assert len(found.inputFiles()) == len(opened)
    typed = ol.typed_lines(spark, f"{data_root()}/sf0.1")
    key = F.sum(F.xxhash64(*typed.columns).cast("decimal(38,0)"))
    assert found.select(*typed.columns).agg(F.count("*"), key).first() == typed.where(F.col(column) == value).agg(F.count("*"), key).first()


def test_filters_combine(spark, table):
    dates = (dt.date(2016, 3, 1), dt.date(2016, 5, 10))
    wanted = {"order_date": dates, "region": "West", "category": "Toys"}
    files = files_with(spark, table, wanted)
    assert 0 < len(files) <= 3 * 2
    typed = ol.typed_lines(spark, f"{data_root()}/sf0.1").where(F.col("order_date").between(*dates)).where("region = 'West' and category = 'Toys'")
    assert_same_rows(read_on_curve(spark, table, wanted).select(*typed.columns).collect(), typed.collect())
    assert read_on_curve(spark, table, {"region": "Nowhere"}).count() == 0


def test_nulls_and_single_values(spark, scratch_dir):
    rows = [(None, None, "x"), (dt.date(2020, 1, 1), "a", "x"), (dt.date(2020, 1, 2), None, "x"), (dt.date(2020, 1, 2), "b", None)]
    frame = spark.createDataFrame(rows, "day date, a string, b string")
    write_on_curve(frame, f"{scratch_dir}/t", "day", ["a", "b"])
    assert_same_rows(read_on_curve(spark, f"{scratch_dir}/t").collect(), rows)
    assert_same_rows(read_on_curve(spark, f"{scratch_dir}/t", {"b": "x"}).collect(), rows[:3])
    write_on_curve(frame.limit(0), f"{scratch_dir}/none", "day", ["a", "b"])


def test_file_ranges_do_not_sort_all_rows(spark, scratch_dir):
    rows = [("x", "b", None), ("x", "a", 1), ("x", "a", 1), ("y", None, 2)]
    spark.createDataFrame(rows, "month string, text string, n int").withColumn("cell", F.lit(0)).coalesce(1).write.partitionBy("month", "cell").parquet(f"{scratch_dir}/t")
    found = file_ranges(spark.read.parquet(f"{scratch_dir}/t"), ["text", "n"])
    ranges = {r.file.split("/")[0]: (r.n, r.least_text, r.greatest_text, r.least_n, r.greatest_n) for r in found.collect()}
    assert ranges == {"month=x": (3, "a", "b", 1, 1), "month=y": (1, None, None, 2, 2)}
    steps = [line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "Aggregate" in line]
    assert "HashAggregate" in steps[-1]  # the step nearest to the table
