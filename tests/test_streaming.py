"""Streaming jobs over order lines arriving as files, with restarts.

Every order line below is made up for the tests."""

import datetime as dt

from retail_spark.operators.loading import RAW_ORDER_LINE_SCHEMA
from retail_spark.plans.order_lines import monthly_revenue_by_year
from retail_spark.streaming.dedup import dedup_order_lines
from retail_spark.streaming.ingest import ingest_order_lines, read_quarantine
from retail_spark.streaming.monthly import monthly_revenue_stream
from tests.oracle import assert_same_rows


def _line(row_id, order_date, arrived, sales=10.0, ship_date="1/9/2016", quantity=1):
    return (
        row_id, f"US-2016-{row_id:09d}", order_date, ship_date, "Standard Class", "AB-0000001",
        "Ana Test", "Consumer", "United States", "Elton", "Arisia", 12345, "East",
        "ELE-PH-10000001", "Electronics", "Phones", "Phone Case", sales, quantity, 0.0, 1.5,
        arrived,
    )


def _t(day, hour=0):
    return dt.datetime(2016, 1, day, hour)


WAVES = [
    [_line(1, "1/2/2016", _t(2)), _line(2, " 1/3/2016", _t(3)), _line(3, "2/30/2016", _t(3, 5))],
    [_line(1, "1/2/2016", _t(2)), _line(4, "1/4/2016", _t(4), sales=None), _line(5, "12/30/2015", _t(5))],
    [_line(2, " 1/3/2016", _t(3)), _line(6, "1/6/2016", _t(6), ship_date="n/a"),
     _line(7, "1/7/2016", _t(7), sales=-3.25)],
    [_line(7, "1/7/2016", _t(8), sales=-3.5), _line(8, "11/20/2014", _t(9), sales=1.005)],
]


def _add_wave(spark, source, rows):
    spark.createDataFrame(rows, RAW_ORDER_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def _all_rows(spark):
    return spark.createDataFrame([r for w in WAVES for r in w], RAW_ORDER_LINE_SCHEMA)


def test_ingest_restarts_without_loss_or_repeats(spark, scratch_dir):
    source, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    for wave in WAVES[:2]:
        _add_wave(spark, source, wave)
    ingest_order_lines(spark, source, out, files_per_batch=1)
    for wave in WAVES[2:]:
        _add_wave(spark, source, wave)
    typed = ingest_order_lines(spark, source, out, files_per_batch=1)
    good_ids = sorted(r.row_id for r in typed.collect())
    assert good_ids == [1, 1, 2, 2, 5, 7, 7, 8]
    bad = {r.row_id: r.reason for r in read_quarantine(spark, out).collect()}
    assert bad == {3: "bad order_date", 4: "missing sales", 6: "bad ship_date"}
    assert {str(r.order_date) for r in typed.where("row_id = 5").collect()} == {"2015-12-30"}


def test_dedup_passes_each_distinct_line_once(spark, scratch_dir):
    source, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    _add_wave(spark, source, WAVES[0])
    dedup_order_lines(spark, source, out, files_per_batch=1)
    for wave in WAVES[1:]:
        _add_wave(spark, source, wave)
    got = dedup_order_lines(spark, source, out, files_per_batch=1)
    assert_same_rows(got.collect(), _all_rows(spark).distinct().collect())


def test_dedup_keeps_distinct_lines_that_arrive_weeks_late(spark, scratch_dir):
    source, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    waves = [[_line(1, "1/2/2016", _t(30))], [_line(2, "1/2/2016", _t(2)), _line(1, "1/2/2016", _t(30))], [_line(3, "1/2/2016", None)]]
    for wave in waves:
        _add_wave(spark, source, wave)
        got = dedup_order_lines(spark, source, out)
    assert sorted(r.row_id for r in got.collect()) == [1, 2, 3]


def test_monthly_revenue_of_lines_without_dates_is_empty(spark, scratch_dir):
    _add_wave(spark, f"{scratch_dir}/src", [_line(1, "n/a", _t(2))])
    assert monthly_revenue_stream(spark, f"{scratch_dir}/src", f"{scratch_dir}/out").count() == 0


def test_monthly_revenue_counts_late_lines_once(spark, scratch_dir):
    source, out = f"{scratch_dir}/src", f"{scratch_dir}/out"
    for wave in WAVES[:3]:
        _add_wave(spark, source, wave)
    monthly_revenue_stream(spark, source, out, files_per_batch=2)
    _add_wave(spark, source, WAVES[3])
    got = monthly_revenue_stream(spark, source, out, files_per_batch=2)
    table = f"{scratch_dir}/table"
    _all_rows(spark).write.parquet(f"{table}/order_lines.parquet")
    want = monthly_revenue_by_year(spark, table)
    assert_same_rows(got.select("year", "month", "revenue", "line_count").collect(), want.collect())
    nov_2014 = got.where("year = 2014 AND month = 11").first()
    assert (nov_2014.revenue, nov_2014.line_count) == (1.01, 1)
