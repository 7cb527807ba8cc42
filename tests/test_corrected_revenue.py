"""Monthly revenue of a stream with corrections against the current versions of its lines.

All order lines are made up for the test."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from retail_spark.functions.dates import parse_mdy_date
from retail_spark.operators.loading import RAW_ORDER_LINE_SCHEMA
from retail_spark.streaming.corrected import corrected_monthly_revenue


def invented_lines(rng, count):
    lines = []
    for _ in range(count):
        line = dict.fromkeys(RAW_ORDER_LINE_SCHEMA.fieldNames())
        line["row_id"] = rng.choice([1, 2, 3, 4095, 4096, 9000, *range(20, 60)])
        line["order_id"] = rng.choice([None, "a", "B", "é"])
        line["order_date"] = rng.choice(["1/2/2016", " 2/3/2016", "2/30/2016", "12/31/2015", None, "n/a"])
        line["sales"] = rng.choice([None, 10.0, 0.005, -3.25, 7.1])
        line["profit"] = rng.choice([None, 1.0, -1.0])
        line["ingested_at"] = dt.datetime(2016, 1, rng.choice([1, 2, 3, 4]), tzinfo=dt.timezone.utc)
        lines.append(tuple(line.values()))
    return lines


def expected(spark, lines):
    """Months over the greatest version of each id, null lowest."""
    frame = spark.createDataFrame(lines, RAW_ORDER_LINE_SCHEMA)
    newest = {}
    for r in frame.withColumn("day", parse_mdy_date("order_date")).collect():
        order = [(v is not None, v) for v in (r.ingested_at, r.sales, r.profit, r.order_id, r.day)]
        key = [(present, v if present else 0) for present, v in order]
        if r.row_id not in newest or key > newest[r.row_id][0]:
            newest[r.row_id] = (key, r)
    months = {}
    for _, r in newest.values():
        if r.day:
            months.setdefault((r.day.year, r.day.month), []).append(r.sales)
    out = set()
    for (year, month), sales in months.items():
        known = [Decimal(str(x)) for x in sales if x is not None]
        total = float(sum(known).quantize(Decimal("0.01"), ROUND_HALF_UP)) if known else None
        out.add((year, month, total, len(sales)))
    return out


def test_months_follow_corrections_over_restarts(spark, scratch_dir):
    rng = random.Random(4)
    lines = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for wave in range(4):
        new = invented_lines(rng, 60) + rng.sample(lines, min(len(lines), 20))
        lines += new
        frame = spark.createDataFrame(new, RAW_ORDER_LINE_SCHEMA)
        frame.repartition(2 if wave == 2 else 1).write.mode("append").parquet(f"{scratch_dir}/lines")
        found = corrected_monthly_revenue(spark, f"{scratch_dir}/lines", f"{scratch_dir}/out", files_per_batch=1)
        assert {tuple(r) for r in found.collect()} == expected(spark, lines)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_a_batch_that_is_run_again_counts_once(spark, scratch_dir):
    """A stop after the months are written but before the batch is recorded as done."""
    import os

    rng = random.Random(9)
    lines = []
    for _ in range(3):
        new = invented_lines(rng, 40)
        lines += new
        spark.createDataFrame(new, RAW_ORDER_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/lines")
        corrected_monthly_revenue(spark, f"{scratch_dir}/lines", f"{scratch_dir}/out")
        commits = f"{scratch_dir}/out/_checkpoint/commits"
        last = max((x for x in os.listdir(commits) if x.isdigit()), key=int)
        for name in (last, f".{last}.crc"):
            if os.path.exists(f"{commits}/{name}"):
                os.remove(f"{commits}/{name}")
    found = corrected_monthly_revenue(spark, f"{scratch_dir}/lines", f"{scratch_dir}/out")
    assert {tuple(r) for r in found.collect()} == expected(spark, lines)
