"""Estimates from daily summaries against exact sets of customers."""

import datetime as dt

from retail_spark.plans.customer_overlap import customers_shared_between_months_approx, daily_customers, shared_customers
from retail_spark.plans.order_lines import typed_lines


def exact(rows, first, second):
    a = {r.customer_id for r in rows if r.order_date and first[0] <= r.order_date <= first[1]}
    b = {r.customer_id for r in rows if r.order_date and second[0] <= r.order_date <= second[1]}
    return len(a | b), len(a & b), len(a - b)


def test_month_pairs_stay_within_the_error(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    by_month = {}
    for r in typed_lines(spark, base).select("customer_id", "order_date").distinct().collect():
        if r.order_date:
            by_month.setdefault(r.order_date.replace(day=1), set()).add(r.customer_id)
    found = customers_shared_between_months_approx(spark, base).collect()
    assert {(r.first_month, r.second_month) for r in found} == {(a, b) for a in by_month for b in by_month if a < b}
    assert len(found) == len(by_month) * (len(by_month) - 1) // 2
    for r in found:
        a, b = by_month[r.first_month], by_month[r.second_month]
        for estimate, true in ((r.in_either, len(a | b)), (r.in_both, len(a & b)), (r.only_first, len(a - b))):
            assert abs(estimate - true) <= 0.05 * len(a | b)


def test_any_ranges_and_any_split(spark):
    """Made-up orders: more customers than a sketch holds."""
    lines = spark.range(120_000).selectExpr("cast(id % 60000 as string) AS customer_id", "date_add(date'2020-01-01', cast(id div 1200 as int)) AS order_date")
    rows = lines.distinct().collect()
    parts = [daily_customers(lines.where(f"hash(customer_id) % 2 {x} 0")) for x in ("=", "!=")]
    ranges = [(dt.date(2020, 1, 1), dt.date(2020, 2, 9)), (dt.date(2020, 2, 1), dt.date(2020, 3, 30))]
    for summaries in (daily_customers(lines), parts[0].union(parts[1])):
        found = shared_customers(summaries, *ranges).first()
        true = exact(rows, *ranges)
        assert all(abs(x - y) <= 0.05 * true[0] for x, y in zip(found, true))
    nobody = shared_customers(parts[0], (dt.date(2030, 1, 1),) * 2, ranges[0]).first()
    assert nobody.in_both == 0 and nobody.only_first == 0
