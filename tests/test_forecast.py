"""Revenue forecasts against a plain loop. The order lines are made up for the test."""

import datetime as dt
import random
from math import isclose

from retail_spark.plans.forecast import category_revenue_forecast, forecast_by_category
from retail_spark.plans.order_lines import typed_lines


def smoothed(y):
    """The next twelve values after a list of months, one step at a time."""
    level, trend = sum(y[:12]) / 12, 0.0
    season = {t: y[t] - level for t in range(12)}
    for t in range(12, len(y)):
        new = 0.3 * (y[t] - season[t - 12]) + 0.7 * (level + trend)
        trend = 0.1 * (new - level) + 0.9 * trend
        season[t] = 0.2 * (y[t] - new) + 0.8 * season[t - 12]
        level = new
    return [level + h * trend + season[len(y) + h - 13] for h in range(1, 13)]


def expected(rows):
    """Forecast rows from (category, order date, sales)."""
    rows = [r for r in rows if r[1]]
    number = lambda d: d.year * 12 + d.month - 1
    first, last = min(number(d) for _, d, _ in rows), max(number(d) for _, d, _ in rows)
    found = {}
    for category in {r[0] for r in rows} if last - first >= 23 else ():
        y = [0.0] * (last - first + 1)
        for c, d, sales in rows:
            if c == category:
                y[number(d) - first] += sales or 0
        tried, coming = smoothed(y[:-12]), smoothed(y)
        error = sum(abs(a - b) for a, b in zip(y[-12:], tried)) / 12
        for i in range(24):
            month = last - 11 + i
            found[category, dt.date(month // 12, month % 12 + 1, 1)] = (y[-12 + i] if i < 12 else None, (tried + coming)[i], error)
    return found


def check(frame, rows):
    found = {(r.category, r.month): tuple(r)[2:] for r in frame.collect()}
    want = expected(rows)
    assert found.keys() == want.keys() and len(found) == frame.count()
    for key, values in want.items():
        assert all(a is b or isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) for a, b in zip(found[key], values)), key


def test_equals_a_loop(spark, data_dir):
    lines = typed_lines(spark, f"{data_dir}/sf0.01").select("category", "order_date", "sales").collect()
    check(category_revenue_forecast(spark, f"{data_dir}/sf0.01"), [tuple(r) for r in lines])


def test_gaps_nulls_and_short_tables(spark):
    rng = random.Random(3)
    schema = "category string, order_date date, sales double"
    start = dt.date(2015, 3, 1)
    for days in (700, 760, 1500):
        rows = [(c, start + dt.timedelta(rng.randrange(days)), rng.choice([None, 5.25, 100.0, -3.0])) for c in ("a", "b", None) for _ in range(60)]
        rows += [("a", start, 1.0), ("late", start + dt.timedelta(days), 2.0), ("undated", None, 9.0)]
        check(forecast_by_category(spark.createDataFrame(rows, schema)), rows)
    assert forecast_by_category(spark.createDataFrame([], schema)).count() == 0
