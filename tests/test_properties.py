"""Order-dependent operators agree with plain Python for any input and any
number of blocks or input partitions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retail_spark.operators.cleaning import dedupe_first
from retail_spark.operators.ordering import forward_fill, row_ordinal

SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)

keys = st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=40, unique=True)
values = st.one_of(st.none(), st.sampled_from(["a", "b", "", " c "]))


@SETTINGS
@given(ks=keys, blocks=st.integers(1, 9), parts=st.integers(1, 5))
def test_row_ordinal_is_rank(spark, ks, blocks, parts):
    df = spark.createDataFrame([(k,) for k in ks], "k long").repartition(parts)
    got = {r.k: r.i for r in row_ordinal(df, "k", "i", blocks).collect()}
    assert got == {k: i for i, k in enumerate(sorted(ks))}


@SETTINGS
@given(data=st.data(), blocks=st.integers(1, 9), parts=st.integers(1, 5))
def test_forward_fill_matches_scan(spark, data, blocks, parts):
    ks = data.draw(keys)
    vs = data.draw(st.lists(values, min_size=len(ks), max_size=len(ks)))
    df = spark.createDataFrame(list(zip(ks, vs)), "k long, v string").repartition(parts)
    got = {r.k: r.v for r in forward_fill(df, ["k"], ["v"], blocks).collect()}
    want, last = {}, None
    for k, v in sorted(zip(ks, vs)):
        last = v if v is not None else last
        want[k] = last
    assert got == want


@SETTINGS
@given(data=st.data(), parts=st.integers(1, 5))
def test_dedupe_keeps_first_copy(spark, data, parts):
    ks = data.draw(keys)
    rows = [(k, data.draw(values), data.draw(st.sampled_from([None, 1.0, float("nan")]))) for k in ks]
    df = spark.createDataFrame(rows, "k long, a string, b double").repartition(parts)
    got = sorted(r.k for r in dedupe_first(df, ["k"]).collect())
    seen, want = set(), []
    for k, a, b in sorted(rows):
        sig = (a, "nan" if b is not None and b != b else b)
        if sig not in seen:
            seen.add(sig)
            want.append(k)
    assert got == sorted(want)


versions = st.lists(
    st.tuples(
        st.integers(0, 5),                                   # key
        st.integers(0, 3),                                   # batch or arrival
        st.one_of(st.none(), st.integers(-3, 3)),            # amount
        st.sampled_from(["a", "b", None]),                   # payload
    ),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(rows=versions, parts=st.integers(1, 4))
def test_latest_per_key_matches_python(spark, rows, parts):
    from retail_spark.operators.versions import latest_per_key

    df = spark.createDataFrame(rows, "k long, t long, amount long, payload string").repartition(parts)
    got = {r.k: (r.t, r.amount, r.payload) for r in latest_per_key(df, "k", ["t", "amount"]).collect()}

    def rank(row):
        _, t, amount, payload = row
        return (t, amount is not None, amount or 0, payload is not None, payload or "")

    want = {}
    for row in rows:
        if row[0] not in want or rank(row) > rank(want[row[0]]):
            want[row[0]] = row
    assert got == {k: (t, a, p) for k, (_, t, a, p) in want.items()}


@SETTINGS
@given(rows=versions, parts=st.integers(1, 4))
def test_first_by_batch_keeps_a_row_of_the_lowest_batch(spark, rows, parts):
    from retail_spark.operators.versions import first_by_batch

    df = spark.createDataFrame(rows, "k long, batch_id long, amount long, payload string")
    got = {tuple(r) for r in first_by_batch(df.repartition(parts), "k", ["amount", "payload"]).collect()}
    again = {tuple(r) for r in first_by_batch(df.repartition(parts + 1), "k", ["amount", "payload"]).collect()}
    assert got == again
    lowest = {}
    for k, b, _, _ in rows:
        lowest[k] = min(b, lowest.get(k, b))
    assert {r[0] for r in got} == set(lowest)
    for k, b, amount, payload in got:
        assert b == lowest[k] and (k, b, amount, payload) in set(rows)
