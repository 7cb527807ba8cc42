"""Column helpers: accent folding, exact sums, missing tests."""

import pytest
from pyspark.sql import functions as F

from retail_spark.functions.missing import is_missing, nan_to_null
from retail_spark.functions.money import exact_sum, round_half_up
from retail_spark.functions.text import fold_key


def test_fold_key_cases(spark):
    rows = [(" Émile ",), ("ÉMILE",), ("emile",), ("Gğ",), ("émile",), ("Ødegård",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(fold_key("s", trim=True)).collect()]
    assert got == ["emile", "emile", "emile", "gg", "emile", "ødegard", None]
    untrimmed = df.select(fold_key("s")).first()[0]
    assert untrimmed == " emile "


def test_exact_sum_is_order_free_and_rounds_half_away_from_zero(spark):
    values = [0.1] * 10 + [0.005, -0.0149]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "x double")
    forward = df.agg(round_half_up(exact_sum("x"), 2).cast("double")).first()[0]
    backward = df.orderBy(F.desc("x")).repartition(5).agg(
        round_half_up(exact_sum("x"), 2).cast("double")
    ).first()[0]
    assert forward == backward == 0.99
    neg = spark.createDataFrame([(-0.005,)], "x double")
    assert neg.agg(round_half_up(exact_sum("x"), 2).cast("double")).first()[0] == -0.01
    none = spark.createDataFrame([(None,)], "x double")
    assert none.agg(exact_sum("x")).first()[0] is None


def test_missing_treats_nan_as_null_only_for_floats(spark):
    df = spark.createDataFrame([(float("nan"), "NaN"), (None, None), (1.0, "")], "d double, s string")
    assert [tuple(r) for r in df.select(is_missing(df, "d"), is_missing(df, "s")).collect()] == [
        (True, False), (True, True), (False, False)
    ]
    assert [r.d for r in nan_to_null(df).collect()] == [None, None, 1.0]


def test_exact_sum_keeps_large_amounts(spark):
    from retail_spark.functions.money import exact_sum

    df = spark.createDataFrame([(1e14,), (1.0,), (0.1,), (float("nan"),), (None,)], "x double")
    assert str(df.agg(exact_sum("x")).first()[0]) == "100000000000001.1000"
    with pytest.raises(Exception, match="too large to sum"):
        spark.createDataFrame([(1e30,)], "x double").agg(exact_sum("x")).collect()


def test_fold_key_covers_all_alphabets(spark):
    pairs = [("Αθήνα", "Αθηνα"), ("Ёлка", "елка"), ("ǿre", "Øre"), ("Ἀθῆναι", "αθηναι"), ("が", "が")]
    df = spark.createDataFrame(pairs, "a string, b string").select(fold_key("a").alias("a"), fold_key("b").alias("b"))
    assert all(r.a == r.b for r in df.collect())
    assert spark.sql("SELECT 'か' AS s").select(fold_key("s") != fold_key(F.lit("が"))).first()[0]
