"""CSV readers and the ordered writer on awkward, hand-written files.

The file contents below are made up for the tests."""

import datetime as dt
import os

from pyspark.sql.types import StructField, StructType

from retail_spark.operators.loading import ORDER_LINE_SCHEMA
from retail_spark.sources.csv import (
    read_csv_inferred,
    read_csv_typed,
    read_csv_with_schema,
    write_csv_ordered,
)


def _write(path, data: bytes):
    with open(path, "wb") as f:
        f.write(data)


def test_inferred_types_and_missing_tokens(spark, scratch_dir):
    text = (
        'id,flag,price,name,note\n'
        '1,true,1.5,"Smith, Jo","said ""hi"""\n'
        '2,FALSE,NaN,NA,"two\nlines"\n'
        '3,,2,  padded  ,N/A\n'
        '4,True,1e3,Zoë,None\n'
    )
    path = f"{scratch_dir}/in.csv"
    _write(path, text.encode("utf-8"))
    df = read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in df.schema] == [
        "bigint", "boolean", "double", "string", "string"
    ]
    rows = {r.id: r for r in df.collect()}
    assert rows[1].name == "Smith, Jo" and rows[1].note == 'said "hi"'
    assert rows[2].flag is False and rows[2].price is None and rows[2].name is None
    assert rows[2].note == "two\nlines"
    assert rows[3].flag is None and rows[3].name == "  padded  " and rows[3].note is None
    assert rows[4].price == 1000.0 and rows[4].name == "Zoë" and rows[4].note is None


def test_typed_read_windows_1252(spark, scratch_dir):
    header = ",".join(f.name for f in ORDER_LINE_SCHEMA.fields).encode() + b"\n"
    line = (
        b'"7","US-1"," 3/7/2016 ","2/30/2016","First Class","AB-1","Ren\xe9e \x93Q\x94 O\x92Neil",'
        b'"Consumer","United States","","\\N","501","East","P-1","Toys","Games",'
        b'"Caf\xe9 \x99 ""Deluxe""","12.5","2","0.2","-1.25","2016-03-08T10:00:00.000000Z"\n'
    )
    path = f"{scratch_dir}/export.csv"
    _write(path, header + line)
    row = read_csv_typed(spark, path, ORDER_LINE_SCHEMA, "windows-1252").first()
    assert row.customer_name == "Renée “Q” O’Neil"
    assert row.product_name == 'Café ™ "Deluxe"'
    assert row.order_date == dt.date(2016, 3, 7) and row.ship_date is None
    assert row.city == "" and row.state is None
    assert (row.row_id, row.postal_code, row.sales, row.quantity) == (7, 501, 12.5, 2)
    assert row.ingested_at == dt.datetime(2016, 3, 8, 10, 0)


def test_ordered_write_round_trip(spark, scratch_dir):
    schema = "k long, a string, b double"
    rows = [
        (3, 'quote "x", comma', 1.0e7),
        (1, "  blanks  ", None),
        (2, "line\nbreak", -0.5),
        (4, "", 2.25),
        (5, None, 3.0),
    ]
    df = spark.createDataFrame(rows, schema).repartition(3)
    path = f"{scratch_dir}/out"
    write_csv_ordered(df, path, "k")
    schema = StructType([StructField(f.name, f.dataType) for f in df.schema])
    back = read_csv_with_schema(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())
    files = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    keys = []
    for name in files:
        keys += [r.k for r in read_csv_with_schema(spark, f"{path}/{name}", schema).collect()]
    assert keys == sorted(keys)


def test_strict_typed_read_fails_on_malformed_fields(spark, scratch_dir):
    import pytest

    from pyspark.sql.types import IntegerType

    schema = StructType([StructField("id", IntegerType()), StructField("name", ORDER_LINE_SCHEMA["order_id"].dataType)])
    good = f"{scratch_dir}/good.csv"
    _write(good, b'id,name\n"1","a"\n\\N,"b"\n')
    rows = read_csv_typed(spark, good, schema, "utf-8", strict=True).collect()
    assert [(r.id, r.name) for r in rows] == [(1, "a"), (None, "b")]
    bad = f"{scratch_dir}/bad.csv"
    _write(bad, b'id,name\n"1","a"\n"x1","b"\n')
    assert [r.id for r in read_csv_typed(spark, bad, schema, "utf-8").collect()] == [1, None]
    with pytest.raises(Exception, match="value does not fit id"):
        read_csv_typed(spark, bad, schema, "utf-8", strict=True).select("name").collect()


def test_unquoted_empty_field_is_empty_text_and_1d_stays_text(spark, scratch_dir):
    from pathlib import Path

    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from retail_spark.sources.csv import read_csv_inferred, read_csv_typed

    path = Path(scratch_dir, "a.csv")
    path.write_text('a,b,c\n,"",3\n\\N,1d,\n')
    schema = StructType([StructField("a", StringType()), StructField("b", StringType()), StructField("c", LongType())])
    assert [tuple(r) for r in read_csv_typed(spark, str(path), schema).collect()] == [("", "", 3), (None, "1d", None)]
    path.write_text("a,b\n1d,1.5\n2f,-2e3\n")
    assert [tuple(r) for r in read_csv_inferred(spark, str(path)).collect()] == [("1d", 1.5), ("2f", -2000.0)]
