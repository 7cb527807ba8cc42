"""CSV rows keep their position, however the files are split for reading."""

import csv
import random

import pytest
from pyspark.sql.types import StructType

from retail_spark.sources.csv_positions import read_csv_numbered

SCHEMA = StructType().add("id", "long").add("name", "string").add("price", "double").add("note", "string")


def write_files(folder, seed, end="\n"):
    """Invented rows in files of very different sizes; notes hold line breaks, quotes and commas."""
    rng = random.Random(seed)
    rows, number = [], 0
    for name, count in (("a.csv", 3), ("b.csv", 400), ("c.csv", 0), ("d.csv", 60)):
        with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, lineterminator=end)
            out.writerow(["id", "name\nof it", "price", "note"] if seed % 2 else ["id", "name", "price", "note"])
            for _ in range(count):
                note = "".join(rng.choice(["ä", " ", "x", ",", '"', "\n", "\n\n", "long text "]) for _ in range(rng.choice([0, 1, 5, 40, 2000 if rng.random() < 0.02 else 3])))
                row = (number, rng.choice(["Zoë", " padded ", "N/A", 'say "hi"']), rng.choice([None, 1.5, -2.0]), note or None)
                out.writerow(row)
                rows.append((len(rows), *row))
                number += rng.choice([0, 1])
    return rows


@pytest.mark.parametrize(("seed", "split"), [(1, 300), (2, 1000), (3, 50_000), (4, 77)])
def test_positions_do_not_depend_on_splits(spark, scratch_dir, seed, split):
    rows = write_files(scratch_dir, seed)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", 10)
    try:
        found = read_csv_numbered(spark, scratch_dir, SCHEMA).orderBy("row_index").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [tuple(r) for r in found] == rows


def test_windows_line_ends_and_blank_lines(spark, scratch_dir):
    with open(f"{scratch_dir}/x.csv", "w", newline="") as f:
        f.write('id,name,price,note\r\n1,a,,"b"\r\n\r\n2,"c, d",2,\r\n')
    found = read_csv_numbered(spark, scratch_dir, SCHEMA, "place").orderBy("place").collect()
    assert [tuple(r) for r in found] == [(0, 1, "a", None, "b"), (1, 2, "c, d", 2.0, None)]
