"""Readers and writers: Parquet tables, CSV with inferred or declared types,
and ordered CSV output."""

from retail_spark.sources.tables import read_table, register_views
from retail_spark.sources.csv import (
    read_csv_inferred,
    read_csv_typed,
    write_csv_ordered,
)

__all__ = ["read_table", "register_views", "read_csv_inferred", "read_csv_typed", "write_csv_ordered"]
