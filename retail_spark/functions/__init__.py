"""Column expressions shared by the jobs: date parsing, exact money sums,
rounding, missing-value tests and case/accent folding. All are built from
Spark's built-in functions, so they stay inside whole-stage code generation."""

from retail_spark.functions.dates import parse_mdy_date
from retail_spark.functions.missing import is_missing, nan_to_null
from retail_spark.functions.money import exact_sum, round_half_up
from retail_spark.functions.text import collated, fold_accents, fold_key

__all__ = [
    "parse_mdy_date",
    "is_missing",
    "nan_to_null",
    "exact_sum",
    "round_half_up",
    "collated",
    "fold_accents",
    "fold_key",
]
