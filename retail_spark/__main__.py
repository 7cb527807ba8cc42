"""Run one job from the command line.

    python -m retail_spark JOB BASE_DIR [--output PATH] [--format parquet|csv] [--show N]

BASE_DIR holds the input tables as ``<name>.parquet``. Without ``--output``
the first rows are shown; with it the result is written there. Spark
settings come from the usual places (spark-submit, spark-defaults.conf).
``python -m retail_spark --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from retail_spark.plans import (
    checked_inserts,
    churn,
    customer_identities,
    customer_insight,
    customer_overlap,
    forecast,
    listings,
    order_feed,
    order_lines,
    revisions,
    shop,
    shop_load,
    stock_allocation,
)

MODULES = (
    checked_inserts,
    churn,
    customer_identities,
    customer_insight,
    customer_overlap,
    forecast,
    listings,
    order_feed,
    order_lines,
    revisions,
    shop,
    shop_load,
    stock_allocation,
)


def jobs() -> dict:
    """Every public job: a plan function taking (spark, base_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m retail_spark", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing BASE_DIR; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"retail-spark {args.job}").getOrCreate()
    result = registry[args.job](spark, args.base_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            nested = [f.name for f in result.schema.fields if f.dataType.typeName() in ("array", "map", "struct")]
            if nested:
                parser.error(f"columns {nested} cannot be written as CSV; use --format parquet")
            writer.option("header", True).option("escape", '"').csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
