"""Table access by name under a base folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    The scan is lazy: filters and column selections applied later are pushed
    into the Parquet reader by Catalyst.
    """
    return spark.read.parquet(table_path(base_dir, name))


# The input tables of the three workflows.
TABLES = (
    "listings",
    "order_lines",
    "shop_customers",
    "shop_products",
    "shop_orders",
    "shop_order_items",
)


def register_views(
    spark: SparkSession, base_dir: str, names: tuple[str, ...] = TABLES
) -> list[str]:
    """Register each table under ``base_dir`` as a temporary view of the same
    name, plus ``order_lines_typed`` (both dates parsed), so SQL written
    against the tables runs with ``spark.sql``. Returns the view names."""
    from retail_spark.operators.loading import type_order_lines

    views = []
    for name in names:
        df = read_table(spark, base_dir, name)
        df.createOrReplaceTempView(name)
        views.append(name)
        if name == "order_lines":
            type_order_lines(df).createOrReplaceTempView("order_lines_typed")
            views.append("order_lines_typed")
    return views
