"""Table rules of the shop database, checked as set-based Spark jobs.

A relational database enforces keys, uniqueness, checks and references row by
row as rows are inserted. Here each rule is a query that returns the rows that
break it: row-level rules (required columns, lengths, value checks) are one
projection; key rules are one keyed aggregate or anti-join. A rule that sees
null passes, as in SQL, except the required-column rule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from retail_spark.functions.text import fold_key


@dataclass(frozen=True)
class ColumnRule:
    """Rules of one column: required (NOT NULL), maximum length in
    characters, and the default an insert gets when it omits the column."""

    name: str
    required: bool = True
    max_length: int | None = None
    default: object = None


@dataclass(frozen=True)
class Check:
    """A named value rule; ``test`` gives a boolean Column (null passes)."""

    name: str
    column: str
    test: Callable[[Column], Column]


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` must name an existing ``parent`` row."""

    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    """One shop table: its name in the shop namespace, the input table that
    feeds it, its columns' rules, key, unique text columns and references."""

    name: str
    source: str
    key: str
    columns: tuple[ColumnRule, ...]
    checks: tuple[Check, ...] = ()
    references: tuple[Reference, ...] = ()
    unique_folded: tuple[str, ...] = ()
    batch_col: str = "batch_id"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def rule(self, name: str) -> ColumnRule:
        return next(c for c in self.columns if c.name == name)


# Order statuses a shop order may have.
ORDER_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")

CUSTOMERS = TableSpec(
    name="customers",
    source="shop_customers",
    key="customer_id",
    columns=(
        ColumnRule("customer_id"),
        ColumnRule("first_name", max_length=50),
        ColumnRule("last_name", max_length=50),
        ColumnRule("email", max_length=100),
        ColumnRule("city", max_length=50),
        ColumnRule("state", max_length=50),
        ColumnRule("join_date"),
        ColumnRule("is_premium", required=False, default=False),
    ),
    unique_folded=("email",),
)

PRODUCTS = TableSpec(
    name="products",
    source="shop_products",
    key="product_id",
    columns=(
        ColumnRule("product_id"),
        ColumnRule("product_name", max_length=100),
        ColumnRule("category", max_length=50),
        ColumnRule("brand", max_length=50),
        ColumnRule("unit_price"),
        ColumnRule("stock_qty", default=0),
    ),
    checks=(
        Check("unit_price > 0", "unit_price", lambda c: c > 0),
        Check("stock_qty >= 0", "stock_qty", lambda c: c >= 0),
    ),
)

ORDERS = TableSpec(
    name="orders",
    source="shop_orders",
    key="order_id",
    columns=(
        ColumnRule("order_id"),
        ColumnRule("customer_id"),
        ColumnRule("order_date"),
        ColumnRule("status", max_length=20, default="Pending"),
        ColumnRule("total_amount"),
    ),
    checks=(
        Check("status in list", "status", lambda c: c.isin(*ORDER_STATUSES)),
        Check("total_amount >= 0", "total_amount", lambda c: c >= 0),
    ),
    references=(Reference("customer_id", "customers", "customer_id"),),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    source="shop_order_items",
    key="item_id",
    columns=(
        ColumnRule("item_id"),
        ColumnRule("order_id"),
        ColumnRule("product_id"),
        ColumnRule("quantity"),
        ColumnRule("unit_price"),
        ColumnRule("discount_pct", required=False, default=0),
    ),
    checks=(
        Check("quantity > 0", "quantity", lambda c: c > 0),
        Check("unit_price > 0", "unit_price", lambda c: c > 0),
        Check("discount_pct 0-100", "discount_pct", lambda c: c.between(0, 100)),
    ),
    references=(
        Reference("order_id", "orders", "order_id"),
        Reference("product_id", "products", "product_id"),
    ),
)

# Parents before children: the order in which a batch's tables are applied.
SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
SPECS_BY_NAME = {s.name: s for s in SHOP_TABLES}


def _explode_names(flags: Sequence[tuple[str, Column]], out: str) -> Column:
    """One output value per true flag: explode an array of the names whose
    flag holds (one pass, no union per rule)."""
    return F.explode(
        F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]))
    ).alias(out)


def not_null_violations(df: DataFrame, spec: TableSpec, table_name: str) -> DataFrame:
    """One row per (row, required column holding null): table_name, id,
    batch_id, column_name."""
    required = [c.name for c in spec.columns if c.required]
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(spec.key).cast("long").alias("id"),
        F.col(spec.batch_col).alias("batch_id"),
        _explode_names([(c, F.col(c).isNull()) for c in required], "column_name"),
    )


def length_violations(df: DataFrame, spec: TableSpec, table_name: str) -> DataFrame:
    """One row per (row, text column longer than allowed, in characters)."""
    limited = [c for c in spec.columns if c.max_length is not None]
    if not limited:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, id bigint, length int, max_length int"
        )
    exploded = df.select(
        F.col(spec.key).cast("long").alias("id"),
        F.explode(
            F.array_compact(
                F.array(
                    *[
                        F.when(
                            F.length(c.name) > c.max_length,
                            F.struct(
                                F.lit(c.name).alias("column_name"),
                                F.length(c.name).alias("length"),
                                F.lit(c.max_length).alias("max_length"),
                            ),
                        )
                        for c in limited
                    ]
                )
            )
        ).alias("v"),
    )
    return exploded.select(
        F.lit(table_name).alias("table_name"), "v.column_name", "id", "v.length", "v.max_length"
    )


def check_violations(df: DataFrame, spec: TableSpec, table_name: str) -> DataFrame:
    """One row per (row, broken value rule): table_name, rule, id, batch_id.
    A rule over null passes."""
    flags = [(ch.name, F.coalesce(~ch.test(F.col(ch.column)), F.lit(False))) for ch in spec.checks]
    return df.select(
        F.lit(table_name).alias("table_name"),
        _explode_names(flags, "rule"),
        F.col(spec.key).cast("long").alias("id"),
        F.col(spec.batch_col).alias("batch_id"),
    )


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row per key value held by two or more rows, plus one for null
    keys (any number): table_name, id, row_count. Map-side combined, so a
    key repeated on many rows is counted before it is shuffled."""
    counts = df.groupBy(F.col(key).cast("long").alias("id")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return counts.where((F.col("row_count") > 1) | F.col("id").isNull()).select(
        F.lit(table_name).alias("table_name"), "id", "row_count"
    )


def orphan_references(
    child: DataFrame,
    child_key: str,
    ref: Reference,
    parent: DataFrame,
    table_name: str,
    batch_col: str = "batch_id",
) -> DataFrame:
    """Child rows whose non-null reference matches no parent row:
    table_name, column_name, id, missing_id, batch_id. The anti-join reads
    only the parent's key column."""
    parent_keys = parent.select(F.col(ref.parent_key).alias("_pk")).where(F.col("_pk").isNotNull())
    return (
        child.where(F.col(ref.column).isNotNull())
        .join(parent_keys, F.col(ref.column) == F.col("_pk"), "left_anti")
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(ref.column).alias("column_name"),
            F.col(child_key).cast("long").alias("id"),
            F.col(ref.column).cast("long").alias("missing_id"),
            F.col(batch_col).alias("batch_id"),
        )
    )


def folded_duplicates(df: DataFrame, column: str, owner: str) -> DataFrame:
    """Values of ``column`` shared by two or more distinct ``owner`` ids when
    case and accents are ignored: the folded key, the owners (ascending) and
    the row count. (key, owner) pairs are reduced first, so the per-key list
    holds distinct owners only."""
    keyed = df.where(F.col(column).isNotNull()).select(
        fold_key(column).alias(f"{column}_key"), F.col(owner)
    )
    pairs = keyed.groupBy(f"{column}_key", owner).agg(F.count(F.lit(1)).alias("_n"))
    grouped = pairs.groupBy(f"{column}_key").agg(
        F.sort_array(F.collect_list(F.col(owner).cast("long"))).alias(f"{owner}s"),
        F.sum("_n").alias("row_count"),
        F.count(F.col(owner)).alias("_owners"),
    )
    return grouped.where(F.col("_owners") >= 2).drop("_owners")


def type_violations(df: DataFrame, types: StructType, key: str) -> DataFrame:
    """Values that do not fit their declared type, such as a number beyond a
    decimal's precision or text that is not a date: one row per (row,
    column) where the value is present but casting it to the declared type
    gives null. Columns: id, column_name."""
    flags = [
        (f.name, F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull())
        for f in types.fields
        if f.name in df.columns
    ]
    return df.select(F.col(key).try_cast("long").alias("id"), _explode_names(flags, "column_name"))


def apply_defaults(df: DataFrame, spec: TableSpec, types: StructType) -> DataFrame:
    """Add the columns an insert omitted, with their declared defaults (null
    when none), cast to the table's types, in table order. Columns that are
    present keep their values, nulls included."""
    out = []
    for f in types.fields:
        if f.name in df.columns:
            out.append(F.col(f.name))
        else:
            default = spec.rule(f.name).default if f.name in spec.column_names else None
            out.append(F.lit(default).cast(f.dataType).alias(f.name))
    return df.select(out)


def table_schema(source_schema: StructType, spec: TableSpec) -> StructType:
    """The shop table's schema: the source's columns without the batch id."""
    return StructType(
        [StructField(f.name, f.dataType, True) for f in source_schema.fields if f.name != spec.batch_col]
    )
