"""Compare a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "listings",
    "order_lines",
    "shop_customers",
    "shop_products",
    "shop_orders",
    "shop_order_items",
    "shop_order_feed",
)


def duckdb_rows(sql: str, base_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    row = [float(x) if isinstance(x, decimal.Decimal) else x for x in row]
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def _close(a, b) -> bool:
    """Decimals must be equal; floats, or a decimal beside a float, may differ by rounding."""
    if isinstance(a, decimal.Decimal) and isinstance(b, float):
        a = float(a)
    elif isinstance(a, float) and isinstance(b, decimal.Decimal):
        b = float(b)
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in rows]


def assert_same_rows(spark_rows, oracle_rows, ordered: bool = False):
    a = normalise(spark_rows)
    b = normalise(oracle_rows)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v), f"row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"
