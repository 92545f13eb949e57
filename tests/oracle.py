"""Compare a Spark result with DuckDB running reference SQL on the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import Row

TABLES = ("customers", "suppliers", "products", "product_images", "trade_orders",
          "product_in_order", "invoices", "order_in_invoices", "write_requests",
          "company_data", "company_logo")


def duck(root: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def norm(v):
    if isinstance(v, Row):
        return norm(v.asDict(recursive=False))
    if isinstance(v, dict):
        return {str(k): norm(x) for k, x in sorted(v.items(), key=lambda kv: str(kv[0]))}
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()))
    if isinstance(v, float):
        return ("num", str(decimal.Decimal(repr(v)).normalize())) if math.isfinite(v) else repr(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()))
    return v


def canon(rows: list[dict], columns: list[str]) -> list:
    out = [tuple(repr(norm(r[c])) for c in columns) for r in rows]
    return sorted(out)


def assert_same(df, root: str, sql: str):
    """Spark DataFrame ``df`` equals DuckDB's answer to ``sql``, as a bag of rows."""
    expected = duck(root, sql)
    got = [r.asDict(recursive=False) for r in df.collect()]
    cols = df.columns
    if expected:
        assert sorted(expected[0].keys()) == sorted(cols), (sorted(expected[0].keys()), sorted(cols))
    a, b = canon(got, cols), canon(expected, cols)
    if a != b:
        missing = [r for r in b if r not in set(a)][:3]
        extra = [r for r in a if r not in set(b)][:3]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected\nmissing: {missing}\nextra: {extra}\ncolumns: {cols}")
