"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import collections
import decimal
import math

import duckdb

RAW_TABLES = (
    "raw_suppliers", "raw_warehouses", "raw_products", "raw_store_locations",
    "raw_inventory", "raw_shipments", "raw_store_sales",
)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def assert_same(df, tables_dir: str, sql: str):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == cols
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    a, b = collections.Counter(got), collections.Counter(expected)
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    assert a == b, f"only in Spark: {only_spark}; only in DuckDB: {only_duck}"
