"""Comparing a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

DELIVERED = ("store_sales", "store_returns", "web_sales", "web_returns", "inventory", "item",
             "shopper", "customer_address", "store", "warehouse")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in DELIVERED:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return ("t", v.isoformat())
    if v is None:
        return ("n", "")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", decimal.Decimal(v))
    return ("s", v)


def _key(row):
    return tuple((k, "" if k == "f" else str(v)) for k, v in row)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        if math.isnan(a[1]) or math.isnan(b[1]):
            return math.isnan(a[1]) and math.isnan(b[1])
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if {a[0], b[0]} == {"f", "d"}:
        return math.isclose(float(a[1]), float(b[1]), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns=None):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"column counts differ at row {i}"
        for j, (x, y) in enumerate(zip(a, b)):
            name = columns[j] if columns else j
            assert _close(x, y), f"row {i} column {name}: spark {x} vs sql {y}\n{a}\n{b}"


def check_against_sql(df, sql: str, root: str):
    con = duck(root)
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in names], (df.columns, names)
    assert_same_rows([tuple(r) for r in df.collect()], expected, df.columns)


def same_multiset(a, b) -> bool:
    """Whether two small DataFrames hold the same rows, repeats counted."""
    from collections import Counter
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
