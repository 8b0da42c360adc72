"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

INPUT_TABLES = ["exchange_feed", "accounts", "kyc_documents", "countries", "locale_quotas", "categories",
                "store_events", "store_markets", "store_contracts", "store_bets", "store_trades", "bet_log"]


def data_dir(name: str) -> str:
    """Input folder ``name`` (e.g. sf0.001) under the TEST_DATA_DIR folder."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((2, v))
    return tuple(out)


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, rel: float = 1e-9, abs_tol: float = 1e-6):
    """Assert equal multisets of rows, floats within tolerance."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        for c, x, y in zip(columns, a, b):
            assert same_value(x, y, rel, abs_tol), f"row {i} column {c}: {x!r} != {y!r}\n{a}\n{b}"


def compare_with_sql(df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-6):
    """Run ``sql`` in DuckDB and compare it with the Spark DataFrame ``df``."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    duck_rows = cur.fetchall()
    assert [n.lower() for n in names] == [c.lower() for c in df.columns], f"{names} != {df.columns}"
    assert_same_rows(df.collect(), duck_rows, df.columns, rel, abs_tol)
