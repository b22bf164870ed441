"""Comparing a Spark result with a DuckDB result, value by value with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np

TABLES = ("connections", "conn_lines", "observations", "models", "model_lines", "feature_specs")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if hasattr(v, "asDict"):
        return _norm(list(v))
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    return a == b


def _sort_key(row, key_idx):
    def k(v):
        v = _norm(v)
        return (v is None, str(v) if not isinstance(v, (int, float)) else v)

    if key_idx:
        return tuple(k(row[i]) for i in key_idx)
    return tuple(k(x if not isinstance(x, float) else round(x, 6)) for x in row)


def assert_same(spark_df, folder: str, sql: str, key: list[str] | None = None, rel=1e-9, abs_=1e-9):
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    exp_cols, exp = duckdb_rows(folder, sql)
    assert got_cols == exp_cols, f"columns differ: {got_cols} vs {exp_cols}"
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs SQL {len(exp)}"
    key_idx = [got_cols.index(k) for k in key] if key else None
    got.sort(key=lambda r: _sort_key(r, key_idx))
    exp.sort(key=lambda r: _sort_key(r, key_idx))
    bad = []
    for g, e in zip(got, exp):
        for name, a, b in zip(got_cols, g, e):
            if not close(a, b, rel, abs_):
                bad.append((name, _norm(a), _norm(b), g[key_idx[0]] if key_idx else None))
    assert not bad, f"{len(bad)} differing values, first: {bad[:3]}"
