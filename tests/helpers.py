"""Comparing Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["listen_events", "page_view_events", "auth_events", "wire_messages", "songs", "state_codes"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _sort_text(x):
    return f"{x:.6g}" if isinstance(x, float) else str(x)


def _rows(records, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda row: tuple((x is None, _sort_text(x)) for x in row))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    columns = df.columns
    return columns, _rows([r.asDict() for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    records = [dict(zip(names, row)) for row in res.fetchall()]
    assert set(columns) <= set(names), (columns, names)
    return _rows(records, columns)


def assert_same(df, con, sql):
    columns, got = spark_rows(df)
    want = duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert _close(a, b), f"\nspark: {a}\nduck:  {b}"
