"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from marketlens.sources.tables import REPORT_TABLES, table_path


def duck_connection(root: str, names=REPORT_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "tolist"):
        return _canon(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_canon(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_canon(x) for x in r) for r in con.sql(sql).fetchall()]


def _split(row):
    """(exact part, float part) of a canonical row; floats compare with a tolerance."""
    key, nums = [], []
    for v in row:
        if isinstance(v, float):
            key.append("<f>")
            nums.append(v)
        else:
            key.append(v)
    return tuple(key), tuple(nums)


def _close(a: tuple, b: tuple, rel: float = 1e-9) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    """The Spark result and the SQL result hold the same rows (as multisets)."""
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert list(df.columns) == [d[0] for d in con.sql(sql).description], (df.columns, con.sql(sql).description)
    assert len(got) == len(want), f"{len(got)} vs {len(want)} rows"
    if ordered:
        for g, w in zip(got, want):
            gk, gn = _split(g)
            wk, wn = _split(w)
            assert gk == wk and _close(gn, wn), (g, w)
        return
    buckets: dict = {}
    for r in want:
        k, n = _split(r)
        buckets.setdefault(k, [[], []])[0].append(n)
    for r in got:
        k, n = _split(r)
        buckets.setdefault(k, [[], []])[1].append(n)
    bad = []
    for k, (w, g) in buckets.items():
        w, g = sorted(w), sorted(g)
        if len(w) != len(g) or not all(_close(a, b) for a, b in zip(w, g)):
            bad.append((k, w[:3], g[:3]))
    assert not bad, f"{len(bad)} differing groups, e.g. {bad[:3]}"
