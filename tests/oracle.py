"""Compare a Spark DataFrame with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import math
import os

import duckdb

LANDED = ("raw_bars", "bar_downloads", "quote_payloads", "watchlist")


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(b, float) and isinstance(a, (int,)) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def assert_matches(df, sql: str, data_dir: str, key: list[str] | None = None, rel=1e-9, abs_=1e-9):
    """Rows of ``df`` equal the rows of ``sql``, column by column, with a float tolerance."""
    cols, expected = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"row counts differ: spark {len(actual)} vs sql {len(expected)}"
    if key:
        idx = [cols.index(k) for k in key]
        a = {tuple(r[i] for i in idx): r for r in actual}
        e = {tuple(r[i] for i in idx): r for r in expected}
        assert len(a) == len(actual), "key not unique in spark result"
        assert set(a) == set(e), f"keys differ: {list(set(a) ^ set(e))[:5]}"
        pairs = [(a[k], e[k]) for k in e]
    else:
        pairs = list(zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)))
    bad = []
    for ra, re_ in pairs:
        for c, x, y in zip(cols, ra, re_):
            if not _close(x, y, rel, abs_):
                bad.append((c, ra[:2], x, y))
    assert not bad, f"{len(bad)} cells differ, first: {bad[:5]}"
