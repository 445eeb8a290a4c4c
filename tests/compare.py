"""Row-multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import duckdb

TABLES = ("change_messages", "channel_dim", "auth_versions", "auth_upserts", "indicator_cells", "key_lists")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_cols_idx=None):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, str):
        return _norm(v.item())
    return v


def _json_norm(v):
    if v is None:
        return None
    try:
        return json.dumps(json.loads(v), sort_keys=True)
    except ValueError:
        return v


def normalize(rows, columns, json_cols=()):
    out = []
    for r in rows:
        vals = []
        for c, v in zip(columns, r):
            vals.append(_json_norm(v) if c in json_cols else _norm(v))
        out.append(tuple(vals))
    return Counter(out)


def spark_rows(df):
    return df.collect(), df.columns


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.fetchall(), rel.columns


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _coarse(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def _tolerant(a: Counter, b: Counter):
    """Pair rows that differ only by floating-point rounding."""
    left = sorted(a.elements(), key=repr)
    right = list(b.elements())
    buckets = {}
    for r in right:
        buckets.setdefault(_coarse(r), []).append(r)
    unmatched = Counter()
    for r in left:
        cands = buckets.get(_coarse(r), [])
        for i, c in enumerate(cands):
            if _close(r, c):
                cands.pop(i)
                break
        else:
            unmatched[r] += 1
    rest = Counter()
    for lst in buckets.values():
        for r in lst:
            rest[r] += 1
    return unmatched, rest


def diff(df, con, sql, json_cols=()):
    """Rows only in the Spark result and rows only in the SQL result, plus both row counts."""
    srows, scols = spark_rows(df)
    drows, dcols = duck_rows(con, sql)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    a = normalize(srows, scols, json_cols)
    b = normalize(drows, dcols, json_cols)
    only_spark, only_duck = a - b, b - a
    if only_spark or only_duck:
        only_spark, only_duck = _tolerant(only_spark, only_duck)
    return only_spark, only_duck, sum(a.values()), sum(b.values())
