"""Compare a Spark query with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (datetime.date, pd.Timestamp)):
        t = pd.Timestamp(v)
        return t.tz_convert(None) if t.tzinfo is not None else t
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        if not isinstance(v, list):
            return _norm(v)
        return tuple(_norm(x) for x in v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, float) else f"{v:.6g}") for v in row)


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None) \
            if pd.Timestamp(a).tzinfo is None else pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, folder: str, sql: str, key: list[str] | None = None) -> None:
    """Rows of ``spark_df`` equal the SQL result as multisets, doubles within a relative 1e-6."""
    got = spark_df.toPandas()
    want = duckdb_frame(folder, sql)
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    assert not missing, f"reference SQL lacks columns {missing}"
    g = rows_of(got, cols)
    w = rows_of(want, cols)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from SQL"
    if key:
        idx = [cols.index(k) for k in key]
        gk = {tuple(r[i] for i in idx): r for r in g}
        wk = {tuple(r[i] for i in idx): r for r in w}
        assert len(gk) == len(g), "duplicate keys in the Spark result"
        assert gk.keys() == wk.keys(), f"key sets differ, e.g. {list(gk.keys() ^ wk.keys())[:3]}"
        bad = [(k, gk[k], wk[k]) for k in gk if not close(gk[k], wk[k])]
    else:
        g.sort(key=_key)
        w.sort(key=_key)
        bad = [(i, a, b) for i, (a, b) in enumerate(zip(g, w)) if not close(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
