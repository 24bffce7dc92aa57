"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}/**/*.parquet')"
                        if os.path.isdir(f"{folder}/{f}") else
                        f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for r in df.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x) for x in r))
    return out


def _key(t):
    return tuple((0, "") if x is None else (1, repr(x)) for x in t)


def assert_same(spark_df, sql: str, folder: str, ordered: bool = False, rel: float = 1e-6) -> int:
    got = spark_df.toPandas()
    want = duck(sql, folder)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got), rows(want)
    assert len(g) == len(w), (len(g), len(w))
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
    return len(g)
