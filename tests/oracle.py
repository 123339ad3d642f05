"""Compare a Spark result with DuckDB reference SQL over the same stored tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["bar_history", "bar_payloads", "news_sentiment", "sentiment_payloads", "macro_payloads",
          "macro_indicators", "watchlist", "eval_folds", "history_payloads"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).fetchdf()


def _norm(v):
    """Engine-neutral value: dates as ISO text, integral floats as int, NaN as None."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if v.time() == datetime.time(0):
            return v.date().isoformat()
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def to_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    return a == b


def _round_key(row, places=6):
    parts = []
    for v in row:
        if isinstance(v, float):
            parts.append((1, f"{v:.{places}g}" if abs(v) >= 1 else f"{round(v, places)}"))
        elif v is None:
            parts.append((0, ""))
        else:
            parts.append((1, str(v)))
    return tuple(parts)


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel=1e-9, abs_=1e-9,
                ignore: tuple[str, ...] = ()):
    """Same columns (names and order), same row multiset, floats within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = [c for c in got.columns if c not in ignore]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    sort_cols = key or cols
    g = sorted(to_rows(got, cols), key=lambda r: _key([r[cols.index(c)] for c in sort_cols]))
    e = sorted(to_rows(expected, cols), key=lambda r: _key([r[cols.index(c)] for c in sort_cols]))
    if key is None:
        g = sorted(g, key=_round_key)
        e = sorted(e, key=_round_key)
    bad = []
    for rg, re_ in zip(g, e):
        if not all(_close(a, b, rel, abs_) for a, b in zip(rg, re_)):
            bad.append((rg, re_))
            if len(bad) >= 3:
                break
    assert not bad, "mismatch (got, expected):\n" + "\n".join(f"{x}\n{y}" for x, y in bad)
