"""Frames to compare results with: SQL over the test tables, and a comparer."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("prices", "raw_bars", "payloads", "watchlists")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` with the project's tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (list, tuple)) and getattr(v, "ndim", 0) == 0:
        return _norm(v.item())
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return text[:10] if text[10:].strip("T0:") == "" else text
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, x) if isinstance(x, (int, float)) else (2, str(x)) for x in row)


def frames_differ(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-9) -> str | None:
    """None when both frames hold the same rows in any order, else a message."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_sort_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False)), key=_sort_key)
    for a, b in zip(g, w):
        for col, x, y in zip(got.columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{col}: {x!r} vs {y!r} in {a} / {b}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                    return f"{col}: {x!r} vs {y!r} in {a} / {b}"
            elif x != y:
                return f"{col}: {x!r} vs {y!r} in {a} / {b}"
    return None
