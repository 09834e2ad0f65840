"""Compare a Spark job's rows with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("sites", "readings", "score_requests", "serving_log", "alert_payloads", "runs", "run_metrics", "model_versions")


def duck_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_col(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]").astype("int64").where(s.notna(), None).astype(object)
    return s.map(_norm_val)


def _norm_val(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_val(x) for x in v)
    if isinstance(v, pd.Timestamp):
        t = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return int(t.value // 1000)
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6e}")
    return (1, str(v))


def _close(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm_val(a), _norm_val(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool) and not isinstance(b, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def compare(spark_df, sql: str, folder: str, key: list[str] | None = None, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Assert equal rows on the statement's columns (floats within tolerance, order ignored)."""
    want = duck_rows(sql, folder)
    cols = list(want.columns)
    missing = [c for c in cols if c not in spark_df.columns]
    assert not missing, f"job lacks columns {missing}"
    got = spark_df.select(*cols).toPandas()
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = list(zip(*[list(_norm_col(got[c])) for c in cols]))
    w = list(zip(*[list(_norm_col(want[c])) for c in cols]))
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    g.sort(key=lambda r: [_sort_key(r[i]) for i in idx])
    w.sort(key=lambda r: [_sort_key(r[i]) for i in idx])
    for a, b in zip(g, w):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            raise AssertionError(f"rows differ on {cols}:\n job:   {a}\n sql:   {b}")
