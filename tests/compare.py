"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = [
    "application_train", "bureau", "bureau_balance", "previous_application", "pos_cash_balance",
    "installments_payments", "credit_card_balance", "score_requests", "prediction_log",
]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchdf()
    con.close()
    return out


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, tuple)) or hasattr(v, "tolist") else v)
    return out


def _key(v):
    if _is_null(v):
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    return (1, str(v))


def frames_match(spark_df: pd.DataFrame, ref: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when both frames hold the same rows (any order), else a description of the first difference."""
    a, b = _normal(spark_df), _normal(ref)
    if [c.upper() for c in a.columns] != [c.upper() for c in b.columns]:
        return f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    b.columns = a.columns
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    ra = sorted((tuple(r) for r in a.itertuples(index=False)), key=lambda r: tuple(_key(v) for v in r))
    rb = sorted((tuple(r) for r in b.itertuples(index=False)), key=lambda r: tuple(_key(v) for v in r))
    for x, y in zip(ra, rb):
        for c, u, v in zip(a.columns, x, y):
            if not _same(u, v, rel, abs_tol):
                return f"column {c}: {u!r} vs {v!r} in rows {x} / {y}"
    return None


def _is_null(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def _same(u, v, rel, abs_tol) -> bool:
    nu = _is_null(u)
    nv = _is_null(v)
    if nu or nv:
        return nu and nv
    if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
        return math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(u, "item"):
        u = u.item()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(u, pd.Timestamp) or isinstance(v, pd.Timestamp):
        return pd.Timestamp(u) == pd.Timestamp(v)
    return u == v
