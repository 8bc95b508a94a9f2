"""Comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "transcript", "codebook_rows", "course_levels", "project_info", "roster", "gradebook", "pasted_lines",
    "team_members", "peer_form_cells", "survey_responses", "exam_scores",
)


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, columns: list[str] | None = None) -> tuple[bool, str]:
    """Order-insensitive equality with floats rounded to six decimals and NaN as null."""
    cols = columns or list(want.columns)
    if sorted(got.columns) != sorted(cols) and columns is None:
        return False, f"columns differ: {list(got.columns)} vs {cols}"
    g = _rows(got[cols].astype(object).where(got[cols].notna(), None))
    w = _rows(want[cols].astype(object).where(want[cols].notna(), None))
    if len(g) != len(w):
        return False, f"row counts differ: {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        if a != b:
            return False, f"first difference: {a} vs {b}"
    return True, "ok"


def spark_vs_sql(sdf, sql: str, tables_dir: str) -> tuple[bool, str]:
    got = sdf.toPandas()
    want = duckdb_views(tables_dir).sql(sql).df()
    return frames_equal(got, want)
