"""Helpers to compare a job's DataFrame with a plain-SQL statement of its result.

The SQL runs in DuckDB over the same Parquet tables, registered as views
under their stored names.  Rows are compared as multisets; doubles with a
small relative tolerance; timestamps as UTC instants.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import pandas as pd

TABLES = ["brewery_loads", "feed_responses", "load_log", "brewery_types", "declared_fields"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    def k(x):
        if x is None:
            return (0, "")
        if isinstance(x, float):
            return (1, f"{x:.6g}")
        return (2, repr(x))
    return tuple(k(x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=0)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list:
    pdf = pdf[list(columns)]
    return sorted((tuple(_norm(x) for x in rec) for rec in pdf.itertuples(index=False, name=None)), key=_sort_key)


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def diff(spark_df, sql: str, data_dir: str) -> str | None:
    """None when the job's rows equal the SQL's rows; else a short report."""
    got_pdf = spark_frame(spark_df)
    want_pdf = duckdb_frame(sql, data_dir)
    cols = list(spark_df.columns)
    if list(want_pdf.columns) != cols:
        return f"columns differ: {cols} vs {list(want_pdf.columns)}"
    want_pdf = want_pdf.astype(object).where(want_pdf.notna(), None)
    got_pdf = got_pdf.astype(object).where(got_pdf.notna(), None)
    got, want = rows_of(got_pdf, cols), rows_of(want_pdf, cols)
    if len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want)):
        return None
    g, w = Counter(map(repr, got)), Counter(map(repr, want))
    extra = list((g - w).items())[:3]
    missing = list((w - g).items())[:3]
    return f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
