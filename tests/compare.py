"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "load_readings", "weather_readings", "landed_files", "forecasts",
    "load_series", "zones", "holidays", "feed_watermarks", "stored_facts",
)


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{files}')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame, skip: tuple[str, ...] = ()) -> list[tuple]:
    cols = [c for c in pdf.columns if c not in skip]
    out = []
    for rec in pdf[cols].astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (isinstance(x, float) and pd.isna(x) and not math.isnan(x)) else (None if x is pd.NaT else x)) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, skip: tuple[str, ...] = ()) -> list[tuple]:
    cols = [c for c in df.columns if c not in skip]
    out = [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(sql: str, root: str, skip: tuple[str, ...] = ()) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    rel = con.sql(sql)
    cols = list(rel.columns)
    data = rel.fetchall()
    keep = [i for i, c in enumerate(cols) if c not in skip]
    out = [tuple(_norm(r[i]) for i in keep) for r in data]
    return [cols[i] for i in keep], sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def close(a, b, tol: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def diff(df, sql: str, root: str, skip: tuple[str, ...] = ()) -> str | None:
    """None when equal as multisets (floats to 1e-6 relative), else a short description."""
    cols, expected = duck_rows(sql, root, skip)
    got_cols = [c for c in df.columns if c not in skip]
    if cols != got_cols:
        return f"columns differ: {got_cols} vs {cols}"
    got = spark_rows(df, skip)
    if len(got) != len(expected):
        return f"row count {len(got)} vs expected {len(expected)}"
    for g, e in zip(got, expected):
        if len(g) != len(e) or not all(close(x, y) for x, y in zip(g, e)):
            return f"first mismatch: got {g} expected {e}"
    return None
