"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["impressions", "impression_json", "interest_keywords", "score_models"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, tol: float = 1e-6, ordered: bool = False) -> tuple[bool, str]:
    """(same?, message). Rows are compared as multisets unless ``ordered``."""
    rel = con.sql(sql)
    dcols = [c.lower() for c in rel.columns]
    scols = [c.lower() for c in spark_df.columns]
    if dcols != scols:
        return False, f"columns differ: spark {scols} vs sql {dcols}"
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    if len(srows) != len(drows):
        return False, f"row counts differ: spark {len(srows)} vs sql {len(drows)}"
    if not ordered:
        srows.sort(key=_key)
        drows.sort(key=_key)
    for i, (a, b) in enumerate(zip(srows, drows)):
        if not _close(a, b, tol):
            return False, f"row {i} differs:\n spark {a}\n sql   {b}"
    return True, f"{len(srows)} rows equal"
