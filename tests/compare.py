"""Compare a Spark result with a DuckDB reference as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "log_records", "upload_lines", "processed_files", "anomaly_history",
    "message_vectors", "model_registry", "model_weights",
]


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the tables under ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def spark_result(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None if v is None or v is pd.NaT else "nan"
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", ts.value // 1000)
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer, int)) and not isinstance(v, bool):
        return int(v)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NA:
        return None
    return v


def _key(row):
    return tuple(("~" if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b), 1e-300)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def compare(got: tuple[list[str], list[tuple]], want: tuple[list[str], list[tuple]], rel: float = 1e-9) -> str | None:
    """``None`` when equal as multisets (floats to ``rel``), else a description."""
    (gcols, grows), (wcols, wrows) = got, want
    if list(gcols) != list(wcols):
        return f"columns differ: {list(gcols)} vs {list(wcols)}"
    if len(grows) != len(wrows):
        return f"row counts differ: {len(grows)} vs {len(wrows)}"
    a = sorted((tuple(_norm(v) for v in r) for r in grows), key=lambda r: (_key(r), r.__repr__()))
    b = sorted((tuple(_norm(v) for v in r) for r in wrows), key=lambda r: (_key(r), r.__repr__()))
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    if bad:
        return f"{len(bad)} rows differ, e.g. {str(bad[0][0])[:300]} vs {str(bad[0][1])[:300]}"
    return None
