"""Multiset comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "clickstream", "user_events", "temperature_stream", "shop_event_stream", "sensor_messages", "broker_messages", "corpus_lines", "log_lines",
    "shop_event_lines", "product_feed_lines", "shop_orders", "raw_records",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, np.ndarray):
        v = v.tolist() if v.ndim else v.item()
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, (np.datetime64,)):
        return _norm(pd.Timestamp(v))
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        return _norm(pd.Timestamp(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def _nullify(x):
    if isinstance(x, (list, tuple, np.ndarray, bytes, bytearray, dict)):
        return x
    try:
        return None if pd.isna(x) else x
    except (TypeError, ValueError):
        return x


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for r in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(_nullify(x)) for x in r))
    return out


def _key(t):
    return repr(t)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = sorted(rows(actual), key=_key), sorted(rows(expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        if x != y:
            assert len(x) == len(y)
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, (float, int)):
                    assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
                else:
                    assert u == v, (x, y)


def spark_pdf(df) -> pd.DataFrame:
    """Collected rows as an object frame, so integers stay exact."""
    return pd.DataFrame.from_records([tuple(r) for r in df.collect()], columns=df.columns)


def duck_pdf(con, sql: str) -> pd.DataFrame:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=cols)
