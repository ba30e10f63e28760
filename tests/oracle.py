"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "envelopes", "shop_users", "purchases", "product_lookup", "order_feed", "customer_changes",
    "order_status", "retail_orders", "retail_customers", "recordings", "patients", "memberships", "grant_events", "event_log",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, bytes):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return (repr(tuple(round(x, 3) if isinstance(x, float) else x for x in row)), repr(row))


def rows(df: pd.DataFrame) -> list:
    out = [tuple(_norm(x) for x in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same(spark_df, duck_df: pd.DataFrame):
    sp = spark_df.toPandas()
    assert list(sp.columns) == list(duck_df.columns), (list(sp.columns), list(duck_df.columns))
    a, b = rows(sp), rows(duck_df)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)
