"""Compare a Spark job with SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "user_actions", "payment_messages", "control_messages", "sensor_lines", "order_events",
    "receipts", "session_events", "login_events", "log_lines", "text_lines", "shop_orders", "shops",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", float(v) if abs(v) < 2**53 else v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    return (type(v).__name__, v)


def rows_of(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def compare(df, sql: str, data_dir: str) -> tuple[Counter, Counter]:
    """Rows only in Spark's result and rows only in DuckDB's result."""
    got = rows_of(tuple(r) for r in df.collect())
    want = rows_of(duck(data_dir).execute(sql).fetchall())
    return got - want, want - got
