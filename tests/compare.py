"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "topics", "subscriptions", "pulled_messages", "ack_events", "relay_receipts", "relay_log", "events",
    "dead_letters", "dead_letter_replays", "feed_messages",
]


def duckdb_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def with_decoder(con):
    """Register the JVM decoder model's functions on a DuckDB connection."""
    from duckdb.sqltypes import BIGINT, BLOB, BOOLEAN

    from tests import jvm_utf8

    con.create_function("repair_utf8", lambda b: jvm_utf8.repair(bytes(b)), [BLOB], BLOB)
    con.create_function("is_well_formed_utf8", lambda b: jvm_utf8.repair(bytes(b)) == bytes(b), [BLOB], BOOLEAN)
    con.create_function("well_formed_prefix", lambda b: jvm_utf8.well_formed_prefix(bytes(b)), [BLOB], BIGINT)
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("f", float(f"{float(v):.9g}"))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c]) for c in df.columns))
    return out


def duck_rows(con, sql):
    rel = con.execute(sql)
    return [tuple(_norm(v) for v in row) for row in rel.fetchall()], [d[0] for d in rel.description]


def diff(spark_df, con, sql, limit=5):
    """None when equal as multisets (floats to 9 significant digits), else a short report."""
    got = spark_rows(spark_df)
    want, cols = duck_rows(con, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark={spark_df.columns} sql={cols}"
    a, b = Counter(got), Counter(want)
    if a == b:
        return None
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return f"rows spark={len(got)} sql={len(want)}; only in spark: {extra}; only in sql: {missing}"
