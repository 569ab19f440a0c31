"""Order-insensitive comparison of a Spark result with DuckDB's answer to reference SQL."""

from __future__ import annotations

import datetime as _dt
import decimal
import json
import math
import os

import duckdb

TABLES = ["log_posts", "binlog_entries", "user_info", "sku_info", "base_province"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            src = path if os.path.isfile(path) else os.path.join(path, "*.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def spark_rows(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        row = []
        for c in cols:
            x = r[c]
            row.append(norm(json.loads(x)) if c in json_cols and x is not None else norm(x))
        out.append(tuple(row))
    return cols, out


def duck_rows(con, sql, json_cols=()):
    rel = con.sql(sql)
    cols = rel.columns
    out = []
    for r in rel.fetchall():
        out.append(tuple(norm(json.loads(x)) if c in json_cols and x is not None else norm(x)
                         for c, x in zip(cols, r)))
    return cols, out


def key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(df, con, sql, json_cols=()):
    scols, srows = spark_rows(df, json_cols)
    dcols, drows = duck_rows(con, sql, json_cols)
    assert list(scols) == list(dcols), (scols, dcols)
    srows.sort(key=key)
    drows.sort(key=key)
    assert len(srows) == len(drows), (len(srows), len(drows))
    for a, b in zip(srows, drows):
        assert a == b, (a, b)
