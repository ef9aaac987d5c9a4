"""Helpers that compare a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("drug_price_feed", "drug_class", "price_history", "price_snapshot", "refresh_log")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows, cols):
    return sorted((tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows),
                  key=_key)


def spark_rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def diff(spark_df, folder: str, sql: str, limit: int = 5):
    """Rows only in Spark and rows only in DuckDB (empty lists when equal)."""
    cols, rows = duckdb_rows(folder, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    a = normalized(spark_rows(spark_df, spark_df.columns), spark_df.columns)
    b = normalized(rows, cols)
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    return only_a[:limit], only_b[:limit], len(a), len(b)
