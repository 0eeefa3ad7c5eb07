"""Run a SQL statement in DuckDB over the Parquet tables of a folder and compare with Spark."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["sale_landing", "hold_opening", "pos_lines", "product_list", "vendor_list", "usd_rates"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def as_multiset(rows, cols):
    return Counter(tuple(norm(r[i]) for i in range(len(cols))) for r in rows)


def spark_multiset(df, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
