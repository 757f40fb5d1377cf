"""Comparison helpers for tests."""

import datetime as dt
import glob
import math
import os

import duckdb

from conftest import DATA_ROOT

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "musterboard", "plans", "sql")


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(norm_value(r[c]) for c in columns) for r in df.select(*columns).collect()),
                  key=repr)


def duckdb_rows(sql: str, scale: str = "sf0.01", columns=None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(DATA_ROOT, scale, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    data = cur.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return sorted((tuple(norm_value(r[i]) for i in idx) for r in data), key=repr), names


def sql_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()
