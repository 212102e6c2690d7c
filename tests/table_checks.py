"""Helpers that compare Spark results with DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from rewardflow.schemas import TABLES


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", format(v.normalize() if v != 0 else decimal.Decimal(0), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", format(decimal.Decimal(repr(round(v, 9))).normalize(), "f"))
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(t, tuple) and len(t) == 2 for t in v):
            return tuple(sorted((k, norm(x)) for k, x in v))
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(row[i]) for i in idx) for row in res.fetchall())


def assert_same_rows(df, con, sql, cols=None):
    cols = cols or df.columns
    a = spark_rows(df, cols)
    b = duck_rows(con, sql, cols)
    only_spark = a - b
    only_sql = b - a
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} rows only in SQL, e.g. {list(only_sql)[:3]}"
    )
