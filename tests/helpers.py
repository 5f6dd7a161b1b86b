from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from adlens.sources.schema import AD_LOG_COLUMNS


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if type(v).__name__ == "date":
        return v.isoformat()
    return v


def rows_of(df) -> Counter:
    cols = df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(tables_dir: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in res.fetchall())


def ad_rows(spark, rows: list[dict]):
    """A typed ad-log DataFrame from partial rows (missing columns NULL)."""
    from adlens.sources.schema import AD_LOG_SCHEMA

    full = [tuple(r.get(name) for name, _ in AD_LOG_COLUMNS) for r in rows]
    return spark.createDataFrame(full, AD_LOG_SCHEMA)
