"""Helpers to compare a Spark result with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("scene_items", "datastrip_docs", "band_blocks", "grid_tiles", "aoi_areas", "product_bands",
          "dataset_index", "task_ledger")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB connection with each stored table as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    return v


def spark_rows(df, columns: list[str], digits: int = 6) -> Counter:
    return Counter(tuple(norm(r[c], digits) for c in columns) for r in df.select(*columns).collect())


def sql_rows(con, sql: str, columns: list[str], digits: int = 6) -> Counter:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i], digits) for i in idx) for r in cur.fetchall())


def diff(a: Counter, b: Counter, n: int = 3) -> str:
    only_a, only_b = a - b, b - a
    return (f"spark-only {sum(only_a.values())}: {list(only_a)[:n]}\n"
            f"sql-only {sum(only_b.values())}: {list(only_b)[:n]}")
