"""Helpers that compare a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["route_feed", "collection_log", "prefix_lists", "prefix_status", "table_dump",
          "neighbour_lists", "asn_lookups", "asn_registry", "registry_edits"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v.to_integral() else str(v))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def compare(df, con, sql: str, limit_report: int = 5) -> tuple[bool, str]:
    spark_rows = [tuple(r) for r in df.collect()]
    duck_rows = con.execute(sql).fetchall()
    a, b = normalize_rows(spark_rows), normalize_rows(duck_rows)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_spark = list((a - b).elements())[:limit_report]
    only_duck = list((b - a).elements())[:limit_report]
    return False, (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n"
                   f"only in spark: {only_spark}\nonly in duckdb: {only_duck}")
