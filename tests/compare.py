"""Helpers to compare Spark results with reference SQL run in DuckDB."""

import datetime
import glob
import math
import os
from collections import Counter

import duckdb

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "vitalstats", "plans", "sql")


def reference_sql() -> dict[str, str]:
    return {os.path.splitext(os.path.basename(p))[0]: open(p).read() for p in sorted(glob.glob(f"{SQL_DIR}/*.sql"))}


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, ref_rows):
    a, b = as_bag(spark_rows), as_bag(ref_rows)
    only_spark = list((a - b).elements())[:5]
    only_ref = list((b - a).elements())[:5]
    assert a == b, f"spark-only {only_spark}; reference-only {only_ref}; sizes {sum(a.values())} vs {sum(b.values())}"
