"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "band_rows",
    "art_rows",
    "kg_statements",
    "kg_terms",
    "questions",
    "compare_requests",
    "seed_requests",
    "influence_links",
    "entity_vectors",
    "comparison_log",
    "documents",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, sql_rows, limit=5):
    a, b = Counter(spark_rows), Counter(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b


def assert_matches(df, con, sql, columns=None):
    names = con.execute(sql).description
    sql_cols = [d[0] for d in names]
    if columns is not None:
        assert df.columns == columns
    assert df.columns == sql_cols, (df.columns, sql_cols)
    only_spark, only_sql = diff(rows_of_spark(df), rows_of_sql(con, sql))
    assert not only_spark and not only_sql, f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
