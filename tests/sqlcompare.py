"""Run reference SQL in DuckDB over landed tables and compare rows with a Spark result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["title_dump", "feed_pages", "genre_codes"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.10g}")
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> list:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str) -> None:
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    assert spark_df.columns == cols
    assert rows_of(spark_df.collect()) == rows_of(res.fetchall())
