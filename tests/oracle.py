"""Comparing a Spark result with the same query in DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str, extra_views: dict | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, df in (extra_views or {}).items():
        con.register(name, df)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=repr)


def assert_same(spark_df, data_dir: str, sql: str, places: int = 6, ordered: bool = False):
    cols, expected = duck(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got_rows = [tuple(_norm(v, places) for v in r) for r in spark_df.collect()]
    exp_rows = [tuple(_norm(v, places) for v in r) for r in expected]
    if not ordered:
        got_rows = sorted(got_rows, key=repr)
        exp_rows = sorted(exp_rows, key=repr)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    for g, e in zip(got_rows, exp_rows):
        assert g == e, (g, e)
