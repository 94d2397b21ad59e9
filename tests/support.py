"""Helpers shared by the tests: data folders, DuckDB over the same tables, and row comparison."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("yellow_trips", "green_trips", "fhv_trips", "fhvhv_trips", "taxi_zones", "trip_deliveries")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(directory: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(directory, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    cols = rel.columns
    out = rel.fetchall()
    idx = [cols.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in out]


def assert_same_rows(spark_rows, duck_rows, rel_tol=1e-9):
    assert len(spark_rows) == len(duck_rows), f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}"
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel_tol, abs_tol=1e-6), (x, y)
            elif isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and math.isclose(float(u), float(v), rel_tol=rel_tol, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)


def check_against_sql(spark_df: DataFrame, con, sql: str):
    columns = spark_df.columns
    assert_same_rows(rows_of_spark(spark_df), rows_of_duck(con, sql, columns))
