"""Helpers comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("hospitals", "hospital_safety_grades", "hospital_quality_metrics", "load_runs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


class Approx(float):
    """A float compared with a relative tolerance; rows sort by its rounded value."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return 0

    def __repr__(self):
        return f"{float(self):.4f}"


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return Approx(float(v))
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        # Spark hands nullable integer columns to pandas as floats, so numbers compare as floats.
        return Approx(float(v))
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date, np.datetime64)):
        return None if pd.isna(v) else pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(pdf: pd.DataFrame):
    return sorted((tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)), key=repr)


def assert_same(spark_df, sql: str, data_dir: str):
    """The Spark result and the SQL result hold the same rows, column names in the same order."""
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    if g != w:
        extra = [r for r in g if r not in w][:3]
        missing = [r for r in w if r not in g][:3]
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected; unexpected {extra}; missing {missing}")
