"""Compares Spark results with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["telemetry", "landing_csv", "dropout_windows", "spike_points", "flatline_windows", "chart_panels", "events"]


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", ts.isoformat())
    if isinstance(v, dt.date):
        return ("ts", pd.Timestamp(v).isoformat())
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)) or hasattr(v, "item"):
        f = float(v)
        return round(f, 6)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """Unordered comparison of column names and row multisets."""
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    if list(got.columns) != list(exp.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(exp.columns)}"
    g, e = Counter(rows_of(got)), Counter(rows_of(exp))
    if g == e:
        return True, f"{len(got)} rows"
    only_g = list((g - e).elements())[:3]
    only_e = list((e - g).elements())[:3]
    return False, f"spark {len(got)} rows, sql {len(exp)} rows; only spark {only_g}; only sql {only_e}"
