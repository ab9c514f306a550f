"""Comparison helpers: run reference SQL in DuckDB over the same parquet
tables and compare results with Spark's as multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["readings", "metric_records", "device_messages", "tier1_updates", "events"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchdf()


def spark_rows(df: DataFrame) -> pd.DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name)
                        if isinstance(f.dataType, T.TimestampType)
                        else F.col(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols).toPandas()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is not None and not isinstance(v, (bytes, bytearray, str)) and pd.isna(v) and not isinstance(v, float):
                v = None
            row.append(_norm_value(v))
        out.append(tuple(row))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, 0))
        elif isinstance(v, float):
            key.append((1, round(v, 6) if not math.isnan(v) else float("inf")))
        elif isinstance(v, bool):
            key.append((1, int(v)))
        elif isinstance(v, (int,)):
            key.append((1, v))
        else:
            key.append((2, str(v) if not isinstance(v, bytes) else v.hex()))
    return key


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    """Multiset equality with float tolerance, NaN equal to NaN, nulls equal."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g = sorted(_rows(got, cols), key=_sort_key)
    w = sorted(_rows(want, cols), key=_sort_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs reference {len(w)}"
    for i, (x, y) in enumerate(zip(g, w)):
        if not all(_same(a, b) for a, b in zip(x, y)):
            raise AssertionError(f"row {i} differs:\n spark     {x}\n reference {y}")
