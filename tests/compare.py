"""Compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(base):
        con.execute(f"CREATE VIEW {name.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{base}/{name}')")
    rel = con.sql(sql)
    types = [str(t) for t in rel.types]
    pdf = rel.df()
    for name, kind in zip(pdf.columns, types):
        if kind == "DATE":
            pdf[name] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in pdf[name]]
    return pdf


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        return _cell(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if v is pd.NaT:
        return None
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(None if (not isinstance(x, (list, tuple, np.ndarray)) and pd.isna(x)) else _cell(x) for x in rec))
    return sorted(out, key=repr)


def spark_frame(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def diff(spark_df, sql: str, base: str, limit: int = 5) -> list[str]:
    """Human-readable differences; empty when the two results hold the same rows."""
    s = spark_frame(spark_df)
    d = duckdb_frame(sql, base)
    problems = []
    if list(d.columns) != list(s.columns):
        problems.append(f"columns differ: spark={list(s.columns)} duckdb={list(d.columns)}")
        return problems
    a, b = rows(s, list(s.columns)), rows(d, list(d.columns))
    if len(a) != len(b):
        problems.append(f"row counts differ: spark={len(a)} duckdb={len(b)}")
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:limit]
    only_d = [r for r in b if r not in sa][:limit]
    problems += [f"only in spark: {r}" for r in only_s] + [f"only in duckdb: {r}" for r in only_d]
    return problems
