"""Comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from reviewhouse.sources.tables import TABLE_NAMES


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _is_date(v) -> bool:
    return isinstance(v, datetime.date) and not isinstance(v, datetime.datetime)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, bool):
            out.append((0, str(int(v))))
        elif isinstance(v, (int, float)):
            out.append((0, f"{float(v):+.12e}"))
        else:
            out.append((0, str(v)))
    return tuple(out)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = rows_of(actual, cols)
    e = rows_of(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, bool) or isinstance(ve, bool):
                assert va == ve, (ra, re_)
            elif _is_date(va) and isinstance(ve, datetime.datetime):
                assert ve == datetime.datetime.combine(va, datetime.time()), (ra, re_)
            elif isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None and math.isclose(va, ve, rel_tol=rel, abs_tol=1e-12), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def assert_matches_sql(result: DataFrame, folder: str, sql: str, ordered: bool = False):
    actual = result.toPandas()
    expected = duckdb_frame(folder, sql)
    assert_same_rows(actual, expected, ordered=ordered)
