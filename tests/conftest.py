"""Shared fixtures: a local Spark session, the test tables and DuckDB oracles."""

from __future__ import annotations

import datetime as _dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from hedonic.session import build_session

TABLE_NAMES = ("dwellings", "price_requests", "dwelling_updates", "listing_files",
               "towns", "tree_nodes", "tuning_grid")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="hedonic-test-ckpt-")
    session = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": ckpt,
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return sf_dir("sf0.01")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        v = _dt.datetime(v.year, v.month, v.day)
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(x) for x in rec))
    return rows


def _sort_key(row):
    return tuple((0, "") if x is None else (1, x) if isinstance(x, str) else (2, str(x)) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    cols = list(actual.columns)
    assert set(cols) == set(expected.columns), (cols, list(expected.columns))
    a = normalise(actual, cols)
    e = normalise(expected, cols)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if key:
        idx = [cols.index(k) for k in key]
        a.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        e.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        a.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            numeric = all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in (x, y))
            if numeric and (isinstance(x, float) or isinstance(y, float)):
                assert x is not None and y is not None, (c, ra, re_)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, re_)
            else:
                assert x == y, (c, ra, re_)
