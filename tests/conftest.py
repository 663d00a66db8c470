"""Shared fixtures: one local Spark session, the test-table folders, and an
independent SQL engine (DuckDB) over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row, SparkSession

TABLES = ["reviews", "products", "requests", "cache_entries", "runs", "run_metrics"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ratewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratewise-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v, digits: int = 6):
    """A comparable, hashable form of one cell from either engine."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, Row):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x, digits) for x in v.values())
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return None if math.isnan(f) else round(f, digits)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, digits: int = 6) -> list[tuple]:
    return [tuple(canon(x, digits) for x in r) for r in pdf.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, digits: int = 6,
                tol: float = 1e-6):
    """Same columns, same multiset of rows (or same sequence when
    ``ordered``), floats equal within ``tol``."""
    got_pdf = spark_df.toPandas()
    assert list(got_pdf.columns) == list(expected.columns), (list(got_pdf.columns), list(expected.columns))
    got = rows_of(got_pdf, digits)
    exp = rows_of(expected, digits)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        exp = sorted(exp, key=_sort_key)
    for i, (a, b) in enumerate(zip(got, exp)):
        assert _close(a, b, tol), f"row {i}: {a} != {b}"


def _close(a, b, tol) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    return a == b
