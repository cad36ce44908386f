"""Shared fixtures: a local Spark session, the table folders and a DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tablewright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="run-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def duck_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if hasattr(v, "item"):
        return _norm(v.item())
    return (3, str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_matches_sql(df, sql: str, tables_dir: str, rel_tol: float = 1e-9) -> None:
    """Same column names, row count and multiset of rows (floats to a relative tolerance)."""
    con = duck_for(tables_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = res.fetchall()
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    key = lambda r: tuple(_norm(x) for x in r)
    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, e)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
