"""Shared fixtures: a local Spark session, the test-data folder and SQL checks."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("users", "tracks", "plays", "play_files")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("riffle-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riffle-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and odd), from TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    assert os.path.isdir(os.path.join(root, "sf0.001")), root
    return root


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    """Rows as sorted tuples, floats rounded to 9 places, NULLs ordered first."""
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(actual, expected) -> None:
    a, e = normalised(actual), normalised(expected)
    assert len(a) == len(e), (len(a), len(e))
    diffs = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diffs, diffs[:5]
