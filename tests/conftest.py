"""Shared fixtures: one local Spark session, the test-data folders and DuckDB
connections over the landed tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))

os.environ.setdefault("TZ", "UTC")

RAW_TABLES = ("raw_order_items", "raw_order_item_options", "raw_date_dim", "raw_order_item_arrivals")


def data_dir() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[*]")
        .appName("tillflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.executorEnv.PYTHONPATH", str(REPO))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tillflow-test-"))
    yield session


@pytest.fixture(scope="session")
def roots() -> dict[str, str]:
    base = data_dir()
    return {name: str(base / name) for name in ("sf0.001", "sf0.01", "odd")}


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(roots):
    cons = {name: duck_for(path) for name, path in roots.items()}
    yield cons
    for con in cons.values():
        con.close()
