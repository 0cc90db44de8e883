"""Shared fixtures: one local Spark session, the test data folder, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from stationlake.session import build_session

PROJECT_TABLES = (
    "station_catalog",
    "backfill_runs",
    "fetch_responses",
    "raw_files",
    "raw_observations",
    "silver_history",
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="stationlake-tests",
        master="local[8]",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "6g", "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    conf = session.sparkContext.getConf()
    if not conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    yield con
    con.close()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
