"""Shared fixtures: one local Spark session, the test-data folder, and DuckDB helpers."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pytest

from shoptrail.session import build_session
from shoptrail.sources.tables import CAMPAIGNS, EVENT_TYPES, EVENTS, PAGES, USERS, table_path

TABLES = [USERS, EVENTS, PAGES, EVENT_TYPES, CAMPAIGNS]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        app_name="shoptrail-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={"spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck_rows(sql: str, path: str | None = None, frames: dict | None = None):
    """Run ``sql`` in DuckDB over the five tables, read from Parquet files under ``path`` or
    given as pandas frames; returns (column names, rows)."""
    con = duckdb.connect()
    try:
        for name in TABLES:
            if frames is not None:
                con.register(f"{name}_frame", frames[name])
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_frame")
            else:
                con.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(path, name)}')"
                )
        result = con.execute(sql)
        columns = [d[0] for d in result.description]
        return columns, result.fetchall()
    finally:
        con.close()


def normalize(value):
    """Comparable form of a value: floats to 9 decimals, lists to tuples."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_multiset(rows) -> list:
    return sorted(repr(tuple(normalize(v) for v in row)) for row in rows)
