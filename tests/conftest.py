"""Shared fixtures: one local Spark session and the extracts under TEST_DATA_DIR."""

from __future__ import annotations

import os

import duckdb
import pytest

from confsift.session import local_session

TABLES = ["configurations", "jobs", "config_rows", "components", "policy_lists", "fetch_requests",
          "attempts", "example_files"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def extract(name: str) -> str:
    """Folder of one extract: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    root = data_root()
    return os.path.join(root, name) if name != "odd" else os.path.join(root, "odd")


@pytest.fixture(scope="session")
def spark():
    s = local_session(4, shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(df, columns=None):
    """Rows of a Spark DataFrame as a sorted list of tuples (order-free comparison)."""
    cols = columns or df.columns
    out = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=repr)
