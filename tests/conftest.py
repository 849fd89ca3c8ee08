"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` data sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import json
import math
import os

import pytest

from citemirror.session import local_session

JSON_COLUMNS = {"authors", "mesh_terms", "raw_data", "qualifier_json"}


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores="*", shuffle_partitions=8, app="citemirror-tests")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def normalize_value(name: str, v):
    if v is None:
        return None
    if name in JSON_COLUMNS and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(normalize_value("", x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return normalize_value(name, v.item())
    return v


def normalize_rows(columns, rows) -> list[tuple]:
    out = [tuple(normalize_value(c, v) for c, v in zip(columns, r)) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(data_dir: str, sql: str, tables=("baseline_records", "update_records", "correction_records")):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
