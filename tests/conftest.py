"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from mediaseam.session import build_session, ensure_checkpoint_dir

TABLES = ("anime_docs", "manga_docs", "anime_recovered", "manga_recovered",
          "notfound_ids", "fetch_log", "season_pages", "anime_earlier", "manga_earlier")


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="mediaseam-tests", shuffle_partitions=8)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="mediaseam-test-ckpt-"))
    yield session
    session.stop()


# Table sets every cross-check runs on: a regular scale and the copy with
# extra nulls, repeated rows and repeated keys.
SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))]


@pytest.fixture(scope="session", params=SCALES)
def base(request):
    return data_dir(request.param)


@pytest.fixture(scope="session")
def duck(base):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    yield con
    con.close()


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="mediaseam-test-")
