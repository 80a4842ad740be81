"""Shared fixtures: a local Spark session and the folder of landed test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``; tests that read
those tables are skipped when it is not set.
"""

from __future__ import annotations

import os
import sys
import time
from pathlib import Path

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from marketlake import session


@pytest.fixture(scope="session")
def spark():
    s = session.local_session("marketlake-tests", cores="4", shuffle_partitions=4)
    yield s


def data_dir() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_dir() / "sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def landed(request) -> str:
    """The sf0.01 tables, and the small copy with NULLs, repeated rows and repeated keys when present."""
    folder = data_dir() / request.param
    if not folder.exists():
        pytest.skip(f"{folder} is not present")
    return str(folder)
