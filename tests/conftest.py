from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
HERE = os.path.dirname(os.path.abspath(__file__))
if HERE not in sys.path:
    sys.path.insert(0, HERE)

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from tidewell.session import build_session
    checkpoint = tempfile.mkdtemp(prefix="tidewell-test-")
    session = build_session("local[4]", app_name="tidewell-tests", shuffle_partitions=8,
                            checkpoint_dir=checkpoint)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck_small(sf_small):
    from oracle import duck_connection
    return duck_connection(sf_small)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    from oracle import duck_connection
    return duck_connection(odd_dir)
