import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    from ledgerlark.session import build_session
    session = build_session(
        "ledgerlark-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4",
              "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp"),
              "spark.sql.streaming.stopTimeout": "30s"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_root() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
