import os
import tempfile

import pytest

from touchcredit.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("touchcredit-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.checkpoint.dir": tempfile.mkdtemp(prefix="touchcredit-test-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")
