import os
import tempfile

import pytest

from ripple.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", 4, extra={
        "spark.checkpoint.dir": scratch + "/checkpoints",
        "spark.sql.warehouse.dir": scratch + "/warehouse",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
