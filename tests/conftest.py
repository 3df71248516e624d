import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    from grantloom.session import build_session

    session = build_session("local[4]", shuffle_partitions=8,
                            conf={"spark.driver.memory": "4g",
                                  "spark.checkpoint.dir": tempfile.mkdtemp(prefix="grantloom-test-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    odd = data_root() / "odd"
    if not odd.exists():
        odd = data_root().parent / "odd"
    if not odd.exists():
        pytest.skip("no odd-rows table folder next to the test data")
    return str(odd)


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="grantloom-case-")
