import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from studyflow.session import build_session

    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(Path(data_root) / "odd")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(Path(data_root) / "sf0.001")
