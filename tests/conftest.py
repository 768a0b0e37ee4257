import os
from pathlib import Path

import pytest

from careerlake.session import local_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_inputs

SAMPLE_DATASETS = os.environ.get("TEST_DATASETS", "sf0.01").split(",")


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(params=SAMPLE_DATASETS)
def sample(request, data_root) -> str:
    """Return the directory of each realistic sample dataset."""
    return str(data_root / request.param)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=0)
    )


@pytest.fixture(params=[*SAMPLE_DATASETS, "awkward"])
def dataset(request, data_root, awkward) -> str:
    """Return each sample dataset directory, plus one with ties, extreme values and duplicates."""
    return awkward if request.param == "awkward" else str(data_root / request.param)
