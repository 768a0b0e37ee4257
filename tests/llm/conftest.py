import pytest

from tests.llm.support import write_corpus


@pytest.fixture(scope="session")
def no_corpus(tmp_path_factory) -> str:
    """Return a directory in which every corpus table is empty."""
    return write_corpus(tmp_path_factory.mktemp("no-corpus"))
