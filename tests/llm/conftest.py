import pytest

from tests.llm.corpus import write_corpus


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory):
    """Folder with small documents, benchmark and pages tables that hold odd rows."""
    return write_corpus(spark, str(tmp_path_factory.mktemp("corpus")))


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, str(tmp_path_factory.mktemp("empty")), rows=False)
