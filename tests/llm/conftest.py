import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS, clashing=True)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture
def odd_docs(spark, odd_corpus):
    return spark.read.parquet(f"{odd_corpus}/documents.parquet")


@pytest.fixture
def no_broadcasts(with_settings):
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
