"""Corpus fixtures shared by all operator tests."""

import pytest

from starmart.session import session_settings
from tests.conftest import LARGE_DATA_SETTINGS
from tests.llm.corpora import edge_case_rows, write_corpus

# Force runs of equal rows to span Arrow batch boundaries.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), edge_case_rows())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["small", "odd_corpus", "empty_corpus"])
def corpus(request, spark):
    """Yield a corpus path. The edge-case corpus uses large-data settings and small Arrow batches."""
    is_edge_case = request.param == "odd_corpus"
    with session_settings(
        spark, LARGE_DATA_SETTINGS | SMALL_BATCHES if is_edge_case else {}
    ):
        yield request.getfixturevalue(request.param)
