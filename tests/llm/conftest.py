"""Edge-case and empty document fixtures that every operator must handle."""

import pytest

from martwright.sources.storage import materialize
from tests.llm.support import make_edge_case_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize(make_edge_case_documents(spark), "odd-documents")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return materialize(odd_docs.limit(0), "no-documents")
