import pytest

from tallymill.sources.scratch import materialize
from tests.llm import corpora


@pytest.fixture(scope="session")
def texts():
    return corpora.make_mixed_corpus()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Return the mixed corpus with nulls in every column, duplicates and column name conflicts."""
    return materialize(corpora.make_dirty_docs_df(spark, texts), "test-documents")


@pytest.fixture(scope="session")
def no_docs(docs):
    return materialize(docs.limit(0), "test-documents")
