import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def messy(spark):
    """Edge-case documents with duplicate rows, null IDs and conflicting column names."""
    return corpora.create_dirty_documents_df(spark)


@pytest.fixture(scope="session")
def no_documents(spark):
    return corpora.create_documents_df(spark, {})
