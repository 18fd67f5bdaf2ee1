import pytest

from tests.llm.corpus import create_documents_df, edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(create_documents_df(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
