import pytest

from tests.support import assert_same_rows, run_sql
from threadloom.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.top_matches: queries_sql.TOP_INNER_PRODUCTS,
    queries.repeated_lines: queries_sql.LINES_LOST_TO_EARLIER_DOCUMENTS,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_COMPONENTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(SQL_BY_QUERY[query], data_dir, ["documents", "embeddings"])
    assert_same_rows(query(spark, data_dir).toArrow(), expected)
