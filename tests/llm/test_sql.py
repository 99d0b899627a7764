import pytest

from maltlens.llm import queries, sql
from tests.support.compare import assert_rows_equal, build_sql_test_cases


@pytest.mark.parametrize(("query", "statement"), build_sql_test_cases(queries, sql))
def test_query_matches_reference_sql(sample, corpus_sql, query, statement):
    assert_rows_equal(sample.run(query), corpus_sql(statement))
