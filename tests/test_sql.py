"""Test every query that has a SQL equivalent against DuckDB."""

from importlib import import_module

import pytest

from tests.support.compare import assert_rows_equal, build_sql_test_cases

PACKAGES = [
    *(
        f"plans.{name}"
        for name in ("crawl", "reviews", "text", "recommend", "catalog", "search")
    ),
    "streaming",
]
SQL_TEST_CASES = [
    case
    for package in PACKAGES
    for case in build_sql_test_cases(
        import_module(f"maltlens.{package}.queries"),
        import_module(f"maltlens.{package}.sql"),
    )
]


@pytest.fixture(scope="module", autouse=True)
def run_ahead(dataset, selected):
    dataset.run_ahead(selected("query"))


@pytest.mark.parametrize("query, statement", SQL_TEST_CASES)
def test_query_matches_sql(dataset, query, statement):
    expected = dataset.sql(statement)
    assert expected
    assert_rows_equal(dataset.run(query), expected)
