"""Compare each named query that has a SQL definition with the result of running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from hazeline.plans.catalog import get_all_queries, get_sql_definition
from tests.support import assert_same_rows, run_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("inputs", ["small_tables", "odd_tables"])
def test_query_matches_sql_definition(name, tables, result):
    expected = run_sql(get_sql_definition(QUERIES[name]), tables)
    assert expected.num_rows > 0
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("inputs", ["empty_tables"])
def test_empty_input_returns_no_rows(result):
    assert result.num_rows == 0


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
