"""Compare the corpus queries that can be expressed in SQL with their reference SQL, run in DuckDB."""

from __future__ import annotations

import pytest

from hazeline.llm import queries
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query",
    [queries.jaccard_components, queries.substring_dedup],
    ids=lambda q: q.__name__,
)
def test_query_matches_reference_sql(spark, medium_tables, query):
    assert_same_rows(
        query(spark, medium_tables).toArrow(),
        run_sql(queries.sql_definition(query), medium_tables),
    )
