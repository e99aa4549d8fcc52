"""Tests that each query with DuckDB reference SQL returns exactly the same rows as that SQL."""

import pytest

from tests.support import assert_matches_sql
from tickerloom.queries.catalog import all_queries, sql_of

EXACT_QUERIES = {name: query for name, query in all_queries().items() if sql_of(query)}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, request, name, tables):
    query = EXACT_QUERIES[name]
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), data_dir, sql_of(query))
