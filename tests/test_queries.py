"""Test every catalog query on empty tables and against its equivalent SQL, where available."""

import pytest

from tests.comparison import assert_matches_sql, equivalent_sql
from tripmill.queries.catalog import all_queries

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.mark.parametrize("tables", ["small_tables", "awkward", "empty_tables"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_equivalent_sql(spark, request, name, tables):
    query = QUERIES[name]
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), equivalent_sql(query), data_dir)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_runs_on_empty_tables(spark, empty_tables, name):
    expected_rows = 24 if name == "sampled_hourly_estimate" else 0
    assert len(QUERIES[name](spark, empty_tables).collect()) == expected_rows
