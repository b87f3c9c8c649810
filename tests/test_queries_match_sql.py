"""Test built-in jobs against their DuckDB reference SQL."""

import pytest

from marginbook.queries.catalog import get_all_queries
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if query.sql
}

pytestmark = pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL
)


def test_matches_sql_on_sample_data(spark, sample_data, query):
    data_dir = str(sample_data / "sf0.01")
    assert_matches_sql(query.run(spark, data_dir), data_dir, query.sql)


@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_case_data_with_hot_keys(spark, awkward_dir, query):
    assert_matches_sql(query.run(spark, awkward_dir), awkward_dir, query.sql)


def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query.run(spark, empty_dir), empty_dir, query.sql)
