"""Test that every query with a SQL equivalent returns exactly the same results as that SQL."""

from spanloom.catalog import QUERIES
from spanloom.equivalent_sql import equivalent_sql
from tests.support.answers import parametrize_queries
from tests.support.comparison import assert_matches_sql


@parametrize_queries(
    *(name for name, query in QUERIES.items() if equivalent_sql(query))
)
def test_query_matches_equivalent_sql(answer):
    assert_matches_sql(answer)
