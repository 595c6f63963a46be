"""Check that order-dependent queries return the same results on the large-table code paths."""

import pytest

from tastemap.plans import graph, like_prediction, next_movie, questionnaires, sequences
from tests.comparison import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    discover_sql_queries,
)

SQL = discover_sql_queries(
    graph, like_prediction, next_movie, questionnaires, sequences
)
QUERIES = {"odd_dir": SQL}
SETTINGS = LARGE_INPUT_SETTINGS


@pytest.mark.parametrize("query", SQL)
def test_splitting_skewed_groups_preserves_results(result_of, odd_dir, query):
    assert_matches_sql(result_of(query, odd_dir), SQL[query], odd_dir)
