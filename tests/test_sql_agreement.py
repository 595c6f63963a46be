"""Check that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from tastemap.plans import (
    catalogue,
    deliveries,
    features,
    graph,
    like_prediction,
    next_movie,
    questionnaires,
    ratings,
    sequences,
    text,
    vectors,
)
from tests.comparison import assert_matches_sql, discover_sql_queries

SQL = discover_sql_queries(
    catalogue,
    deliveries,
    features,
    graph,
    like_prediction,
    next_movie,
    questionnaires,
    ratings,
    sequences,
    text,
    vectors,
)
QUERIES = {"small_dir": SQL, "odd_dir": SQL, "empty_dir": SQL}


@pytest.mark.parametrize("query", SQL)
@pytest.mark.parametrize("folder", QUERIES)
def test_query_matches_reference_sql(request, result_of, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(result_of(query, data_dir), SQL[query], data_dir)
