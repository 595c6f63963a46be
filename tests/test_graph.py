from collections import Counter

import pytest

from tastemap.operators.columns import create_literal_df
from tastemap.operators.ratings import extract_likes, parse_ratings
from tastemap.operators.sequences import user_sequences
from tastemap.operators.transitions import (
    transition_count_deltas,
    transition_counts,
    with_probabilities,
)
from tastemap.operators.walk_analysis import (
    connected_components,
    expected_visits,
    find_reachable_nodes,
    personalized_pagerank,
)
from tastemap.plans import graph
from tastemap.plans.sequences import USER_SEQUENCES_SQL
from tastemap.sources.tables import SCHEMAS
from tests import brute_force
from tests.comparison import assert_rows_equal, collect_rows, run_sql

LIKES_SCHEMA = "user_id bigint, movie_id bigint, ts bigint"
BRANCHING_EDGES = {(10, 20): 2, (10, 30): 1, (20, 30): 2}

EMPTY_ON_EMPTY_INPUT_QUERIES = [
    graph.walk_starts,
    graph.walk_step,
    graph.random_walks,
    graph.walks_from_every_movie,
    graph.movie_walk_rank,
    graph.transition_components,
]
QUERIES = {
    "small_dir": [graph.walk_starts],
    "medium_dir": EMPTY_ON_EMPTY_INPUT_QUERIES[1:],
    "odd_dir": [graph.walk_step],
    "empty_dir": EMPTY_ON_EMPTY_INPUT_QUERIES,
}


def make_edges_df(spark, edges):
    rows = [(*edge, cnt) for edge, cnt in edges.items()]
    return create_literal_df(spark, "src long, dst long, cnt long", rows)


def test_sequences_are_ordered_by_numeric_timestamp_then_movie_id(spark):
    lines = [
        "1,10,4.0,100",
        "1,20,3.5,200",
        "1,40,3.0,250",
        "1,30,5.0,300",
        "2,10,5.0,100",
    ]
    lines += [
        "2,30,4.0,200",
        "2,20,4.5,200",
        "3,10,4.5,999999999",
        "3,30,4.5,1000000000",
    ]
    lines += ["4,20,4.0,100", "5,10,2.5,100"]
    raw_df = create_literal_df(
        spark, SCHEMAS["ratings"], [line.split(",") for line in lines]
    )
    likes_df = extract_likes(parse_ratings(raw_df))
    assert_rows_equal(
        user_sequences(likes_df),
        [(1, 3, [10, 20, 30]), (2, 3, [10, 20, 30]), (3, 2, [10, 30]), (4, 1, [20])],
    )
    assert_rows_equal(
        with_probabilities(transition_counts(likes_df)),
        [(10, 20, 2, 2 / 3), (10, 30, 1, 1 / 3), (20, 30, 2, 1.0)],
    )


def test_string_timestamps_sort_lexicographically(spark):
    rows = [(3, 10, "999999999"), (3, 30, "1000000000")]
    likes_df = create_literal_df(spark, "user_id long, movie_id long, ts string", rows)
    assert_rows_equal(user_sequences(likes_df), [(3, 2, [30, 10])])


def test_late_arriving_like_updates_only_adjacent_transitions(spark):
    old_likes = [(1, 5, 1), (1, 10, 2), (1, 30, 4), (1, 40, 5), (2, 10, 1)]
    history_df = create_literal_df(spark, LIKES_SCHEMA, old_likes)
    deltas_df = transition_count_deltas(
        history_df, create_literal_df(spark, LIKES_SCHEMA, [(1, 20, 3), (3, 10, 1)])
    )
    assert_rows_equal(deltas_df, [(10, 30, -1), (10, 20, 1), (20, 30, 1)])


def test_walk_starts_are_proportional_to_weighted_out_degree(result_of, small_dir):
    starts = dict(collect_rows(result_of(graph.walk_starts, small_dir)))
    out_degrees = brute_force.weighted_out_degrees(brute_force.load_edges(small_dir))
    expected = {
        movie: 20_000 * cnt / out_degrees.total() for movie, cnt in out_degrees.items()
    }
    assert sorted(starts) == list(range(20_000))
    brute_force.assert_plausible_counts(Counter(starts.values()), expected)


def test_random_walks_follow_edge_weights(result_of, medium_dir):
    paths = [
        path for _, path in collect_rows(result_of(graph.random_walks, medium_dir))
    ]
    assert len(paths) == 20_000
    brute_force.assert_weighted_walks(paths, brute_force.load_edges(medium_dir), 10)


def test_five_walks_start_at_every_source_movie(result_of, medium_dir):
    edges = brute_force.load_edges(medium_dir)
    walks = collect_rows(result_of(graph.walks_from_every_movie, medium_dir))
    assert sorted((movie, walk_no, path[0]) for movie, walk_no, path in walks) == [
        (movie, walk_no, movie)
        for movie in sorted(brute_force.weighted_out_degrees(edges))
        for walk_no in range(1, 6)
    ]
    brute_force.assert_weighted_walks([path for *_, path in walks], edges, 10)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_walk_step_starts_from_latest_like_per_user(result_of, request, folder):
    data_dir = request.getfixturevalue(folder)
    steps = collect_rows(result_of(graph.walk_step, data_dir))
    sequences = run_sql(USER_SEQUENCES_SQL, data_dir)
    latest_likes = sorted((user, int(ids.split()[-1])) for user, _, ids in sequences)
    assert sorted(step[:2] for step in steps) == latest_likes
    paths = [[src] if dst is None else [src, dst] for _, src, dst in steps]
    brute_force.assert_weighted_walks(paths, brute_force.load_edges(data_dir), 2)


def test_expected_visits_match_hand_computed_values(spark):
    edges_df = make_edges_df(spark, BRANCHING_EDGES)
    assert_rows_equal(
        expected_visits(edges_df), [(10, 0.6, 0.0), (20, 0.8, 0.0), (30, 1.0, 1.0)]
    )
    assert_rows_equal(
        expected_visits(edges_df, 2), [(10, 0.6, 0.0), (20, 0.8, 0.4), (30, 0.6, 0.6)]
    )


def test_pagerank_is_within_tolerance(result_of, medium_dir):
    expected = brute_force.walk_rank(brute_force.load_edges(medium_dir))
    scores = dict(collect_rows(result_of(graph.movie_walk_rank, medium_dir)))
    assert scores == pytest.approx(expected, rel=0.001, abs=0)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_is_accurate_for_low_weight_slowly_converging_components(spark):
    edges = {
        (1, 2): 10**9,
        (2, 1): 10**9,
        (3, 4): 2,
        (4, 3): 1,
        (5, 6): 9,
        (6, 6): 1,
    } | BRANCHING_EDGES
    scores = dict(collect_rows(personalized_pagerank(make_edges_df(spark, edges))))
    assert scores == pytest.approx(brute_force.walk_rank(edges), rel=0.001, abs=0)


def test_find_reachable_nodes_stops_at_hop_limit(spark):
    edges_df = make_edges_df(spark, {(node, node + 1): 1 for node in range(6)})
    assert_rows_equal(
        find_reachable_nodes(edges_df, 1, 2), [(1, 0, None), (2, 1, 1), (3, 2, 2)]
    )
    assert_rows_equal(find_reachable_nodes(edges_df, 6), [(6, 0, None)])
    assert_rows_equal(find_reachable_nodes(edges_df, 7), [])


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = {
        (node + 1, node) if node % 2 else (node, node + 1): 1 for node in range(400)
    }
    edges |= {(1000, leaf): 1 for leaf in range(-60, -1)} | {(2000, 2000): 3}
    assert_rows_equal(
        connected_components(make_edges_df(spark, edges)), brute_force.components(edges)
    )


def test_transition_components_match_brute_force(result_of, medium_dir):
    expected = brute_force.components(brute_force.load_edges(medium_dir))
    assert_rows_equal(result_of(graph.transition_components, medium_dir), expected)


def test_transition_components_without_broadcast_joins(spark, as_if_large, odd_dir):
    expected = brute_force.components(brute_force.load_edges(odd_dir))
    assert_rows_equal(graph.transition_components(spark, odd_dir), expected)


@pytest.mark.parametrize("query", EMPTY_ON_EMPTY_INPUT_QUERIES)
def test_empty_graph_returns_no_rows(result_of, empty_dir, query):
    assert_rows_equal(result_of(query, empty_dir), [])
