import random
from collections import Counter

import numpy as np
import pytest
from tastemap.operators.columns import create_literal_df
from tastemap.plans import deliveries
from tastemap.plans.sequences import SEQUENCE_TEXT_ROUND_TRIP_SQL
from tastemap.plans.sql import LIKES_CTE
from tastemap.streaming.vectors import MovieVectors
from tests import brute_force
from tests.comparison import assert_rows_equal, run_sql


def query_likes(data_dir: str) -> list[tuple[int, int]]:
    return run_sql(f"WITH {LIKES_CTE} SELECT user_id, movie_id FROM likes", data_dir)


def count_frequent_movies(movies) -> dict[int, int]:
    return {movie: count for movie, count in Counter(movies).items() if count >= 5}


def assert_vectors_reflect_transitions(vectors: dict, data_dir: str) -> None:
    matrix = np.array(list(vectors.values()))
    assert (
        matrix.shape[1] == 10 and np.isfinite(matrix).all() and matrix.any(axis=1).all()
    )
    assert brute_force.cosine_margin(vectors, brute_force.load_edges(data_dir)) > 0.3


def test_refresh_adds_movies_and_keeps_existing_embeddings_stable(
    spark, medium_dir, tmp_path
):
    rows = deliveries.embedding_refresh(spark, medium_dir, str(tmp_path)).collect()
    liked_before = [movie for _, movie in query_likes(medium_dir)]
    records = run_sql(deliveries.RATING_CSV_INGEST_SQL, medium_dir)
    liked_after = liked_before + [
        movie for _, _, movie, rating, _ in records if rating >= 3.5
    ]
    assert {row.movie_id: row.like_count for row in rows} == count_frequent_movies(
        liked_after
    )
    assert {row.movie_id for row in rows if row.status != "added"} == set(
        count_frequent_movies(liked_before)
    )
    assert len(count_frequent_movies(liked_after)) > len(
        count_frequent_movies(liked_before)
    )
    assert (
        np.mean([row.cosine_to_old for row in rows if row.status == "updated"]) > 0.95
    )
    assert {row.cosine_to_old for row in rows if row.status == "unchanged"} == {1.0}
    assert_vectors_reflect_transitions(
        {row.movie_id: row.embedding for row in rows}, medium_dir
    )

    rerun_df = deliveries.embedding_refresh(spark, medium_dir, str(tmp_path))
    assert_rows_equal(rerun_df, [tuple(row) for row in rows])


def test_refresh_embeds_single_likes_and_new_components_after_empty_first_batch(
    spark, tmp_path
):
    rng = random.Random(5)
    vector_store = MovieVectors(spark, str(tmp_path))

    def add_likes(likes: list[tuple]) -> None:
        schema = "user_id long, movie_id long, ts long, rating double"
        vector_store.add(
            create_literal_df(spark, schema, [(*like, 5.0) for like in likes])
        )

    def make_group_likes(group: int) -> list[tuple]:
        users = range(1000 * group, 1000 * group + 500)
        return [
            (user, 100 * group + rng.randrange(10), ts)
            for user in users
            for ts in range(10)
        ]

    add_likes([])
    add_likes(make_group_likes(0) + make_group_likes(1))
    add_likes([(user, 150, 20) for user in range(1000, 1050)] + make_group_likes(2))
    vectors = {row.movie_id: row.embedding for row in vector_store.read().collect()}
    assert len(vectors) == 31
    for movie, neighbours in brute_force.nearest_neighbours_excluding_self(
        vectors, 5
    ).items():
        assert {neighbour // 100 for neighbour in neighbours} == {movie // 100}
