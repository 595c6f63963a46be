import numpy as np
import pytest

from tastemap.operators import genre_neighbours
from tastemap.operators.columns import create_literal_df
from tastemap.operators.genre_neighbours import similar_by_genre
from tastemap.plans.catalogue import SIMILAR_MOVIES_BY_GENRE_SQL
from tests.comparison import collect_rows


@pytest.fixture
def count_pairs(spark, monkeypatch):
    """Return a helper that patches a module's tile scorer to count query-candidate pairs."""

    def patch_scorer(module, scorer_name: str):
        pair_count = spark.sparkContext.accumulator(0)
        scorer = getattr(module, scorer_name)

        def count_and_score(queries, candidates):
            pair_count.add(len(queries) * len(candidates))
            return scorer(queries, candidates)

        monkeypatch.setattr(module, scorer_name, count_and_score)
        return pair_count

    return patch_scorer


def make_vectors_df(spark, vectors: dict):
    return create_literal_df(
        spark, "id long, vector array<double>", list(vectors.items())
    )


def make_random_vectors(count: int, dim: int, seed: int) -> dict:
    return dict(
        enumerate(np.random.default_rng(seed).normal(size=(count, dim)).tolist())
    )


def test_large_genre_sets_are_scored_only_against_overlapping_sets(spark, count_pairs):
    pair_count = count_pairs(genre_neighbours, "_score_sets")
    movies = [
        (0, "a|b|c|d|e|f|g|h|i"),
        (1, "i"),
        *((n, f"only {n}") for n in range(2, 200)),
    ]
    neighbours_df = similar_by_genre(
        create_literal_df(spark, "movie_id long, genres string", movies)
    )
    assert sorted(collect_rows(neighbours_df)) == [(0, 1, 1, 1 / 3), (1, 1, 0, 1 / 3)]
    assert pair_count.value < 20
