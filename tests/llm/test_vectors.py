import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.llm import queries
from tastemap.llm.embedding_duplicates import Panel, embedding_components
from tastemap.llm.pivot_search import PivotIndex, quantize
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import connected_component_ids, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
INT_VECTORS_SCHEMA = "id long, vector array<int>"


def make_clustered_vectors(num_vectors: int, dim: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(8, dim))[rng.integers(8, size=num_vectors)]
    return centroids + noise * rng.normal(size=(num_vectors, dim))


def brute_force_components(rows: list[tuple], threshold: float) -> list[tuple]:
    def normalize_embedding(row: tuple) -> np.ndarray | None:
        if None in row or None in row[1] or not 0 < math.hypot(*row[1]) < math.inf:
            return None
        return np.array(row[1]) / math.hypot(*row[1])

    valid_vectors = [
        (i, vector)
        for i, vector in enumerate(map(normalize_embedding, rows))
        if vector is not None
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(valid_vectors, 2)
        if rows[a][2] == rows[b][2]
        and len(left) == len(right)
        and left @ right >= threshold
    ]
    ids = [row[0] for row in rows]
    component_ids = connected_component_ids(ids, [(ids[a], ids[b]) for a, b in edges])
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    return [
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in zip(ids, degrees)
    ]


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    top_k = []
    for query_id in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], v))
            for n, v in vectors.items()
        }
        ranked_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        top_k += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return top_k


@pytest.mark.parametrize("threshold", [0.93, 0.2])
def test_early_stopping_finds_all_similar_pairs(threshold):
    vectors = make_clustered_vectors(500, 30, noise=0.3)
    panel = Panel.of(vectors, np.linalg.svd(vectors[:, :20], full_matrices=False).Vh.T)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.array_equal(
        panel.links_to(panel, threshold),
        np.nonzero(normalized @ normalized.T >= threshold),
    )


def test_cosine_similarity_threshold_is_inclusive():
    rotation = np.array([[0.28, -0.96], [0.96, 0.28]])
    left, right = (
        Panel.of(np.array([vector]), rotation) for vector in ([3.0, 4.0], [1.0, 0.0])
    )
    assert len(left.links_to(right, 0.6)[0]) == 1
    assert len(left.links_to(right, math.nextafter(0.6, 1))[0]) == 0


@pytest.mark.parametrize(
    "block_values", [1 << 18, 600], ids=["one block", "many blocks"]
)
def test_edge_counts_and_components_match_brute_force(spark, block_values):
    vectors = make_clustered_vectors(900, 12, noise=0.35).tolist()
    rows = [(n, vector, min(n % 6, 1)) for n, vector in enumerate(vectors)]
    base_vector = vectors[1]
    edge_cases = [
        None,
        [],
        [0.0] * 12,
        [math.nan] * 12,
        [math.inf] * 12,
        [None, *base_vector[1:]],
        base_vector[:3],
    ]
    edge_cases += [base_vector] * 20 + [
        [x * scale for x in base_vector] for scale in (1e200, 1e-200, -1)
    ]
    rows += [(1000 + n, vector, 1) for n, vector in enumerate(edge_cases * 2)]
    rows += [
        (-1, base_vector, None),
        (-2, base_vector, None),
        (None, base_vector, 1),
        rows[7],
        (8, vectors[9], 1),
    ]
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, rows).withColumn("point", F.lit(0))
    components_df = embedding_components(embeddings_df, 0.93, block_values=block_values)
    assert_rows_equal(components_df, brute_force_components(rows, 0.93))


@pytest.mark.parametrize(
    ("scale", "ring_values"), [(3, 1 << 19), (10**8, 400)], ids=["ties", "rings"]
)
def test_search_matches_brute_force(spark, scale, ring_values):
    vectors = dict(
        enumerate(
            np.floor(make_clustered_vectors(1500, 6, noise=0.2) * scale)
            .astype(int)
            .tolist()
        )
    )
    vectors |= dict.fromkeys(range(2000, 2500), vectors[0]) | {
        3000: [],
        3025: [5],
        3050: [0] * 6,
    }
    edge_cases = [
        (None, vectors[0]),
        (4000, None),
        (4025, [1, None]),
        (25, vectors[25]),
    ]
    vectors_df = table(
        spark, INT_VECTORS_SCHEMA, [*vectors.items(), *edge_cases]
    ).withColumn("pivot", F.lit(0))
    top_k_df = PivotIndex.build(vectors_df, 7, ring_values).search(
        vectors_df.filter("id % 25 = 0")
    )
    assert_rows_equal(
        top_k_df, brute_force_top_k(vectors, [n for n in vectors if n % 25 == 0], 7)
    )


def test_search_prunes_distant_rings(spark):
    angles = np.linspace(0, 2 * math.pi, 4000, endpoint=False)
    circle_points = (
        (1000 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(int).tolist()
    )
    vectors_df = table(spark, INT_VECTORS_SCHEMA, enumerate(circle_points))
    index = PivotIndex.build(vectors_df, 5, ring_values=200)
    query_df = vectors_df.filter("id = 0").selectExpr(
        "*", "0L AS version", "990000L AS floor"
    )
    assert 0 < index._ring_visits(query_df).count() < index.rings.count() / 3


def test_search_returns_all_candidates_when_fewer_than_k_even_with_negative_scores(
    spark,
):
    rows = [
        (0, [0.5, -0.01]),
        (1, [-1.0, 0.0]),
        (2, [math.nan, 0.0]),
        (3, [-math.inf, 1e30]),
    ]
    vectors_df = table(spark, "id long, vector array<float>", rows)
    vectors_df = vectors_df.withColumn("vector", quantize(F.col("vector"), 64))
    assert_rows_equal(
        PivotIndex.build(vectors_df, 20).search(vectors_df),
        [(0, 1, 1, -2048), (1, 1, 0, -2048)],
    )


def test_search_query_matches_reference_sql(spark, small_dir):
    top_k_df = queries.top_inner_products(spark, small_dir)
    assert_matches_sql(top_k_df, queries.TOP_INNER_PRODUCTS_SQL, small_dir)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        embedding_components(table(spark, EMBEDDINGS_SCHEMA, []), 0.9), []
    )
    empty_df = table(spark, INT_VECTORS_SCHEMA, [])
    assert_rows_equal(PivotIndex.build(empty_df, 3).search(empty_df), [])
