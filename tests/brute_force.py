"""In-memory reference implementations for results that cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

from tastemap.plans.graph import TRANSITION_COUNTS_SQL
from tests.comparison import run_sql

Edges = dict[tuple[int, int], int]


def load_edges(data_dir: str) -> Edges:
    return {
        (src, dst): cnt for src, dst, cnt in run_sql(TRANSITION_COUNTS_SQL, data_dir)
    }


def weighted_out_degrees(edges: Edges) -> Counter:
    out_degrees = Counter()
    for (src, _), cnt in edges.items():
        out_degrees[src] += cnt
    return out_degrees


def assert_plausible_counts(actual: Mapping, expected: Mapping) -> None:
    """Assert that counts are within six standard deviations and no impossible outcome occurs."""
    assert set(actual) <= set(expected)
    for outcome, mean in expected.items():
        assert abs(actual.get(outcome, 0) - mean) <= 6 * math.sqrt(mean) + 6


def assert_weighted_walks(
    paths: Sequence[list[int]], edges: Edges, walk_length: int
) -> None:
    """Assert that each step follows the edge weights and walks end early only at sink nodes."""
    out_degrees = weighted_out_degrees(edges)
    assert all(
        len(path) == walk_length or path[-1] not in out_degrees for path in paths
    )
    for step in range(1, walk_length):
        transitions = Counter(
            (path[step - 1], path[step]) for path in paths if len(path) > step
        )
        visits = weighted_out_degrees(transitions)
        expected = {
            edge: visits[edge[0]] * cnt / out_degrees[edge[0]]
            for edge, cnt in edges.items()
        }
        assert_plausible_counts(transitions, expected)


def walk_rank(edges: Edges, restart_prob: float = 0.15) -> dict[int, float]:
    nodes = sorted({node for edge in edges for node in edge})
    node_index = {node: index for index, node in enumerate(nodes)}
    out_degrees = weighted_out_degrees(edges)
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for (src, dst), cnt in edges.items():
        transition_matrix[node_index[src], node_index[dst]] = (
            (1 - restart_prob) * cnt / out_degrees[src]
        )
    restart_distribution = (
        np.array([out_degrees[node] for node in nodes]) / out_degrees.total()
    )
    transition_matrix += np.outer(
        1 - transition_matrix.sum(axis=1), restart_distribution
    )
    return dict(
        zip(
            nodes, restart_distribution @ np.linalg.matrix_power(transition_matrix, 512)
        )
    )


def components(edges: Edges) -> list[tuple[int, int, int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    rows, unvisited = [], set(adjacency)
    while unvisited:
        component = frontier = {min(unvisited)}
        while frontier:
            frontier = set().union(*(adjacency[node] for node in frontier)) - component
            component = component | frontier
        rows += [(node, min(component), len(component)) for node in component]
        unvisited -= component
    return rows


def auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores, is_positive = np.array(scores), np.array(labels, bool)
    negatives = np.sort(scores[~is_positive])
    negatives_below = (
        sum(
            negatives.searchsorted(scores[is_positive], side)
            for side in ("left", "right")
        )
        / 2
    )
    return negatives_below.mean() / len(negatives)


def log_loss(probabilities: Sequence[float], labels: Sequence[int]) -> float:
    likelihoods = np.where(
        np.array(labels) == 1, probabilities, 1 - np.array(probabilities)
    )
    return -np.log(likelihoods).mean()


def min_log_loss(features: np.ndarray, labels: Sequence[int]) -> float:
    """Fit a multinomial model with intercepts by damped Newton steps and return its mean log loss."""
    design = np.c_[np.ones(len(features)), features]
    targets = np.array(labels)[:, None] == np.unique(labels)
    num_classes = targets.shape[1]

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design @ weights.T
        log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        return -log_probs[targets].mean(), np.exp(log_probs)

    weights = np.zeros((num_classes, design.shape[1]))
    for _ in range(40):
        loss, probs = evaluate(weights)
        covariance = probs[:, :, None] * (np.eye(num_classes) - probs[:, None, :])
        hessian = np.block(
            [
                [design.T * covariance[:, a, b] @ design for b in range(num_classes)]
                for a in range(num_classes)
            ]
        )
        gradient = (probs - targets).T @ design
        step = np.linalg.solve(hessian + 1e-7 * np.eye(len(hessian)), gradient.ravel())
        step = step.reshape(weights.shape)
        while evaluate(weights - step)[0] > loss + 1e-12:
            step /= 2
        weights -= step
    return evaluate(weights)[0]


def one_hot_encode(values: Sequence) -> np.ndarray:
    return (np.array(values)[:, None] == np.unique(values)).astype(float)


def l2_normalize(vectors: Sequence) -> np.ndarray:
    matrix = np.array(vectors, float)
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def nearest_neighbours(
    queries: Mapping[int, Sequence],
    items: Mapping[int, Sequence],
    k: int,
    excluded: Mapping[int, set[int]],
) -> dict[int, list[int]]:
    """Return each query's top `k` items by cosine similarity, skipping its excluded items."""
    ids = np.array(list(items))
    matrix = l2_normalize(list(items.values()))
    neighbours = {}
    for query, vector in queries.items():
        similarities = (matrix * l2_normalize(vector)).sum(axis=1).round(12)
        ranked = ids[np.lexsort((ids, -similarities))]
        neighbours[query] = ranked[~np.isin(ranked, list(excluded.get(query, ())))][
            :k
        ].tolist()
    return neighbours


def nearest_neighbours_excluding_self(
    items: Mapping[int, Sequence], k: int
) -> dict[int, list[int]]:
    return nearest_neighbours(items, items, k, {item: {item} for item in items})


def recall(
    retrieved: Mapping[int, list[int]], ground_truth: Mapping[int, list[int]]
) -> float:
    """Return the fraction of true neighbours retrieved. Neighbour counts must match per query."""
    assert {query: len(set(ids)) for query, ids in retrieved.items()} == {
        query: len(ids) for query, ids in ground_truth.items()
    }
    hits = sum(
        len(set(retrieved[query]) & set(ids)) for query, ids in ground_truth.items()
    )
    return hits / sum(map(len, ground_truth.values()))


def cosine_margin(vectors: Mapping[int, Sequence], edges: Edges) -> float:
    """Return the mean cosine similarity of consecutively liked movies minus that of all pairs."""
    normalized = dict(zip(vectors, l2_normalize(list(vectors.values()))))
    valid_edges = {
        (a, b): cnt
        for (a, b), cnt in edges.items()
        if a != b and a in normalized and b in normalized
    }
    edge_similarity = np.average(
        [normalized[a] @ normalized[b] for a, b in valid_edges],
        weights=[*valid_edges.values()],
    )
    vector_sum = sum(normalized.values())
    count = len(normalized)
    return edge_similarity - (vector_sum @ vector_sum - count) / (count * (count - 1))
