"""Exact top-k inner product search using a pivot-distance index (Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. Each pivot's vectors are
sorted by distance and partitioned into rings of bounded size, and each ring into thin annuli. By
the triangle inequality, a query is at least `gap` away from an annulus, where `gap` is how far its
own distance to the pivot lies outside the annulus's radii. Scores in the annulus are thus at most

    (|query|^2 + max |vector|^2 - gap^2) / 2.

A query first searches its home ring, the one containing its own key, to get a lower bound on its
k-th score. It then prunes the rings whose upper bound is below that, and scans each remaining ring
from the nearest annulus outwards until the upper bound falls below its k-th score. The choice of
pivots never affects the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tastemap.functions.draws import DEFAULT_SEED, random_int_below, random_bits
from tastemap.llm.arrays import vectors_to_matrix
from tastemap.operators.groups import (
    clear_output_partitioning,
    lookup_join,
    top_k_per_group,
)
from tastemap.operators.ordered import with_window_columns
from tastemap.scratch import materialize, materialize_with_metrics

# Pivots are sampled from the vectors. This caps their total number of components.
_MAX_PIVOT_VALUES = 1 << 20
_CELLS_PER_PRODUCT = 1 << 21
_ANNULUS_ROWS = 256
_QUERIES_PER_TASK = 2048
_SENTINEL_SCORE = -(2**63) + 1
# Bounds are computed in doubles, so they are widened by this fraction of the squared norms.
_ROUNDING_TOLERANCE = 1e-6


def quantize(vector: Column, scale: float) -> Column:
    """Return `floor(scale * x)` for each component, or null where it is not a valid int32."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(
            (scaled >= -(2.0**31)) & (scaled < 2.0**31), F.floor(scaled).cast("int")
        )

    return F.transform(vector, quantize_component)


@dataclass(frozen=True)
class PivotIndex:
    """A pivot-distance index: `entries` holds the keyed vectors, `rings` one summary row per ring."""

    pivots: np.ndarray
    entries: DataFrame
    rings: DataFrame
    k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        ring_values: int = 1 << 19,
        seed: int = DEFAULT_SEED,
    ) -> "PivotIndex":
        """Build a top-`k` search index from an `(id, vector)` DataFrame of integer vectors.

        A row is dropped if its id, its vector or a component is null, or if its squared norm
        overflows 64 bits. Rows are deduplicated, and shorter vectors are zero-padded. Among
        identical vectors only the `k + 1` smallest ids can ever be returned, so the others are not
        stored. Each ring holds about `ring_values` vector components in total.
        """
        indexed_vectors, (row_count, dim) = materialize_with_metrics(
            top_k_per_group(_filter_valid_vectors(vectors), ["vector"], ["id"], k + 1),
            F.count("*"),
            F.greatest(F.max(F.size("vector")), F.lit(1)),
        )
        num_pivots = min(math.isqrt(row_count) // 8, _MAX_PIVOT_VALUES // dim) + 1
        sample = (
            indexed_vectors.orderBy(random_bits(seed, "id")).limit(num_pivots).toArrow()
        )
        pivots = vectors_to_matrix(sample["vector"]) if row_count else np.zeros((1, 1))

        def assign_nearest_pivot(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, sq_norms, distances in _with_pivot_distances(batches, pivots):
                key = {
                    "pivot": distances.argmin(axis=1),
                    "radius": distances.min(axis=1),
                }
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "vector": batch["vector"],
                        "square": sq_norms,
                        **key,
                    }
                )

        schema = "id long, vector array<int>, square double, pivot long, radius double"
        with_keys = materialize(
            indexed_vectors.mapInArrow(assign_nearest_pivot, schema)
        )
        ranked = with_window_columns(
            with_keys,
            ["pivot"],
            [F.col("radius")],
            running={"n": F.lit(1)},
            row_count=row_count,
        )
        ring = F.floor((F.col("n") - 1) * dim / ring_values)
        entries = materialize(ranked.withColumn("ring", ring).drop("n"))
        rings = entries.groupBy("pivot", "ring").agg(
            F.min("radius").alias("inner"),
            F.max("radius").alias("outer"),
            F.max("square").alias("largest_square"),
        )
        ring_window = Window.partitionBy("pivot").orderBy("ring")
        next_inner = F.lead("inner", default=math.inf).over(ring_window)
        return cls(
            pivots, entries, materialize(rings.withColumn("next_inner", next_inner)), k
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return `query_id`, 1-based `rank`, `id` and `score` for `(id, vector)` queries.

        Each query gets up to `k` vectors with the highest inner product, excluding any with its
        own id. Ties are broken by the smaller id. Queries are validated and deduplicated like
        indexed rows, and queries with the same id share one result list.
        """
        queries = materialize(
            _filter_valid_vectors(queries).withColumn("version", F.xxhash64("vector"))
        )
        home_visits = self._ring_visits(
            queries.withColumn("floor", F.lit(_SENTINEL_SCORE)), home_only=True
        )
        home_matches = materialize(self._scan(home_visits.filter("is_home"), queries))

        lower_bounds = home_matches.groupBy(
            F.col("query_id").alias("id"), "version"
        ).agg(F.when(F.count("*") == self.k, F.min("score")).alias("floor"))
        bounded_queries = queries.join(lower_bounds, ["id", "version"], "left").fillna(
            {"floor": _SENTINEL_SCORE}
        )
        other_matches = self._scan(
            self._ring_visits(bounded_queries).filter(~F.col("is_home")), queries
        )

        order = [F.desc("score"), "id"]
        top_k = top_k_per_group(
            home_matches.union(other_matches), ["query_id"], order, self.k, "rank"
        )
        return top_k.select("query_id", "rank", "id", "score")

    def _ring_visits(self, queries: DataFrame, home_only: bool = False) -> DataFrame:
        """Return one narrow row per (query, ring) pair with an upper bound of at least `floor`."""
        pivots, outer_radii, max_sq_norms = self.pivots, *np.zeros(
            (2, len(self.pivots))
        )
        pivot_stats = self.rings.groupBy("pivot").agg(
            F.max("outer"), F.max("largest_square")
        )
        for pivot, *maxima in [] if home_only else pivot_stats.collect():
            outer_radii[pivot], max_sq_norms[pivot] = maxima

        def find_candidate_pivots(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, sq_norms, distances in _with_pivot_distances(batches, pivots):
                is_nearest = np.arange(len(pivots)) == distances.argmin(axis=1)[:, None]
                gaps = np.maximum(distances - outer_radii, 0)
                upper_bounds = _score_upper_bound(
                    sq_norms[:, None], max_sq_norms, gaps, distances
                )
                is_candidate = upper_bounds >= batch["floor"].to_numpy()[:, None]
                rows, pivot_ids = np.nonzero(is_nearest if home_only else is_candidate)
                query_columns = {
                    name: batch[name].take(rows) for name in ("id", "version", "floor")
                }
                yield pa.record_batch(
                    query_columns
                    | {
                        "square": sq_norms[rows],
                        "pivot": pivot_ids,
                        "radius": distances[rows, pivot_ids],
                    }
                    | {"is_nearest": is_nearest[rows, pivot_ids]}
                )

        visits = queries.mapInArrow(
            find_candidate_pivots,
            "id long, version long, floor long, square double, pivot long, radius double, "
            "is_nearest boolean",
        )
        radius = F.col("radius")
        inner_radius = F.col("inner")
        gap = F.greatest(radius - F.col("outer"), inner_radius - radius, F.lit(0.0))
        upper_bound = _score_upper_bound(
            F.col("square"), F.col("largest_square"), gap, radius
        )
        in_ring = ((F.col("ring") == 0) | (radius >= inner_radius)) & (
            radius < F.col("next_inner")
        )
        return (
            lookup_join(visits, self.rings, "pivot")
            .filter(upper_bound >= F.col("floor"))
            .withColumn("is_home", F.col("is_nearest") & in_ring)
        )

    def _scan(self, visits: DataFrame, queries: DataFrame) -> DataFrame:
        """Return the top `k` per (query, ring) pair. Hot rings are replicated across tasks."""
        ring_key, k = ["pivot", "ring"], self.k
        visits = materialize(
            visits.select(*ring_key, "id", "version", "radius", "floor")
        )
        task_counts = visits.groupBy(ring_key).agg(
            F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("tasks")
        )
        ring_queries = lookup_join(
            visits.join(queries, ["id", "version"]), task_counts, ring_key
        )
        ring_queries = ring_queries.withColumn(
            "task", random_int_below(F.col("tasks"), 0, "id")
        )
        all_tasks = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))
        ring_entries = lookup_join(self.entries, task_counts, ring_key).withColumn(
            "task", all_tasks
        )

        def group_by_task(df: DataFrame, *columns: str) -> GroupedData:
            task_key = F.struct(*ring_key, "task").alias("ring_task")
            projected = clear_output_partitioning(df).select(
                task_key, "id", "vector", "radius", *columns
            )
            return projected.groupBy("ring_task")

        return (
            group_by_task(ring_queries, "version", "floor")
            .cogroup(group_by_task(ring_entries, "square"))
            .applyInArrow(
                lambda task_queries, entries: _search_ring(task_queries, entries, k),
                "query_id long, version long, id long, score long",
            )
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("id").cast("long"), F.col("vector").cast("array<int>")
    )
    sq_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed_vectors.filter(F.col("id").isNotNull() & (sq_norm < 9.2e18)).distinct()


def _score_upper_bound[T: (np.ndarray, Column)](
    query_sq_norm: T, max_sq_norm: T, gap: T, radius: T
) -> T:
    """Return an upper bound on the score of any vector at least `gap` away from the query."""
    tolerance = _ROUNDING_TOLERANCE * (query_sq_norm + max_sq_norm + radius * radius)
    return (query_sq_norm + max_sq_norm - gap * gap) / 2 + tolerance


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer rows, using doubles when no rounding can occur."""
    dim = min(left.shape[1], right.shape[1])
    left, right = left[:, :dim], right[:, :dim]
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * dim < 2.0**53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def _with_pivot_distances(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of the batches with their vectors' squared norms and distances to each pivot."""
    step = _CELLS_PER_PRODUCT // len(pivots) + 1
    pivot_sq_norms = _squared_norms(pivots)
    for chunk in (
        batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
    ):
        vectors = vectors_to_matrix(chunk["vector"])
        sq_norms = _squared_norms(vectors)
        sq_distances = (
            sq_norms[:, None]
            + pivot_sq_norms
            - 2.0 * _exact_inner_products(vectors, pivots)
        )
        yield chunk, sq_norms, np.sqrt(np.maximum(sq_distances, 0))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors.astype(np.int64) ** 2).sum(axis=1).astype(np.float64)


def _search_ring(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` matches in one ring, ignoring scores below its `floor`."""
    entries = entries.sort_by("radius")
    query_vectors = vectors_to_matrix(queries["vector"])
    vectors = vectors_to_matrix(entries["vector"])
    query_ids, query_radii, lower_bounds = (
        queries[name].to_numpy() for name in ("id", "radius", "floor")
    )
    ids, radii, sq_norms = (
        entries[name].to_numpy() for name in ("id", "radius", "square")
    )

    starts = np.arange(0, len(entries), _ANNULUS_ROWS)
    inner_radii = radii[starts, None]
    outer_radii = np.maximum.reduceat(radii, starts)[:, None]
    gaps = np.maximum(
        np.maximum(query_radii - outer_radii, inner_radii - query_radii), 0
    )
    max_sq_norms = np.maximum.reduceat(sq_norms, starts)[:, None]
    upper_bounds = _score_upper_bound(
        _squared_norms(query_vectors), max_sq_norms, gaps, query_radii
    )

    best_scores = np.full((len(queries), k), _SENTINEL_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    for annuli in np.argsort(-upper_bounds, axis=0):
        thresholds = np.maximum(lower_bounds, best_scores[:, -1])
        is_active = upper_bounds[annuli, np.arange(len(queries))] >= thresholds
        for annulus in np.unique(annuli[is_active]):
            rows = np.flatnonzero(is_active & (annuli == annulus))
            members = slice(starts[annulus], starts[annulus] + _ANNULUS_ROWS)
            scores = _exact_inner_products(query_vectors[rows], vectors[members])
            is_candidate = (scores >= thresholds[rows, None]) & (
                query_ids[rows, None] != ids[members]
            )
            best_scores[rows], best_ids[rows] = _merged(
                best_scores[rows], best_ids[rows], scores, ids[members], is_candidate
            )
    rows, ranks = np.nonzero(best_scores != _SENTINEL_SCORE)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "version": queries["version"].take(rows),
            "id": best_ids[rows, ranks],
            "score": best_scores[rows, ranks],
        }
    )


def _merged(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
    is_candidate: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the new scores selected by the `is_candidate` mask into each row's running top k."""
    num_queries, k = best_scores.shape
    rows, columns = np.nonzero(is_candidate)
    all_rows = np.append(np.repeat(np.arange(num_queries), k), rows)
    all_scores = np.append(best_scores, scores[is_candidate])
    all_ids = np.append(best_ids, ids[columns])
    order = np.lexsort((all_ids, -all_scores, all_rows))
    top_k = order[
        np.searchsorted(all_rows[order], np.arange(num_queries))[:, None] + np.arange(k)
    ]
    return all_scores[top_k], all_ids[top_k]
