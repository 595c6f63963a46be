"""Find near-duplicate embeddings with a tiled all-pairs cosine similarity search and PCA pruning.

Vectors are rotated so that the highest-energy dimensions come first. The dot product of two unit
vectors is at most their partial dot product plus the product of their suffix norms, so most pairs
are pruned after the leading dimensions. Vectors are range-partitioned into blocks along the first
axis, and blocks that are too far apart are never compared. The rotation is only an optimization:
the results are exact.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.arrays import vectors_to_matrix
from tastemap.llm.components import connected_components, union_roots
from tastemap.llm.joins import fingerprint
from tastemap.operators.groups import clear_output_partitioning, lookup_join
from tastemap.operators.ordered import with_window_columns
from tastemap.scratch import keeps_only_result, materialize, materialize_with_metrics

# Dimensions beyond this limit are left unrotated and compared last.
_MAX_ROTATED_DIMS = 1024
_ROWS_PER_PARTIAL_SUM = 50_000
_PANEL_ROWS = 512
_PRUNING_STAGES = 4
# Dense matrix multiplication beats indexing pairs while more than this fraction are candidates.
_DENSE_FRACTION = 0.02
_ROUNDING_TOLERANCE = 1e-9


@keeps_only_result
def embedding_components(
    embeddings: DataFrame,
    threshold: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    block_values: int = 1 << 18,
) -> DataFrame:
    """Cluster near-duplicates, returning the id, `n_links`, `component_id` and `kept` per input row.

    Two rows are linked if they have the same label and dimension and their double-precision cosine
    similarity is at least `threshold`. Labels are ignored if `label_column` is None. `n_links` counts
    the other directly linked rows, including duplicates. `component_id` is the minimum id in the
    connected component, and `kept` flags that id; rows that share an id share a component.

    A row has no links if its id or label is null, or if its vector is null, zero or has a null or
    non-finite element. `block_values` is the approximate number of vector elements per block.
    """
    label = F.col(label_column) if label_column else F.lit(0)
    vector = F.col(vector_column)
    identifier = F.col(id_column).cast("long")
    is_valid = identifier.isNotNull() & label.isNotNull() & _is_finite_nonzero(vector)
    rows = embeddings.select(
        identifier.alias("id"),
        F.when(is_valid, fingerprint(label, vector)).alias("point"),
        F.struct(label.alias("label"), F.size(vector).alias("width")).alias("group"),
        vector.alias("vector"),
    )
    # Deduplicate identical vectors into a single point with a row count.
    points, (num_points, max_dims) = materialize_with_metrics(
        rows.filter(F.col("point").isNotNull())
        .groupBy("point", "group", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies")),
        F.count("*"),
        F.max("group.width"),
    )
    axes = _principal_axes(points, num_points, min(max_dims or 1, _MAX_ROTATED_DIMS))
    matches = materialize(
        _replicate_to_tiles(points, axes, threshold, block_values)
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda tile: _compare_tile(tile, axes, threshold),
            "point struct<high: long, low: long>, first_id long, root long, links long",
        )
    )

    degrees = matches.groupBy("point").agg(F.sum("links").alias("links"))
    point_stats = points.select("point", "first_id", "copies").join(
        degrees, "point", "left"
    )
    members = materialize(
        lookup_join(rows.select("id", "point"), point_stats, "point", "left").drop(
            "point"
        )
    )
    edges = matches.select("first_id", "root").union(members.select("id", "first_id"))
    labelled = lookup_join(members, connected_components(edges), "id", "left")
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    component = F.coalesce("component_id", "id")
    return labelled.select(
        "id", n_links, component, component.eqNullSafe(F.col("id"))
    ).toDF(id_column, "n_links", "component_id", "kept")


@dataclass(frozen=True)
class Panel:
    """Rotated unit vectors split by dimension into pruning stages, with the suffix norm after each."""

    original: np.ndarray
    stages: list[np.ndarray]
    remaining: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, axes: np.ndarray) -> "Panel":
        stages = np.array_split(_rotate_vectors(vectors, axes), _PRUNING_STAGES, axis=1)
        energy = np.array([(stage**2).sum(axis=1) for stage in stages])
        suffix_energy = np.array(
            [energy[i:].sum(axis=0) for i in range(1, _PRUNING_STAGES + 1)]
        )
        return cls(
            _rescale_vectors(vectors),
            [stage.copy() for stage in stages],
            np.sqrt(suffix_energy),
        )

    def links_to(
        self, other: "Panel", threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices in `self` and `other` of pairs with cosine similarity >= `threshold`."""
        left, right, cosines = self._surviving_pairs(
            other, threshold - _ROUNDING_TOLERANCE
        )
        borderline = np.flatnonzero(cosines < threshold + _ROUNDING_TOLERANCE)
        a = self.original[left[borderline]]
        b = other.original[right[borderline]]
        cosines[borderline] = (a * b).sum(axis=1) / np.sqrt(
            (a * a).sum(axis=1) * (b * b).sum(axis=1)
        )
        return left[cosines >= threshold], right[cosines >= threshold]

    def _surviving_pairs(
        self, other: "Panel", min_similarity: float
    ) -> tuple[np.ndarray, ...]:
        stages = zip(self.stages, other.stages, self.remaining, other.remaining)
        products = 0
        for left_stage, right_stage, left_norms, right_norms in stages:
            products += left_stage @ right_stage.T
            is_candidate = (
                products + np.outer(left_norms, right_norms) >= min_similarity
            )
            if np.count_nonzero(is_candidate) <= _DENSE_FRACTION * is_candidate.size:
                break
        left, right = np.divmod(np.flatnonzero(is_candidate), is_candidate.shape[1])
        products = products[left, right]
        for left_stage, right_stage, left_norms, right_norms in stages:
            products += np.einsum("ij,ij->i", left_stage[left], right_stage[right])
            is_candidate = (
                products + left_norms[left] * right_norms[right] >= min_similarity
            )
            left = left[is_candidate]
            right = right[is_candidate]
            products = products[is_candidate]
        return left, right, products


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray, min_dims: int) -> np.ndarray:
    scaled = np.pad(
        _rescale_vectors(vectors), [(0, 0), (0, max(min_dims - vectors.shape[1], 0))]
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rotate_vectors(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    normalized = _normalize_vectors(vectors, len(axes))
    return np.hstack([normalized[:, : len(axes)] @ axes, normalized[:, len(axes) :]])


def _principal_axes(points: DataFrame, num_points: int, dims: int) -> np.ndarray:
    """Return the unit vectors' second-moment eigenvectors as columns, by descending eigenvalue."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dims, dims))
        for batch in batches:
            normalized = _normalize_vectors(vectors_to_matrix(batch["vector"]), dims)[
                :, :dims
            ]
            moments += normalized.T @ normalized
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )

    vectors = points.select("vector").coalesce(num_points // _ROWS_PER_PARTIAL_SUM + 1)
    cells = vectors.mapInArrow(sum_moments, "cell long, value double").groupBy("cell")
    sums = cells.agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((dims, dims))
    moments.ravel()[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return np.linalg.eigh(moments).eigenvectors[:, ::-1].copy()


def _replicate_to_tiles(
    points: DataFrame, axes: np.ndarray, threshold: float, block_values: int
) -> DataFrame:
    """Replicate each point to every `(low, high)` tile pairing its `block` with one that may match."""
    first_axis = axes[:, :1].copy()

    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(_rotate_vectors(vectors_to_matrix(vectors), first_axis)[:, 0])

    projected = points.withColumn("leading", F.arrow_udf(project, "double")("vector"))
    ranked = with_window_columns(
        projected, ["group"], [F.col("leading")], running={"rank": F.lit(1)}
    )
    block = F.floor((F.col("rank") - 1) * F.col("group.width") / block_values)
    blocks = materialize(ranked.withColumn("block", block).drop("rank"))

    block_bounds = blocks.groupBy("group", "block").agg(
        F.min("leading"), F.max("leading")
    )
    max_distance = math.sqrt(max(2 - 2 * threshold, 0)) + math.sqrt(_ROUNDING_TOLERANCE)
    tiles = (
        block_bounds.toDF("group", "block", "near", "far")
        .join(block_bounds.toDF("group", "other", "other_near", "other_far"), "group")
        .filter(
            F.greatest("near", "other_near") - F.least("far", "other_far")
            <= max_distance
        )
        .select(
            "group", "block", F.least("block", "other"), F.greatest("block", "other")
        )
        .toDF("group", "block", "low", "high")
    )
    return clear_output_partitioning(
        lookup_join(blocks.drop("leading"), tiles, ["group", "block"])
    )


def _compare_tile(tile: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return each linked point's link count and union-find root within this tile."""
    tile = tile.sort_by("block")
    vectors = vectors_to_matrix(tile["vector"])
    copies = tile["copies"].to_numpy()

    def build_panels(block: pa.Scalar) -> list[tuple[int, Panel]]:
        indices = np.flatnonzero(tile["block"].to_numpy() == block.as_py())
        chunks = np.array_split(indices, math.ceil(len(indices) / _PANEL_ROWS))
        return [(chunk[0], Panel.of(vectors[chunk], axes)) for chunk in chunks]

    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    high_panels = build_panels(tile["high"][0])
    for start, panel in build_panels(tile["low"][0]):
        for other_start, other in high_panels:
            if other_start < start:
                continue
            left, right = panel.links_to(other, threshold)
            upper_triangle = left + start < right + other_start
            left = left[upper_triangle] + start
            right = right[upper_triangle] + other_start
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            roots = union_roots(roots, left, right)
    result = tile.select(["point", "first_id"]).append_column(
        "root", tile["first_id"].take(roots)
    )
    return result.append_column("links", pa.array(degrees)).filter(degrees > 0)
