"""Connected components of an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.draws import random_bits
from tastemap.operators.groups import clear_output_partitioning, lookup_join
from tastemap.scratch import keeps_only_result, materialize_small

EDGES_PER_TASK = 500_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node in a two-column edge list with the minimum id in its component.

    Returns `(id, component_id)` for every node with an edge to another node. The graph is contracted
    with aggregations and joins, which halve it within a few rounds regardless of topology, until at
    most `links_per_task` edges remain. Those are resolved by union-find in a single task.
    """
    return _label_components(links.toDF("a", "b"), links_per_task, level=0)


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find within a task. `roots` maps each index to the minimum index in its component."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


@keeps_only_result
def _label_components(links: DataFrame, links_per_task: int, level: int) -> DataFrame:
    links = materialize_small(links.filter(F.col("a") != F.col("b")))
    if links.count() <= links_per_task:
        components = links.coalesce(1).mapInArrow(
            _union_find, "id long, component_id long"
        )
        return materialize_small(components)

    targets = materialize_small(_contraction_targets(links, level))
    remapped = lookup_join(
        lookup_join(links, targets.toDF("a", "to_a"), "a"),
        targets.toDF("b", "to_b"),
        "b",
    )
    contracted = remapped.select(
        F.least("to_a", "to_b"), F.greatest("to_a", "to_b")
    ).toDF("a", "b")
    target_labels = _label_components(
        clear_output_partitioning(contracted).distinct(), links_per_task, level + 1
    )

    labelled = lookup_join(
        targets, target_labels.toDF("target", "label"), "target", "left"
    )
    label = F.coalesce("label", "target").alias("label")
    labelled = materialize_small(labelled.select("id", label))
    min_ids = labelled.groupBy("label").agg(F.min("id").alias("component_id"))
    return materialize_small(
        lookup_join(labelled, min_ids, "label").select("id", "component_id")
    )


def _contraction_targets(links: DataFrame, level: int) -> DataFrame:
    """Return each node's `target`: the lowest-ranked node among itself and its neighbours.

    Level 0 ranks by id, which collapses a group of duplicates in one round. Later levels rank
    randomly so that long chains also contract quickly.
    """

    def rank(node: str):
        return random_bits(level, node) if level else F.col(node)

    lower_ranked = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = links.select(
        F.explode(F.array("a", "b")).alias("id"), lower_ranked.alias("target")
    )
    return candidates.groupBy("id").agg(
        F.min_by("target", rank("target")).alias("target")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edges:
        ids, nodes = np.unique(np.concatenate(edges), return_inverse=True)
        roots = union_roots(np.arange(len(ids)), *nodes.reshape(-1, 2).T)
        yield pa.record_batch({"id": ids, "component_id": ids[roots]})
