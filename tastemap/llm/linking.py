"""Find connected components within groups without materializing all pairs of members.

A group that fits in one block is processed by a single task. A larger group is split into blocks,
and one random member, the pivot, is replicated to each. Members connected to the pivot form one
component and are not compared with each other again, so a huge group of near duplicates takes
linear work. Only the remaining members are then compared with the whole group, in tiles (pairs of
blocks), so that no edge is missed.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.functions.draws import random_int_below, random_bits
from tastemap.operators.groups import clear_output_partitioning, lookup_join
from tastemap.scratch import materialize_with_metrics, materialize_small
from tastemap.sizing import get_shuffle_partitions, compute_block_size

_MIN_BLOCK_WEIGHT = 128

# Takes a block and returns a function from a row index and candidate indices to a match mask.
Matcher = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]


def link_within_groups(
    members: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return `(id, root)` edges with the same connectivity as all matching pairs within groups.

    `members` must have the non-null long columns `group`, `id` and `weight`, plus any columns the
    matcher reads. A block has a total weight of up to about `block_weight`, and a tile holds two
    blocks. Smaller blocks are used when there would otherwise be too few to keep all tasks busy.
    """
    spark = members.sparkSession
    members, (total_weight,) = materialize_with_metrics(
        members, F.coalesce(F.sum("weight"), F.lit(0))
    )
    initial_block_weight = compute_block_size(
        spark, total_weight, _MIN_BLOCK_WEIGHT, block_weight
    )

    def count_tile_blocks(weight: Column) -> Column:
        """Return the block count. Tiles pair blocks, so sqrt(tasks) blocks keep all tasks busy."""
        min_blocks = F.least(
            weight / initial_block_weight,
            F.lit(math.isqrt(get_shuffle_partitions(spark))),
        )
        return F.ceil(F.greatest(min_blocks, weight / block_weight))

    def find_local_components(df: DataFrame, *block_columns: str) -> DataFrame:
        return (
            clear_output_partitioning(df)
            .groupBy("group", *block_columns)
            .applyInArrow(
                lambda block: _union_matching_rows(block, matcher),
                "group long, id long, root long",
            )
        )

    groups = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / initial_block_weight).alias("blocks"),
        F.min_by("id", random_bits(0, "id")).alias("pivot"),
    )
    split_groups = materialize_small(groups.filter(F.col("blocks") > 1))
    roots = materialize_small(
        find_local_components(_assign_blocks(members, split_groups), "block")
    )

    labels = lookup_join(roots, split_groups, "group").distinct()
    if (
        split_groups.isEmpty()
        or labels.filter(F.col("root") != F.col("pivot")).isEmpty()
    ):
        return roots.select("id", "root")
    tiles = _replicate_to_tiles(
        lookup_join(members, materialize_small(labels), ["group", "id"]),
        count_tile_blocks,
    )
    return (
        roots.union(find_local_components(tiles, "low", "high"))
        .select("id", "root")
        .distinct()
    )


def _assign_blocks(members: DataFrame, split_groups: DataFrame) -> DataFrame:
    assigned_block = F.array(
        F.coalesce(random_int_below(F.col("blocks"), 1, "id"), F.lit(0))
    )
    blocks = F.when(
        F.col("id") == F.col("pivot"), _index_sequence(F.col("blocks"))
    ).otherwise(assigned_block)
    return lookup_join(members, split_groups, "group", "left").withColumns(
        {"block": F.explode(blocks), "root": F.col("id")}
    )


def _replicate_to_tiles(
    labelled: DataFrame, count_blocks: Callable[[Column], Column]
) -> DataFrame:
    """Replicate members to tiles `(low, high)` that pair each unlinked block with every block.

    Unlinked blocks hold the members not connected to the pivot, and are numbered first.
    """
    is_unlinked = F.col("root") != F.col("pivot")
    block_counts = labelled.groupBy("group").agg(
        count_blocks(F.sum(F.when(is_unlinked, F.col("weight")))).alias("stray_blocks"),
        count_blocks(F.sum(F.when(~is_unlinked, F.col("weight")))).alias(
            "other_blocks"
        ),
    )
    unlinked_blocks = F.col("stray_blocks")
    linked_blocks = F.col("other_blocks")
    members = lookup_join(labelled, block_counts.filter(unlinked_blocks > 0), "group")

    block_id = F.when(is_unlinked, random_int_below(unlinked_blocks, 1, "id"))
    block_id = block_id.otherwise(
        unlinked_blocks + random_int_below(linked_blocks, 1, "id")
    )
    paired_blocks = _index_sequence(
        F.when(is_unlinked, unlinked_blocks + linked_blocks).otherwise(unlinked_blocks)
    )
    return members.withColumn("partner", F.explode(paired_blocks)).withColumns(
        {"low": F.least(block_id, "partner"), "high": F.greatest(block_id, "partner")}
    )


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _union_matching_rows(block: pa.Table, matcher: Matcher) -> pa.Table:
    """Merge the roots of matching rows. Rows that already share a root are not compared."""
    roots = block["root"].to_numpy().copy()
    pivot = block["pivot"][0].as_py()
    matches = matcher(block)
    order = np.argsort(roots == pivot, kind="stable")
    for num_visited, row in enumerate(order, start=1):
        candidates = order[num_visited:][roots[order[num_visited:]] != roots[row]]
        if not len(candidates):
            break
        matched_roots = np.append(
            roots[candidates[matches(row, candidates)]], roots[row]
        )
        if len(matched_roots) > 1:
            roots[np.isin(roots, matched_roots)] = (
                pivot if (matched_roots == pivot).any() else matched_roots.min()
            )
    return pa.table({"group": block["group"], "id": block["id"], "root": roots})
