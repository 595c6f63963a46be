"""Mix sources to target weights using balanced sampling of whole documents."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.functions.draws import DEFAULT_SEED, random_int_below
from tastemap.llm.arrays import Words, iter_slice_bounds
from tastemap.llm.cube import (
    run_flight_in_triples,
    run_flight_largest_first,
    run_landing_phase,
)
from tastemap.llm.joins import row_key, split_by_key_bitmap, unique_column_name
from tastemap.llm.texts import limit_arrow_batch_size
from tastemap.operators.groups import (
    clear_output_partitioning,
    lookup_join,
    global_aggregate,
)
from tastemap.operators.ordered import compute_running_totals
from tastemap.scratch import materialize

# Maps a source's name and rank (1-based, in code point order with nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]

# Number of undecided documents that each block passes to the next level.
_UNDECIDED_PER_BLOCK = 64
# The largest source is split into this many blocks before blocks grow to their maximum size.
_MIN_BLOCKS = 64


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Return a weight function that looks up each source by name."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(w) for w in weights.values()])
    )
    return lambda source, _: F.coalesce(
        F.try_element_at(weight_map, source), F.lit(default)
    )


def repeating_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles through `pattern` by source rank."""
    return lambda _, rank: F.get(
        F.lit(list(pattern)), ((rank - 1) % len(pattern)).cast("int")
    )


@dataclass(frozen=True)
class Mixture:
    """Settings for allocating `budget` times the corpus word count across sources by weight.

    Each source is capped at `most_copies` copies, and the excess is redistributed by weight. If
    all sources reach their cap, the remaining budget is unused. Sources with a non-positive weight
    are excluded. `block_rows` limits the number of documents that one task balances at once.
    """

    weights: WeightFunction
    budget: float = 1.0
    most_copies: int = 2
    seed: int = DEFAULT_SEED
    block_rows: int = 16384


def plan_mixture(
    documents: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute a copy count for each document so that every source comes close to its target.

    Returns one row per input row with its id, its `size` in words, `source_size`, the source's
    `target`, the words `taken`, the number of `copies`, the `source`, and a `row_hash` for
    `apply_mixture`.

    All documents in a source have the same expected number of copies. The integer part is always
    included, and the fractional part is sampled with the cube method. This balances each source's
    word and document counts up to its last two documents. The sample depends only on the rows and
    the seed.

    Null text has size 0, a null source is treated as a separate source, and sources with no words
    are not sampled. Duplicate rows and rows with null ids are treated as ordinary documents.
    """
    doc_id = F.col(id_column).cast("long")
    source = F.col(source_column).cast("string")
    units = materialize(
        limit_arrow_batch_size(documents).select(
            doc_id.alias("id"),
            _row_key(documents, id_column)["content"].alias("row_hash"),
            F.arrow_udf(_count_words, "long")(text_column).alias("size"),
            F.struct(source.isNull().alias("is_null"), source.alias("name")).alias(
                "source"
            ),
        )
    )
    sources = materialize(_compute_source_targets(units, mixture))
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = lookup_join(units, sources, "source").select(
        "rank", "id", "row_hash", "size", (sampling_rate % 1).alias("chance")
    )
    sampled = lookup_join(
        _draw_balanced_sample(units, sources, mixture), sources, "rank"
    )
    copies = (F.floor(sampling_rate) + F.col("chance")).cast("int")
    return sampled.select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        F.col("source.name").alias("source"),
        "row_hash",
    )


def apply_mixture(
    documents: DataFrame, plan: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Repeat each row of `documents`, unchanged, according to its copy count in `plan`.

    A single join gives each row the minimum copy count among its exact duplicates. Duplicates are
    indistinguishable, so when only some were sampled for an extra copy, those copies are made from
    one representative row.
    """
    key_column = unique_column_name(documents, "mix_key")
    copies_column = unique_column_name(documents, "mix_copies")
    plan_key = F.struct(
        F.col(id_column).alias("id"), F.col("row_hash").alias("content")
    )
    copy_counts = plan.select(plan_key, "copies").toDF(key_column, copies_column)
    bounds = copy_counts.groupBy(key_column).agg(
        F.min(copies_column).alias("least"), F.max(copies_column).alias("most")
    )
    bounds = materialize(bounds)
    base_counts = bounds.filter(F.col("least") > 0).select(
        key_column, F.col("least").alias(copies_column)
    )
    uneven_counts = bounds.filter(F.col("most") > F.col("least")).select(
        key_column, F.col("most").alias(copies_column)
    )

    keyed = documents.withColumn(key_column, _row_key(documents, id_column))
    copy_index = F.explode(F.sequence(F.lit(1), copies_column))
    mixed = (
        lookup_join(keyed, base_counts, key_column)
        .withColumn(copies_column, copy_index)
        .drop(key_column, copies_column)
    )
    if uneven_counts.isEmpty():
        return mixed
    representatives = split_by_key_bitmap(
        keyed, key_column, uneven_counts.select(key_column)
    )[0].dropDuplicates([key_column])
    extra_copies = lookup_join(
        copy_counts, uneven_counts, [key_column, copies_column]
    ).select(key_column)
    return mixed.union(
        lookup_join(extra_copies, representatives, key_column).drop(key_column)
    )


def _row_key(documents: DataFrame, id_column: str) -> Column:
    """Build a join key from all columns, hashing strings directly and other types as JSON."""
    row = F.struct("*")
    values = [
        row[name] if dtype == "string" else F.to_json(F.array(row[name]))
        for name, dtype in documents.dtypes
    ]
    return row_key(F.col(id_column).cast("long"), *values, *map(F.isnull, values))


def _count_words(texts: pa.Array) -> pa.Array:
    counts = [Words.of(texts[bounds]).counts for bounds in iter_slice_bounds(texts)]
    return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))


def _compute_source_targets(units: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per source with its `target`, without collecting sources to the driver.

    Uses water-filling: each target is the smaller of the source's cap and its weight times a
    common level. With sources sorted by cap per weight, each gives a candidate level by assuming
    that all earlier sources are capped and the rest share the remaining budget. The highest
    candidate is the level at which redistribution converges.
    """
    sources = units.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    ranked, corpus_totals = compute_running_totals(
        sources, [F.col("source")], {"rank": F.lit(1), "words": F.col("source_size")}
    )
    weight = F.greatest(
        mixture.weights(F.col("source.name"), F.col("rank")), F.lit(0.0)
    )
    cap = F.when(weight > 0, F.col("source_size") * mixture.most_copies).otherwise(0)
    cumulative, allocation_totals = compute_running_totals(
        ranked.withColumns({"weight": weight, "cap": cap}),
        [F.try_divide("cap", "weight"), F.col("rank")],
        {"caps": F.col("cap"), "weights": F.col("weight")},
    )
    remaining_words = mixture.budget * corpus_totals["words"] - (
        F.col("caps") - F.col("cap")
    )
    remaining_weight = allocation_totals["weights"] - (
        F.col("weights") - F.col("weight")
    )
    level = global_aggregate(
        cumulative, F.max(F.try_divide(remaining_words, remaining_weight))
    )
    target = F.least(F.col("cap").cast("double"), level * F.col("weight"))
    return cumulative.select(
        "source", "rank", "rows", "source_size", target.alias("target")
    )


def _draw_balanced_sample(
    units: DataFrame, sources: DataFrame, mixture: Mixture
) -> DataFrame:
    """Resolve each unit's inclusion probability (`chance`) to 0 or 1 with the cube method.

    Large sources are split into blocks, and the flight phase leaves a few units undecided in each.
    These are merged into fewer blocks at each level, until a single block per source can complete
    the flight phase and run the landing phase.
    """
    max_source_rows = sources.agg(F.max("rows")).first()[0] or 0
    # Derive the block size from the data, not the cluster, so the sample is the same on any cluster.
    block_rows = max(
        min(max_source_rows // _MIN_BLOCKS, mixture.block_rows),
        4 * _UNDECIDED_PER_BLOCK,
    )
    decided = units.limit(0)
    rows_per_block = block_rows
    while rows_per_block < max_source_rows:
        num_blocks = F.ceil(F.col("rows") / rows_per_block)
        block_id = random_int_below(
            num_blocks, mixture.seed + rows_per_block, "id", "row_hash"
        )
        assigned = lookup_join(units, sources, "rank").select(
            *units.columns, block_id.alias("block")
        )
        balanced = materialize(_balance_blocks(assigned, mixture.seed, finish=False))
        is_decided = F.col("chance").isin(0, 1)
        decided = decided.union(balanced.filter(is_decided))
        units = balanced.filter(~is_decided)
        rows_per_block = math.ceil(rows_per_block * block_rows / _UNDECIDED_PER_BLOCK)
    finalized = _balance_blocks(
        units.withColumn("block", F.lit(0)), mixture.seed, finish=True
    )
    return decided.union(materialize(finalized))


def _balance_blocks(units: DataFrame, seed: int, finish: bool) -> DataFrame:
    def balance_block(block: pa.Table) -> pa.Table:
        sort_keys = [(name, "ascending") for name in ("row_hash", "id", "chance")]
        block = block.drop_columns("block").sort_by(sort_keys)
        entropy = (seed, block["row_hash"][0].as_py(), len(block))
        rng = np.random.default_rng([part % 2**64 for part in entropy])
        sizes = block["size"].to_numpy().astype(np.float64)
        probabilities = run_flight_in_triples(
            block["chance"].to_numpy(), sizes, rng, _UNDECIDED_PER_BLOCK
        )
        if finish:
            probabilities = run_landing_phase(
                run_flight_largest_first(probabilities, sizes, rng), sizes
            )
        return block.drop_columns("chance").append_column(
            "chance", pa.array(probabilities)
        )

    blocks = clear_output_partitioning(units).groupBy("rank", "block")
    return blocks.applyInArrow(
        balance_block, "rank long, id long, row_hash long, size long, chance double"
    )
