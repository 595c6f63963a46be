"""Pack tokenised documents into training sequences with little padding and no unnecessary splits."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.draws import DEFAULT_SEED, random_bits
from tastemap.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    slice_text_batches,
)
from tastemap.llm.configurations import PackingPlan, plan_sequences
from tastemap.llm.texts import select_key_and_text
from tastemap.llm.tokens import TEXT_BYTES_PER_CALL, Encoder
from tastemap.operators.ordered import with_window_columns
from tastemap.scratch import materialize

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "pieces",
    "first_sequence",
    "first_offset",
    "repeats",
]


def split_into_pieces(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents and return one row per piece: the id, `piece`, `start`, `length`, `ids`.

    Only documents longer than `capacity` tokens are split. The first piece may be shorter, and the
    rest are full. `ids` holds token ids as little-endian unsigned 32-bit integers. Null or empty
    text yields one piece containing only the end token. Each row is treated as a separate
    document, even if its id is null or duplicated.
    """
    get_encoder = encoder.per_worker(documents.sparkSession)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, TEXT_BYTES_PER_CALL):
            token_ids, token_counts = get_encoder().encode(batch["text"])
            piece_counts = -(-token_counts // capacity)
            doc_indices = lengths_to_segment_ids(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            ends = token_counts[doc_indices] - capacity * (
                piece_counts[doc_indices] - 1 - piece_indices
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_array(token_ids, lengths_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                }
            )

    texts = select_key_and_text(
        documents, text_column, id=F.col(id_column).cast("long")
    )
    pieces = texts.mapInArrow(
        encode_and_split, "id long, piece int, start long, length long, ids binary"
    )
    return pieces.withColumnRenamed("id", id_column)


def pack_pieces(
    pieces: DataFrame, capacity: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and an `offset` in that sequence.

    Sequences are numbered from 0, have no gaps and hold at most `capacity` tokens. Planning uses
    only the length histogram. The plan is joined back as a slot table, and each piece is matched
    to a slot by its rank among pieces of the same length, in a random order determined by `seed`.

    All columns are preserved, except that existing `sequence_id` and `offset` columns are replaced.
    Duplicate rows each get their own position. Raises `ValueError` if a length is null or outside
    the range 1 to `capacity`.
    """
    row = F.struct("*").dropFields("sequence_id", "offset").alias("row")
    materialized = materialize(pieces.select(F.col("length").cast("long"), row))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )

    sort_keys = [random_bits(seed, F.col("row").cast("string"))]
    # All full pieces of long documents have the same length, which is a hot key in any corpus.
    ranked = with_window_columns(
        materialized, ["length"], sort_keys, running={"rank": F.lit(1)}, is_skewed=True
    )
    index_in_slot = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter((index_in_slot >= 0) & (index_in_slot < F.col("pieces")))
        .select(
            "row.*",
            F.expr("first_sequence + (rank - first_rank) div repeats").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset")
                + index_in_slot % F.col("repeats") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with `sequence_id`, concatenated `ids` and piece `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_table(plan: PackingPlan) -> pa.Table:
    """Build one row per configuration and length, with the range of piece ranks assigned to it."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for lengths, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, repeats in Counter(lengths).items():
            num_pieces = num_sequences * repeats
            slots.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    num_pieces,
                    first_sequence,
                    offset,
                    repeats,
                )
            )
            assigned_counts[length] += num_pieces
            offset += length * repeats
        first_sequence += num_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), names=_SLOT_COLUMNS)
