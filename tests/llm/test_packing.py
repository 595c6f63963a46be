from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.llm.configurations import (
    PackingPlan,
    best_fit_decreasing,
    sequence_count_lower_bound,
    plan_sequences,
)
from tastemap.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tastemap.llm.tokens import Encoder, get_tokenizer_path
from tastemap.scratch import materialize
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    table,
    token_ids,
)

BYTE_BPE = "byte_bpe_50k.json"


def assert_plan_matches_histogram(
    plan: PackingPlan, histogram: dict[int, int], capacity: int
) -> None:
    planned_counts = Counter()
    for lengths, count in plan.items():
        assert 0 < sum(lengths) <= capacity and count > 0
        for length in lengths:
            planned_counts[length] += count
    assert planned_counts == Counter(histogram)


@pytest.mark.parametrize("scale", [10, 10**10])
def test_plan_is_near_optimal_when_best_fit_is_suboptimal(scale):
    histogram = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    plan = plan_sequences(histogram, 100)
    assert_plan_matches_histogram(plan, histogram, 100)
    assert best_fit_decreasing(PackingPlan(), histogram, 100).total() == 11 * scale
    assert 9 * scale <= plan.total() <= 9.01 * scale + 1


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1, 128), (25, 65), (65, 128), (1, 3)]
)
@pytest.mark.parametrize("count", [1, 60, 50_000])
def test_plans_are_complete_and_close_to_lower_bound(shortest, longest, count):
    histogram = Counter(
        np.random.default_rng(0).integers(shortest, longest + 1, count).tolist()
    )
    plan = plan_sequences(histogram, 128)
    lower_bound = sequence_count_lower_bound(histogram, 128)
    assert_plan_matches_histogram(plan, histogram, 128)
    assert lower_bound <= plan.total() <= 1.01 * lower_bound + 1


def test_packed_sequences_preserve_document_tokens(spark, as_if_large):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, random_text(8000, 0)]
    rows = [
        *enumerate(texts + [random_text(n % 30, n) for n in range(200)]),
        (3, "x"),
        (None, "x"),
    ]
    pieces_df = split_into_pieces(
        make_documents(spark, rows), Encoder(get_tokenizer_path(BYTE_BPE), 2), 64
    )
    packed_df = materialize(
        pack_pieces(
            pieces_df.withColumns(dict.fromkeys(["offset", "rank"], F.lit(-1))), 64
        )
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(token_ids(BYTE_BPE, text), "<u4")
        starts = [0, *range(len(ids) % 64 or 64, len(ids), 64)]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected[doc_id, piece_index, start, len(piece), piece.tobytes(), -1] += 1
    packed_rows = sorted(packed_df.collect(), key=lambda row: row.offset)
    assert Counter(row[:6] for row in packed_rows) == expected

    sequences = defaultdict(bytes)
    for row in packed_rows:
        assert (
            4 * row.offset == len(sequences[row.sequence_id])
            and row.offset + row.length <= 64
        )
        sequences[row.sequence_id] += row.ids
    assert (
        len(sequences)
        <= sequence_count_lower_bound(Counter(row.length for row in packed_rows), 64)
        + 2
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


@pytest.mark.parametrize("length", [None, 0, 65])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(table(spark, "length int", [(3,), (length,)]), 64)


def test_empty_input_returns_no_sequences(spark):
    assert_rows_equal(pack_pieces(table(spark, "length int", []), 64), [])
