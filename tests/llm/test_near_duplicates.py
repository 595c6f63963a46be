import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.llm import queries, set_sketch
from tastemap.llm.arrays import mix64
from tastemap.llm.linking import link_within_groups
from tastemap.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.comparison import assert_rows_equal, collect_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    random_text,
    connected_component_ids,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingle_sets, 2)
        if None not in (a, b)
        and not left.isdisjoint(right)
        and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    component_ids = connected_component_ids([doc_id for doc_id, _ in rows], edges)
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingle_set in shingle_sets
    ]


def mutate_words(words: list[str], num_changes: int, rng: random.Random) -> str:
    mutated = list(words)
    for i in rng.sample(range(len(words)), num_changes):
        mutated[i] = f"other{rng.random()}"
    return " ".join(mutated)


def hashes(start: int, stop: int) -> np.ndarray:
    return mix64(np.arange(start, stop, dtype=np.uint64))


def compute_sketch(elements: np.ndarray) -> np.ndarray:
    return set_sketch.compute_sketches(elements, np.array([len(elements)]))


@pytest.mark.parametrize("cut", [0, 1, 40, 3000])
def test_merged_sketches_equal_sketch_of_union(cut):
    merged = set_sketch.merge(
        compute_sketch(hashes(0, cut)), compute_sketch(hashes(cut, 2 * cut + 2))
    )
    assert (merged == compute_sketch(hashes(0, 2 * cut + 2))).all()


@pytest.mark.parametrize(
    ("left", "common", "right"), [(10, 170, 20), (50, 100, 50), (90, 0, 10)]
)
def test_jaccard_estimate_is_unbiased_and_keeps_true_matches(left, common, right):
    starts = range(0, 200_000, 1000)
    union_size = left + common + right
    comparison = set_sketch.Comparison.of(
        np.vstack(
            [compute_sketch(hashes(start, start + left + common)) for start in starts]
        ),
        np.vstack(
            [
                compute_sketch(hashes(start + left, start + union_size))
                for start in starts
            ]
        ),
        np.full(len(starts), left + common),
        np.full(len(starts), common + right),
    )
    assert comparison.similarity().mean() == pytest.approx(
        common / union_size, abs=0.01
    )
    assert comparison.similarity().std() < 0.04
    assert set(comparison.may_reach(0.85, 1e-6)) == {common / union_size >= 0.85}


@pytest.mark.parametrize(
    "block_rows", [2048, 12], ids=["whole groups", "blocks and tiles"]
)
def test_components_match_brute_force(spark, block_rows):
    rng = random.Random(1)
    base_words = random_words(110, 1)
    chain_words = random_words(400, 2)
    texts = [
        mutate_words(base_words, rng.choice([0, 1, 2, 2, 3]), rng) for _ in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 200, 10)]
    texts += [f"{random_text(64, 3)} {random_text(16 + n, 100 + n)}" for n in range(30)]
    # Sets of 20 and 17 shingles are exactly at the threshold, and those of 19 and 16 just below it.
    texts += [
        " ".join(random_words(n, seed))
        for n, seed in [(24, 4), (21, 4), (23, 5), (20, 5)]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nWORDS",
        "É",
        "é",
        random_text(40_000, 6),
        random_text(39_000, 6),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (4, random_text(40_000, 6)),
        (None, " ".join(base_words)),
    ]
    docs_df = make_documents(spark, rows)
    components_df = near_duplicate_components(
        docs_df, Similarity(0.85), block_rows=block_rows
    )
    assert_rows_equal(components_df, brute_force(rows, 85))


def test_large_near_duplicate_group_needs_linear_comparisons(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def match_all(row_index: int, candidates: np.ndarray) -> np.ndarray:
        comparison_count.add(len(candidates))
        return np.ones(len(candidates), bool)

    members_df = spark.range(3000).selectExpr("id", "1L AS group", "1L AS weight")
    edges_df = link_within_groups(members_df, lambda block: match_all, block_weight=100)
    assert len({root for _, root in collect_rows(edges_df)}) == 1
    assert comparison_count.value == 2999


def test_near_duplicate_query_matches_brute_force_on_sample_corpus(spark, small_dir):
    rows = run_sql("SELECT doc_id, text FROM documents", small_dir)
    assert_rows_equal(
        queries.near_duplicate_groups(spark, small_dir), brute_force(rows, 85)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(200, 7)
    rows = [
        (5, text),
        (5, text),
        (6, f"{text} more"),
        (7, None),
        (8, None),
        (None, text),
    ]
    docs_df = make_documents(spark, rows).withColumns(
        {"verdict": F.lit(1), "kept": F.lit(False)}
    )
    expected = [(5, text), (7, None), (8, None), (None, text)]
    assert_rows_equal(
        drop_near_duplicates(docs_df), [(*row, 1, False) for row in expected]
    )


def test_empty_input_returns_no_components(spark):
    assert_rows_equal(near_duplicate_components(make_documents(spark, [])), [])
