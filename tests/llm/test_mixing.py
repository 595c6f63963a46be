import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.llm import cube, queries
from tastemap.llm.mixing import (
    Mixture,
    apply_mixture,
    named_weights,
    plan_mixture,
    repeating_weights,
)
from tests.comparison import assert_rows_equal, executed_plan, collect_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, table, split_words

SCHEMA = "doc_id long, text string, source string"


def expected_source_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(capped.values())
        shares = {
            s: remaining_budget * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        newly_capped = {s: 2 * sizes[s] for s in shares if shares[s] > 2 * sizes[s]}
        if not newly_capped:
            return shares | capped
        capped, weights = capped | newly_capped, {
            s: weight for s, weight in weights.items() if s not in newly_capped
        }


def assert_balanced(plan: list, rows: list[tuple]) -> None:
    assert Counter(row[:2] for row in plan) == Counter(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    by_source = defaultdict(list)
    for row in plan:
        assert 0 <= row.copies <= 2 and row.taken == row.copies * row.size
        by_source[row.source].append(row)
    for source, target in expected_source_targets(rows).items():
        source_rows, size = by_source[source], sum(
            row.size for row in by_source[source]
        )
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - len(source_rows) * target / max(size, 1)
            )
            < 2
        )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.append(rng.lognormal(4, 1, 17).round(), [0, 0, 30, 30, 30])
    probs = rng.uniform(0.05, 0.95, len(sizes))
    outcomes = []
    for _ in range(1000):
        updated_probs = cube.run_flight_largest_first(
            cube.run_flight_in_triples(probs, sizes, rng, 9), sizes, rng
        )
        assert len(cube.undecided_indices(updated_probs)) <= 2
        assert (updated_probs.sum(), updated_probs @ sizes) == pytest.approx(
            (probs.sum(), probs @ sizes)
        )
        outcomes.append(updated_probs)
    assert np.mean(outcomes, axis=0) == pytest.approx(probs, abs=0.05)


@pytest.mark.parametrize("sizes", [[7] * 9, [1] * 8 + [10**6], [0] * 9])
def test_flight_phase_terminates_with_degenerate_constraints(sizes):
    sizes = np.array(sizes, float)
    updated_probs = cube.run_flight_largest_first(
        np.full(9, 0.4), sizes, np.random.default_rng(0)
    )
    assert len(
        cube.undecided_indices(updated_probs)
    ) <= 2 and updated_probs @ sizes == pytest.approx(0.4 * sizes.sum())
    assert set(cube.run_landing_phase(updated_probs, sizes)) == {0, 1}


def test_skewed_source_is_balanced_hierarchically_regardless_of_row_order(
    spark, as_if_large
):
    rng = random.Random(0)
    sources = ["Z", "a", "hot", "hot", "hot", "Ａ", "\U0001f600", None]
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), rng.choice(sources))
        for n in range(2000)
    ]
    rows += (
        [rows[0]] * 50
        + [(None, text, "odd") for text in EDGE_CASE_TEXTS]
        + [(1, None, "wordless")]
    )
    mixture = Mixture(repeating_weights([5, 2, 1]), budget=1.5, block_rows=200)
    plan = plan_mixture(table(spark, SCHEMA, rows), mixture).collect()
    assert_balanced(plan, rows)
    assert_rows_equal(
        plan_mixture(table(spark, SCHEMA, rows[::-1]), mixture), list(map(tuple, plan))
    )


def test_mixture_query_meets_source_targets_within_tolerance(spark, medium_dir):
    plan = queries.balanced_mixture(spark, medium_dir).collect()
    assert_balanced(
        plan, run_sql("SELECT doc_id, text, source FROM documents", medium_dir)
    )
    for source, target in {row.source: row.target for row in plan}.items():
        assert sum(r.taken for r in plan if r.source == source) == pytest.approx(
            target, rel=0.03
        )


def test_mixed_corpus_contains_planned_copies(spark):
    rows = [
        (1, "a b", "up"),
        (1, "a b", "up"),
        (None, "c d", "up"),
        (1, "e f g h i j", "out"),
    ]
    docs_df = table(spark, SCHEMA, rows).withColumn(
        "mix_key", F.create_map(F.lit(1), F.lit(2))
    )
    mixed_df = apply_mixture(
        docs_df, plan_mixture(docs_df, Mixture(named_weights({"up": 1}), budget=5))
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[:3] for row in collect_rows(mixed_df)) == Counter(rows[:3] * 2)


def test_duplicate_rows_with_different_copy_counts_match_planned_total(
    spark, as_if_large
):
    rows = (
        [(1, "a b", "s")] * 41
        + [(None, "c d", "s")] * 10
        + [(2, None, "s"), (2, "s", None)]
    )
    docs_df = table(spark, SCHEMA, rows).withColumns(
        {"a.b": F.lit(1), "least": F.lit(2)}
    )
    for budget in (0.5, 1.5):
        plan_df = plan_mixture(docs_df, Mixture(named_weights({"s": 1}), budget=budget))
        expected = Counter(
            (r.doc_id, r.source) for r in plan_df.collect() for _ in range(r.copies)
        )
        assert 0 < expected[1, "s"] % 41
        assert (
            Counter(
                collect_rows(apply_mixture(docs_df, plan_df).select("doc_id", "source"))
            )
            == expected
        )


def test_distinct_documents_are_joined_to_plan_without_aggregation(spark):
    docs_df = table(spark, SCHEMA, [(n, "a b", "s") for n in range(10)])
    mixed_df = apply_mixture(docs_df, plan_mixture(docs_df, queries.MIXTURE))
    assert len(mixed_df.collect()) == 15 and "Aggregate" not in executed_plan(mixed_df)


def test_empty_input_returns_empty_plan(spark):
    assert_rows_equal(plan_mixture(table(spark, SCHEMA, []), queries.MIXTURE), [])
