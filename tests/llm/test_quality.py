import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.llm import queries
from tastemap.llm.quality import (
    FourierFeatures,
    compute_document_statistics,
    compute_labelled_statistics,
    fit_quality_model,
    fit_isotonic_curve,
)
from tests.comparison import assert_rows_equal, collect_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    random_text,
    table,
)


def make_corrupted_text(seed: int) -> str:
    """Generate low-quality text using one of three corruption patterns, selected by the seed."""
    words = random_words(60 + seed % 50, seed)
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 40)][
        seed % 3
    ]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 4)) * 2
    features = FourierFeatures.draw(np.zeros(4), np.ones(4), 20_000, seed=1)(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 8))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_adjacent_violators_are_pooled_by_weight():
    knots, probs = fit_isotonic_curve(
        np.arange(4.0), np.array([2, 1, 3, 2]), np.array([0, 1, 1, 2])
    )
    assert np.interp(range(4), knots, probs).tolist() == [0, 0.5, 0.5, 1]


def test_model_predicts_held_out_labels(spark, medium_dir):
    labels = dict(run_sql("SELECT doc_id, quality FROM labels", medium_dir))
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert [(len(rows),)] == run_sql("SELECT count(*) FROM documents", medium_dir)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_model_trained_on_noisy_labels_keeps_prose_and_scores_edge_cases(spark):
    rows = [
        (n, make_corrupted_text(n) if n % 4 == 0 else random_text(40 + n, n))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
    ]
    stats_df = compute_document_statistics(
        make_documents(spark, [*rows, rows[5], (None, None)])
    )
    model = fit_quality_model(
        stats_df, table(spark, "doc_id long, quality int", labels)
    )

    clean_rows = [(n, random_text(100, n)) for n in range(300, 320)]
    test_df = make_documents(
        spark, clean_rows + [(n, make_corrupted_text(n)) for n in range(400, 420)]
    )
    assert_rows_equal(
        model.keep_good(test_df.withColumn("score", F.lit(0))),
        [(*r, 0) for r in clean_rows],
    )
    edge_case_stats_df = compute_document_statistics(
        make_documents(spark, enumerate([*EDGE_CASE_TEXTS, random_text(200_000, 0)]))
    )
    scores = dict(
        collect_rows(edge_case_stats_df.select("doc_id", model.score("statistics")))
    )
    assert all(0 <= score <= 1 for score in scores.values()) and scores[0] == scores[1]


def test_training_statistics_include_only_labelled_documents(spark):
    rows = [(n, random_text(20, n)) for n in range(50)] + [(3, None), (None, "No id.")]
    docs_df = make_documents(spark, rows).withColumn("key", F.lit(0))
    labels_df = table(
        spark, "doc_id int, quality int", [(3, 1), (3, 0), (7, 0), (99, 1)]
    )
    expected = collect_rows(
        compute_document_statistics(docs_df).filter("doc_id IN (3, 7)")
    )
    assert len(expected) == 3
    assert_rows_equal(compute_labelled_statistics(docs_df, labels_df), expected)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0)], 0.0)])
def test_score_is_constant_with_too_few_labels(spark, labels, score):
    stats_df = compute_document_statistics(
        make_documents(spark, [(1, "One text."), (2, None)])
    )
    model = fit_quality_model(
        stats_df, table(spark, "doc_id long, quality int", labels)
    )
    assert_rows_equal(stats_df.select(model.score("statistics")), [(score,)] * 2)
    assert_rows_equal(model.keep_good(make_documents(spark, [])), [])
