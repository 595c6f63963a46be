"""Regression tests for the physical plan properties that queries need in order to scale."""

import re
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tastemap import scratch
from tastemap.filesystem import Location
from tastemap.operators.ratings import filter_liked
from tastemap.operators.sequences import adjacent_pairs, like_sentences, user_sequences
from tastemap.plans import (
    catalogue,
    features,
    graph,
    next_movie,
    questionnaires,
    sequences,
    text,
)
from tastemap.scratch import materialize
from tastemap.session import run_concurrently
from tastemap.sources.tables import load_ratings
from tests.comparison import executed_plan


def count_shuffled_rows(df) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        written = metric.get().value() if metric.isDefined() else 0
        return written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (text.line_tokens, 0),
        (text.word_counts, 1),
        (features.movie_rating_stats, 1),
        (sequences.user_sequences, 1),
        (sequences.adjacent_pairs, 1),
        (graph.transition_counts, 2),
    ],
)
def test_plan_has_expected_shuffle_count(spark, small_dir, query, shuffles):
    assert executed_plan(query(spark, small_dir)).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "operator", [user_sequences, adjacent_pairs, partial(like_sentences, window=5)]
)
def test_likes_are_shuffled_once_when_skewed_user_is_split(
    spark, stored_plans, operator
):
    user_expr = "if(id % 2 = 0, 0, id % 999) AS user_id"
    result_df = operator(
        spark.range(200_000).selectExpr(user_expr, "id % 50 AS movie_id", "id AS ts")
    )
    assert stored_plans and "_cuts" in executed_plan(result_df)
    assert (
        count_shuffled_rows(result_df.select(F.bit_xor(F.xxhash64("*"))))
        < 1.05 * 200_000
    )


@pytest.mark.parametrize(
    "query",
    [
        catalogue.movie_genre_indexes,
        features.user_genre_profile,
        graph.start_distribution,
        graph.genre_transitions,
        graph.random_walks,
        next_movie.user_next_movie_suggestions,
        questionnaires.feature_vectors,
    ],
)
def test_plans_avoid_python_udfs_and_use_only_equi_joins(
    spark, as_if_large, stored_plans, odd_dir, query
):
    plan = executed_plan(query(spark, odd_dir))
    assert not re.findall(
        "Python|InArrow|Cartesian|NestedLoop", "".join([*stored_plans, plan])
    )


def test_scan_prunes_unused_columns(spark, small_dir):
    plan = executed_plan(features.movie_rating_stats(spark, small_dir))
    assert "ReadSchema: struct<movie_id:string,rating:string>" in plan


def test_like_filter_is_pushed_down_to_typed_table(spark, small_dir):
    typed_df = materialize(load_ratings(spark, small_dir))
    assert "GreaterThanOrEqual(rating,3.5)" in executed_plan(filter_liked(typed_df))


def test_transition_probabilities_reuse_count_shuffle(spark, small_dir):
    result_df = graph.transition_probabilities(spark, small_dir)
    result_df.collect()
    assert (
        executed_plan(result_df).split("== Initial Plan ==")[0].count("FileScan") == 1
    )


def test_scratch_path_uses_shared_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        sparkContext=spark.sparkContext, conf={"spark.checkpoint.dir": str(tmp_path)}
    )
    assert scratch.new_scratch_path(session).startswith(f"{tmp_path}/tastemap-")


def test_scratch_scope_drops_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        assert materialize(outer_df) is outer_df
        (inner_file,) = materialize(outer_df.coalesce(1)).inputFiles()
        assert Location(spark, inner_file).exists()
    assert not Location(spark, inner_file).exists()
    assert outer_df.count() == 3


def test_scratch_scope_tracks_concurrent_writes_and_promotes_retained_tables(spark):
    with scratch.scratch_scope(spark):
        with scratch.scratch_scope(spark) as retain:
            dfs = run_concurrently(
                spark, [lambda: materialize(spark.range(3).coalesce(1))] * 2
            )
            files = [Location(spark, df.inputFiles()[0]) for df in dfs]
            retain(dfs[0])
        assert [file.exists() for file in files] == [True, False]
    assert not files[0].exists()


def test_drop_scratch_table_ignores_non_scratch_tables(spark, tmp_path):
    scratch_df = materialize(spark.range(3).coalesce(1))
    scratch_df.write.parquet(f"{tmp_path}/own")
    dfs = [scratch_df, spark.read.parquet(f"{tmp_path}/own")]
    files = [Location(spark, df.inputFiles()[0]) for df in dfs]
    for df in dfs:
        scratch.drop_scratch_table(df)
    assert [file.exists() for file in files] == [False, True]


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=spark.sparkContext, conf={})
        )
