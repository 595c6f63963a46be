"""Check that incremental tables match a full recompute regardless of batching, replays or crashes."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tastemap.filesystem import Location
from tastemap.jobs import streams
from tastemap.operators.columns import create_literal_df
from tastemap.operators.logistic import Classifier
from tastemap.plans import deliveries
from tastemap.plans.features import MOVIE_RATING_STATS_SQL
from tastemap.plans.graph import TRANSITION_COUNTS_SQL
from tastemap.plans.sql import GENRES_CTE, LIKES_CTE
from tastemap.plans.text import WORD_COUNTS_SQL
from tastemap.sizing import SMALL_GROUP_SETTING
from tastemap.sources.commits import CommitLog, StaleTableError
from tastemap.sources.questionnaires import FEATURE_COLUMNS, KEY_COLUMN, LABEL_COLUMN
from tastemap.sources.tables import load_questionnaires, load_ratings, load_table
from tastemap.streaming.feeds import apply_deliveries
from tastemap.streaming.tables import (
    LatestRatings,
    MovieRatingStats,
    RecentLikes,
    TransitionCounts,
    WordCounts,
)
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    executed_plan,
    collect_rows,
    run_sql,
)

MERGED_TRANSITIONS_SQL = f"""
SELECT src, dst, new_cnt AS cnt FROM ({deliveries.MERGE_TRANSITION_COUNTS_SQL}) WHERE new_cnt > 0
"""


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*_):
    raise SimulatedCrash


class ParquetInputDir:
    """An input directory that receives a table incrementally as three Parquet files."""

    def __init__(self, path: Path, data_dir: str, table_name: str):
        self.path = str(path)
        self._rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
        path.mkdir()

    def receive(self, *shard_ids: int) -> None:
        for shard_id in shard_ids:
            pq.write_table(self._rows[shard_id::3], f"{self.path}/{shard_id}.parquet")


def run_with_restart(spark, job, input_dir: ParquetInputDir, *paths: str):
    input_dir.receive(2)
    job(spark, input_dir.path, *paths, files_per_batch=1)
    input_dir.receive(0, 1)
    return job(spark, input_dir.path, *paths, files_per_batch=1)


def make_likes_df(spark, *rows: tuple[int, int, int]):
    schema = "user_id long, movie_id long, ts long, rating double"
    return create_literal_df(spark, schema, [(*row, 5.0) for row in rows])


def make_lines_df(spark, *lines: str):
    return create_literal_df(spark, "line string", [(line,) for line in lines])


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        (streams.stream_word_counts, "text_lines", WORD_COUNTS_SQL),
        (streams.stream_movie_rating_stats, "ratings", MOVIE_RATING_STATS_SQL),
        (streams.stream_transition_counts, "ratings", TRANSITION_COUNTS_SQL),
    ],
    ids=["words", "statistics", "transitions"],
)
def test_restarted_stream_matches_batch_result(
    spark, odd_dir, tmp_path, job, name, sql
):
    input_dir = ParquetInputDir(tmp_path / "in", odd_dir, name)
    assert_matches_sql(
        run_with_restart(spark, job, input_dir, f"{tmp_path}/table"), sql, odd_dir
    )
    assert CommitLog(spark, f"{tmp_path}/table").version == 2


def test_recent_likes_orders_late_data_by_event_time(spark, odd_dir, tmp_path):
    input_dir = ParquetInputDir(tmp_path / "in", odd_dir, "ratings")
    result_df = run_with_restart(
        spark, streams.stream_recent_likes, input_dir, f"{tmp_path}/table"
    )
    likes_by_user = {}
    for user_id, movie_id, ts in run_sql(
        f"WITH {LIKES_CTE} FROM likes ORDER BY ts, movie_id", odd_dir
    ):
        likes_by_user.setdefault(user_id, []).append((ts, movie_id))
    expected = [
        (user_id, len(likes), likes[-1][0], [movie_id for _, movie_id in likes[-5:]])
        for user_id, likes in likes_by_user.items()
    ]
    assert_rows_equal(result_df, expected)


def test_daily_genre_likes_groups_late_data_by_utc_event_date(
    spark, configure, odd_dir, tmp_path
):
    configure({"spark.sql.session.timeZone": "Pacific/Honolulu"})
    input_dir = ParquetInputDir(tmp_path / "in", odd_dir, "ratings")
    paths = f"{odd_dir}/movies.parquet", f"{tmp_path}/table"
    result_df = run_with_restart(
        spark, streams.stream_daily_genre_likes, input_dir, *paths
    )
    sql = f"WITH {LIKES_CTE}, {GENRES_CTE} SELECT ts, genre FROM likes JOIN movie_genres USING (movie_id)"
    counts = Counter(
        (datetime.fromtimestamp(ts, UTC).date(), genre)
        for ts, genre in run_sql(sql, odd_dir)
        if 0 <= ts < datetime(2100, 1, 1, tzinfo=UTC).timestamp()
    )
    assert_rows_equal(result_df, [(*key, count) for key, count in counts.items()])


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)
def test_stream_applies_batch_exactly_once_after_crash(
    spark, odd_dir, tmp_path, monkeypatch, committed
):
    input_dir = ParquetInputDir(tmp_path / "in", odd_dir, "text_lines")
    input_dir.receive(0, 1, 2)
    job_args = spark, input_dir.path, f"{tmp_path}/table", 1
    original_move_to = Location.move_to
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            Location,
            "move_to",
            lambda *args: stop(committed and original_move_to(*args)),
        )
        streams.stream_word_counts(*job_args)
    assert_matches_sql(streams.stream_word_counts(*job_args), WORD_COUNTS_SQL, odd_dir)


def test_stream_without_input_returns_empty_table(spark, odd_dir, tmp_path):
    input_dir = ParquetInputDir(tmp_path / "in", odd_dir, "ratings")
    result_df = streams.stream_transition_counts(
        spark, input_dir.path, f"{tmp_path}/table"
    )
    assert (result_df.columns, collect_rows(result_df)) == (["src", "dst", "cnt"], [])


def test_streaming_scores_match_batch_scores(spark, odd_dir, tmp_path):
    df = load_questionnaires(spark, odd_dir)
    classifier = Classifier.fit(df, FEATURE_COLUMNS, LABEL_COLUMN)
    classifier.save(f"{tmp_path}/model")
    input_dir = ParquetInputDir(tmp_path / "in", odd_dir, "survey")
    paths = f"{tmp_path}/model", f"{tmp_path}/out"
    result_df = run_with_restart(
        spark, streams.stream_questionnaire_scores, input_dir, *paths
    )
    assert_rows_equal(
        result_df,
        collect_rows(
            classifier.score(df).select(KEY_COLUMN, "probability", "prediction")
        ),
    )

    Classifier.fit(df.limit(0), FEATURE_COLUMNS, LABEL_COLUMN).save(f"{tmp_path}/other")
    with pytest.raises(ValueError, match="come from the model"):
        streams.stream_questionnaire_scores(
            spark, input_dir.path, f"{tmp_path}/other", paths[1]
        )


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (MovieRatingStats, deliveries.MERGE_RATING_STATS_SQL),
        (TransitionCounts, MERGED_TRANSITIONS_SQL),
        (LatestRatings, deliveries.UPSERT_LATEST_RATINGS_SQL),
    ],
    ids=["statistics", "transitions", "latest"],
)
def test_deliveries_apply_exactly_once_despite_replays_and_crashes(
    spark, odd_dir, tmp_path, monkeypatch, kind, sql
):
    def open_table():
        return kind(spark, str(tmp_path))

    deliveries_df = load_table(spark, odd_dir, "rating_lines")
    open_table().add(load_ratings(spark, odd_dir))
    assert (
        apply_deliveries(open_table(), deliveries_df.filter(F.col("delivery_id") == 1))
        == 1
    )
    rows_before_crash = collect_rows(open_table().read())

    with monkeypatch.context() as patch:
        patch.setattr(Location, "move_to", stop)
        with pytest.raises(SimulatedCrash):
            apply_deliveries(open_table(), deliveries_df)
        with pytest.raises(SimulatedCrash):
            open_table().compact()
    assert_rows_equal(open_table().read(), rows_before_crash)

    assert apply_deliveries(open_table(), deliveries_df) == 2
    assert_matches_sql(open_table().read(), sql, odd_dir)
    open_table().compact()
    assert apply_deliveries(open_table(), deliveries_df) == 0
    assert_matches_sql(open_table().read(), sql, odd_dir)


def test_merge_transition_counts_handles_late_likes_for_skewed_user(
    spark, as_if_large, odd_dir
):
    merged_df = deliveries.merge_transition_counts(spark, odd_dir)
    assert_matches_sql(merged_df, deliveries.MERGE_TRANSITION_COUNTS_SQL, odd_dir)


def test_small_deltas_are_compacted_without_rewriting_table(spark, tmp_path):
    table = WordCounts(spark, str(tmp_path))
    table.add(spark.range(50_000).selectExpr("md5(string(id)) AS line"))
    for _ in range(17):
        table.add(make_lines_df(spark, "a b a"))
    parts = CommitLog(spark, str(tmp_path)).parts()
    assert [(part.first, part.last) for part in parts] == [(0, 0), (1, 16), (17, 17)]
    assert_rows_equal(table.read().filter("cnt > 1"), [("a", 34), ("b", 17)])
    assert_rows_equal(table.read(version=2).filter("cnt > 1"), [("a", 4), ("b", 2)])


@pytest.mark.parametrize(
    "kind", [MovieRatingStats, LatestRatings, RecentLikes, TransitionCounts]
)
def test_read_merges_small_deltas_without_shuffling_base_table(
    spark, configure, medium_dir, tmp_path, kind
):
    table = kind(spark, str(tmp_path))
    table.add(load_ratings(spark, medium_dir))
    table.add(load_ratings(spark, medium_dir).filter("ts % 2000 = 1"))
    configure({SMALL_GROUP_SETTING: "1"})
    assert "LeftAnti" not in executed_plan(table.read())
    expected = collect_rows(table.read())
    configure({SMALL_GROUP_SETTING: "300"})
    assert "LeftAnti, BuildRight" in executed_plan(table.read())
    assert_rows_equal(table.read(), expected)


def test_table_rejects_mixing_batch_and_streaming_writes(spark, odd_dir, tmp_path):
    input_dir = ParquetInputDir(tmp_path / "in", odd_dir, "ratings")
    input_dir.receive(0)
    MovieRatingStats(spark, f"{tmp_path}/merged").add(load_ratings(spark, odd_dir))
    with pytest.raises(ValueError, match="not started by a stream"):
        streams.stream_movie_rating_stats(spark, input_dir.path, f"{tmp_path}/merged")

    streams.stream_movie_rating_stats(spark, input_dir.path, f"{tmp_path}/streamed")
    deliveries_df = load_table(spark, odd_dir, "rating_lines")
    with pytest.raises(ValueError, match="fed by a stream"):
        apply_deliveries(MovieRatingStats(spark, f"{tmp_path}/streamed"), deliveries_df)


@pytest.mark.parametrize(
    "racing", [False, True], ids=["one after the other", "at the same time"]
)
def test_stale_writer_raises_without_data_loss(spark, tmp_path, monkeypatch, racing):
    writer = WordCounts(spark, str(tmp_path))
    stale_writer = WordCounts(spark, str(tmp_path))
    writer.add(make_lines_df(spark, "a"))
    exists = Location.exists
    stub_results = [False] * racing
    with monkeypatch.context() as patch, pytest.raises(StaleTableError):
        patch.setattr(
            Location,
            "exists",
            lambda path: stub_results.pop() if stub_results else exists(path),
        )
        stale_writer.add(make_lines_df(spark, "b"))
    WordCounts(spark, str(tmp_path)).add(make_lines_df(spark, "b"))
    assert_rows_equal(WordCounts(spark, str(tmp_path)).read(), [("a", 1), ("b", 1)])


def test_small_batch_avoids_full_journal_scan(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = TransitionCounts(spark, str(tmp_path))
    table.add(
        make_likes_df(
            spark,
            *((user_id, ts, ts) for user_id in range(3000) for ts in range(10, 90, 10)),
        )
    )

    pruned_df = table.journal_near("likes", make_likes_df(spark, (7, 0, 0)))
    assert 8 <= len(pruned_df.collect()) < 100
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 24_000 / 5
    table.add(make_likes_df(spark, (7, 15, 15)))

    # Corrupt the journal to verify that in-order likes are applied without reading it.
    for file in tmp_path.glob("*/likes/*.parquet"):
        file.write_bytes(b"unreadable")
    table.add(make_likes_df(spark, (7, 99, 99), (5000, 1, 1)))
    expected = [(10, 20, 2999), (10, 15, 1), (15, 20, 1), (80, 99, 1)]
    assert_rows_equal(table.read().filter("cnt != 3000"), expected)
