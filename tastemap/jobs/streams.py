"""Structured Streaming jobs that consume a directory of incoming Parquet files.

By default, a job processes the available files, `files_per_batch` per micro-batch, and stops. If
`every` is set to a trigger interval such as "1 minute", it keeps running. After a restart, it
resumes with exactly-once semantics.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemap.filesystem import Location
from tastemap.operators.catalogue import parse_movies
from tastemap.operators.logistic import Classifier
from tastemap.operators.ratings import parse_ratings
from tastemap.sources.questionnaires import KEY_COLUMN
from tastemap.sources.tables import SCHEMAS
from tastemap.streaming.feeds import run_stream_to_table, read_file_stream, run_stream
from tastemap.streaming.tables import (
    DailyGenreLikes,
    MovieRatingStats,
    RecentLikes,
    TransitionCounts,
    WordCounts,
)


def stream_word_counts(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain token counts from a stream of text lines."""
    lines = read_file_stream(spark, input_path, "line string", files_per_batch)
    return run_stream_to_table(WordCounts(spark, table_path), lines, every)


def stream_movie_rating_stats(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each movie's rating count, mean and variance from a stream of ratings."""
    ratings = _read_rating_stream(spark, input_path, files_per_batch).select(
        "movie_id", "rating"
    )
    return run_stream_to_table(MovieRatingStats(spark, table_path), ratings, every)


def stream_daily_genre_likes(
    spark: SparkSession,
    input_path: str,
    movies_path: str,
    table_path: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count likes per genre and day from a stream of ratings, using a Parquet movie catalogue."""
    table = DailyGenreLikes(
        spark, table_path, parse_movies(spark.read.parquet(movies_path))
    )
    return run_stream_to_table(
        table, _read_rating_stream(spark, input_path, files_per_batch), every
    )


def stream_recent_likes(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each user's five latest likes from a stream of out-of-order ratings."""
    ratings = _read_rating_stream(spark, input_path, files_per_batch)
    return run_stream_to_table(RecentLikes(spark, table_path), ratings, every)


def stream_transition_counts(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the like transition counts from a stream of out-of-order ratings."""
    ratings = _read_rating_stream(spark, input_path, files_per_batch)
    return run_stream_to_table(TransitionCounts(spark, table_path), ratings, every)


def stream_questionnaire_scores(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score a stream of questionnaires with a saved classifier.

    Appends each result to `scores` exactly once. Resuming with a different model raises an error.
    """
    classifier = Classifier.load(spark, model_path)
    _ensure_same_model(spark, classifier, f"{output_path}/model_id")
    questionnaires = read_file_stream(
        spark, input_path, SCHEMAS["survey"], files_per_batch
    )
    scored = classifier.score(questionnaires)
    scores = scored.select(KEY_COLUMN, "probability", "prediction")
    scores_path = f"{output_path}/scores"
    writer = scores.writeStream.format("parquet").options(
        path=scores_path, checkpointLocation=f"{output_path}/checkpoint"
    )
    run_stream(writer, every)
    return spark.read.schema(scores.schema).parquet(scores_path)


def _ensure_same_model(
    spark: SparkSession, classifier: Classifier, marker_dir: str
) -> None:
    model_id = "untrained" if classifier.model is None else classifier.model.uid
    recorded_ids = Location(spark, marker_dir).child_names()
    if not recorded_ids:
        Location(spark, f"{marker_dir}/{model_id}").create_empty_file()
    elif recorded_ids != [model_id]:
        raise ValueError(
            f"The scores so far come from the model {recorded_ids[0]}, not {model_id}."
        )


def _read_rating_stream(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    return parse_ratings(
        read_file_stream(spark, path, SCHEMAS["ratings"], files_per_batch)
    )
