"""Jobs that build feature tables from the movie catalogue and the rating log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.vectors import scalar_to_vector
from tastemap.operators.catalogue import (
    genre_vocabulary,
    multi_hot_genres,
    parse_movies,
)
from tastemap.operators.features import movie_features, rating_features
from tastemap.operators.numeric import BUCKET_COUNT
from tastemap.operators.one_hot import has_encodable_ids, one_hot_encode_ids
from tastemap.operators.ratings import parse_ratings
from tastemap.scratch import materialize, scratch_scope
from tastemap.session import run_concurrently
from tastemap.sources.files import read_movies_csv, read_ratings_csv, write_table


def movie_id_one_hot(
    spark: SparkSession,
    movies_path: str,
    output_path: str,
    multi_line: bool | None = None,
) -> DataFrame:
    """One-hot encode the movie id of each row in the catalogue CSV.

    Writes `encoded_movies`. Rows without a valid id are written unchanged to `rejected_movies`.
    """
    raw = read_movies_csv(spark, movies_path, multi_line)
    with scratch_scope(spark):
        movies = materialize(parse_movies(raw.withColumn("id_text", F.col("movie_id"))))

        def write_rejected() -> DataFrame:
            rejected = movies.filter(~has_encodable_ids(["movie_id"]))
            raw_rejected = rejected.withColumn("movie_id", F.col("id_text")).select(
                raw.columns
            )
            return write_table(raw_rejected, f"{output_path}/rejected_movies")

        def write_encoded() -> DataFrame:
            encoded = one_hot_encode_ids(
                movies, {"movie_id": "movie_vector"}, skip_invalid=True
            )
            return write_table(encoded.drop("id_text"), f"{output_path}/encoded_movies")

        return run_concurrently(spark, [write_encoded, write_rejected])[0]


def genre_multi_hot(
    spark: SparkSession,
    movies_path: str,
    output_path: str,
    multi_line: bool | None = None,
) -> DataFrame:
    """Multi-hot encode the genres of each movie in the catalogue CSV.

    Writes `genre_vectors`, and the index-to-genre mapping to `genre_vocabulary`.
    """
    with scratch_scope(spark):
        movies = _load_movie_genres(spark, movies_path, multi_line)
        vocabulary = genre_vocabulary(movies)
        outputs = {
            "genre_vectors": multi_hot_genres(movies, vocabulary),
            "genre_vocabulary": vocabulary.categories("genre"),
        }
        steps = [
            partial(write_table, outputs[name], f"{output_path}/{name}")
            for name in outputs
        ]
        return run_concurrently(spark, steps)[0]


def movie_rating_features(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    buckets: int = BUCKET_COUNT,
    multi_line: bool | None = None,
) -> DataFrame:
    """Compute each movie's rating statistics, popularity bucket and scaled mean from a ratings CSV.

    Writes `movie_rating_features`, and the ratings with one-hot encoded ids to `encoded_ratings`.
    """

    def write_encoded_ratings(ratings: DataFrame) -> DataFrame:
        vector_cols = {"user_id": "user_vector", "movie_id": "movie_vector"}
        encoded = one_hot_encode_ids(ratings, vector_cols, skip_invalid=True)
        return write_table(encoded, f"{output_path}/encoded_ratings")

    def write_features(ratings: DataFrame) -> DataFrame:
        mean_cols = ("avg_rating", "scaled_avg_rating")
        features = rating_features(ratings, "movie_id", buckets).withColumns(
            {f"{name}_vector": scalar_to_vector(F.col(name)) for name in mean_cols}
        )
        return write_table(features, f"{output_path}/movie_rating_features")

    with scratch_scope(spark):
        parsed_ratings = materialize(
            parse_ratings(read_ratings_csv(spark, ratings_path, multi_line))
        )
        steps = [
            partial(write, parsed_ratings)
            for write in (write_features, write_encoded_ratings)
        ]
        return run_concurrently(spark, steps)[0]


def movie_feature_table(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output_path: str,
    multi_line: bool | None = None,
) -> DataFrame:
    """Join genres and rating statistics for every movie in either the catalogue or ratings CSV.

    Writes `movie_features`.
    """
    ratings = parse_ratings(read_ratings_csv(spark, ratings_path, multi_line))
    with scratch_scope(spark):
        movies = _load_movie_genres(spark, movies_path, multi_line)
        return write_table(
            movie_features(ratings, movies), f"{output_path}/movie_features"
        )


def _load_movie_genres(
    spark: SparkSession, movies_path: str, multi_line: bool | None
) -> DataFrame:
    return materialize(
        parse_movies(read_movies_csv(spark, movies_path, multi_line)).drop("title")
    )
