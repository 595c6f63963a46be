"""Queries that compute rating features for movies, users and genres."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.vectors import scalar_to_vector
from tastemap.operators import features
from tastemap.operators.numeric import (
    bucketize,
    describe_bucket_boundaries,
    exact_cuts,
    min_max_scale,
)
from tastemap.operators.statistics import approximate_raters, rating_stats
from tastemap.plans.sql import (
    GENRES_CTE,
    LIKES_CTE,
    RATING_STATS_AGGREGATES,
    TYPED_RATINGS_CTE,
    min_max_scale_expr,
)
from tastemap.scratch import materialize, new_scratch_path
from tastemap.sources.files import write_table
from tastemap.sources.tables import load_likes, load_movies, load_ratings

_EXACT_CUTS_CTE = """cuts AS (
    SELECT DISTINCT rating_count AS cut
    FROM (SELECT rating_count, row_number() OVER (ORDER BY rating_count) AS position FROM stats)
    WHERE position IN (
        SELECT (j * (SELECT count(*) FROM stats) + 99) // 100 FROM range(1, 100) r(j)))"""
_COUNT_BUCKET_EXPR = (
    "(SELECT count(*) FROM cuts WHERE cut <= rating_count)::INT AS count_bucket"
)

MOVIE_RATING_STATS_SQL = f"""
WITH {TYPED_RATINGS_CTE}
SELECT movie_id, {RATING_STATS_AGGREGATES} FROM typed WHERE movie_id IS NOT NULL GROUP BY movie_id
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count, mean and variance."""
    return rating_stats(load_ratings(spark, data_dir), "movie_id")


MEAN_RATING_VECTORS_SQL = f"""
SELECT movie_id, [avg_rating] AS avg_rating_vector
FROM ({MOVIE_RATING_STATS_SQL}) WHERE avg_rating IS NOT NULL
"""


def mean_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's mean rating as a size-1 MLlib vector converted to an array."""
    rated_movies = movie_rating_stats(spark, data_dir).dropna(subset="avg_rating")
    vector = scalar_to_vector(F.col("avg_rating"))
    return rated_movies.select(
        "movie_id", vector_to_array(vector).alias("avg_rating_vector")
    )


SCALED_MEAN_RATINGS_SQL = f"""
SELECT movie_id, avg_rating, {min_max_scale_expr("avg_rating")} AS scaled_avg_rating
FROM ({MOVIE_RATING_STATS_SQL})
"""


def scaled_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating, min-max scaled to [0, 1]."""
    means = materialize(
        movie_rating_stats(spark, data_dir).select("movie_id", "avg_rating")
    )
    return min_max_scale(means, "avg_rating", "scaled_avg_rating")


POPULARITY_BUCKETS_SQL = f"""
WITH stats AS ({MOVIE_RATING_STATS_SQL}), {_EXACT_CUTS_CTE}
SELECT movie_id, rating_count, {_COUNT_BUCKET_EXPR} FROM stats
"""


def popularity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each movie to an exact percentile bucket by rating count."""
    counts = materialize(
        movie_rating_stats(spark, data_dir).select("movie_id", "rating_count")
    )
    return bucketize(
        counts, "rating_count", "count_bucket", exact_cuts(counts, "rating_count")
    )


def approx_rating_count_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 99 boundaries that divide movies into 100 buckets by rating count."""
    boundaries = describe_bucket_boundaries(
        movie_rating_stats(spark, data_dir), "rating_count"
    )
    return boundaries.withColumnRenamed("row_count", "movie_count")


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's distinct rater count, which repeat ratings do not inflate."""
    return approximate_raters(load_ratings(spark, data_dir))


def movie_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating statistics, scaled mean and approximate popularity bucket."""
    return features.rating_features(load_ratings(spark, data_dir), "movie_id")


USER_RATING_FEATURES_SQL = f"""
WITH {TYPED_RATINGS_CTE},
stats AS (SELECT user_id, {RATING_STATS_AGGREGATES} FROM typed WHERE user_id IS NOT NULL GROUP BY user_id),
{_EXACT_CUTS_CTE}
SELECT *, {min_max_scale_expr("avg_rating")} AS scaled_avg_rating, {_COUNT_BUCKET_EXPR} FROM stats
"""


def user_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating statistics, scaled mean and exact activity bucket."""
    return features.rating_features(
        load_ratings(spark, data_dir), "user_id", exact=True
    )


MOVIE_FEATURE_TABLE_SQL = f"""
WITH {GENRES_CTE}, stats AS ({MOVIE_RATING_STATS_SQL}),
listings AS (SELECT DISTINCT movie_id, true AS listed FROM catalogue WHERE movie_id IS NOT NULL)
SELECT movie_id, coalesce(listed, false) AS listed, coalesce(genre_indexes, []) AS genre_indexes,
       coalesce(rating_count, 0) AS rating_count, avg_rating,
       {min_max_scale_expr("avg_rating")} AS scaled_avg_rating
FROM listings LEFT JOIN multi_hot USING (movie_id) FULL JOIN stats USING (movie_id)
"""


def movie_feature_table(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write a feature table of genres and rating statistics for every catalogued or rated movie."""
    features_df = features.movie_features(
        load_ratings(spark, data_dir), load_movies(spark, data_dir)
    )
    return write_table(features_df, path or new_scratch_path(spark, "movie-features"))


USER_GENRE_PROFILE_SQL = f"""
WITH {LIKES_CTE}, {GENRES_CTE}
SELECT user_id, genre, count(*) AS like_count, count(*) / max(all_likes) AS like_share
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS all_likes FROM likes)
JOIN movie_genres USING (movie_id) GROUP BY user_id, genre
"""


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's genre preferences as the fraction of their likes in each genre."""
    return features.user_genre_profiles(
        load_likes(spark, data_dir), load_movies(spark, data_dir)
    )


GENRE_RATING_STATS_SQL = f"""
WITH {TYPED_RATINGS_CTE}, {GENRES_CTE}
SELECT genre, count(DISTINCT g.movie_id) AS movie_count, count(t.movie_id) AS rating_count,
       avg(rating) AS avg_rating, var_samp(rating) AS var_rating
FROM movie_genres g LEFT JOIN typed t ON g.movie_id = t.movie_id GROUP BY genre
"""


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's rating count, mean and variance, a fallback for rarely rated movies."""
    return features.genre_rating_stats(
        load_ratings(spark, data_dir), load_movies(spark, data_dir)
    )
