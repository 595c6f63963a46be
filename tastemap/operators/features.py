"""Movie, user and genre feature tables built from the parsed ratings and catalogue."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.operators.catalogue import (
    genre_indexes,
    genre_sets,
    genre_vocabulary,
    distinct_movie_ids,
)
from tastemap.operators.groups import lookup_join
from tastemap.operators.numeric import (
    BUCKET_COUNT,
    MinMaxScaler,
    QuantileBucketer,
    min_max_scale,
)
from tastemap.operators.shares import aggregate_in_shares
from tastemap.operators.statistics import (
    merge_moments,
    rating_moments,
    rating_stats,
    moments_to_stats,
)
from tastemap.scratch import materialize


@dataclass(frozen=True)
class RatingFeatureEncoder:
    """Scales and buckets rating statistics using the fitted min/max bounds and cut points."""

    scaler: MinMaxScaler
    bucketer: QuantileBucketer

    @classmethod
    def fit(
        cls, stats: DataFrame, buckets: int = BUCKET_COUNT, exact: bool = False
    ) -> "RatingFeatureEncoder":
        bucketer = QuantileBucketer.fit(stats, "rating_count", buckets, exact)
        return cls(MinMaxScaler.fit(stats, "avg_rating"), bucketer)

    def transform(self, stats: DataFrame) -> DataFrame:
        scaled = self.scaler.transform(stats, "avg_rating", "scaled_avg_rating")
        return self.bucketer.transform(scaled, "rating_count", "count_bucket")


def rating_features(
    ratings: DataFrame, key: str, buckets: int = BUCKET_COUNT, exact: bool = False
) -> DataFrame:
    """Compute rating statistics per `key`, plus `scaled_avg_rating` and `count_bucket`.

    Buckets are roughly equal-frequency. Cut points are approximate quantiles unless `exact` is set.
    """
    stats = materialize(rating_stats(ratings, key))
    return RatingFeatureEncoder.fit(stats, buckets, exact).transform(stats)


def movie_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return genre indexes and rating statistics for every movie in the catalogue or ratings."""
    stats = materialize(rating_stats(ratings, "movie_id").drop("var_rating"))
    catalogue = (
        distinct_movie_ids(movies)
        .withColumn("listed", F.lit(True))
        .join(genre_indexes(movies, genre_vocabulary(movies)), "movie_id", "left")
    )
    scaled = min_max_scale(stats, "avg_rating", "scaled_avg_rating")
    return catalogue.join(scaled, "movie_id", "full").select(
        "movie_id",
        F.col("listed").isNotNull().alias("listed"),
        F.coalesce("genre_indexes", F.array()).alias("genre_indexes"),
        F.coalesce("rating_count", F.lit(0)).alias("rating_count"),
        "avg_rating",
        "scaled_avg_rating",
    )


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `(genre, movie_count, rating_count, avg_rating, var_rating)` for every genre.

    Ratings are pre-aggregated per movie to avoid joining the full ratings table.
    """
    movie_genres = genre_sets(movies).select(
        "movie_id", F.explode("genres").alias("genre")
    )
    moments = materialize(
        lookup_join(
            movie_genres, rating_moments(ratings, "movie_id"), "movie_id", "left"
        )
    )
    movie_counts = moments.groupBy("genre").agg(F.count("*").alias("movie_count"))
    stats = moments_to_stats(merge_moments(moments, "genre")).fillna(
        {"rating_count": 0}
    )
    return movie_counts.join(stats, "genre")


def user_genre_profiles(likes: DataFrame, movies: DataFrame) -> DataFrame:
    """Average the multi-hot genres of each user's likes: `(user_id, genre, like_count, like_share)`.

    Likes are co-located by user before genres are exploded. Each like also counts towards a null
    sentinel genre, so the user's total is computed in the same pass.
    """
    likes = likes.select("user_id", "movie_id")
    with_genres = lookup_join(likes, genre_sets(movies), "movie_id", "left").drop(
        "movie_id"
    )
    return aggregate_in_shares(
        with_genres, ["user_id"], _genre_shares, sized_like=likes
    )


def _genre_shares(likes: DataFrame) -> DataFrame:
    genres_with_sentinel = F.array_append(
        F.coalesce("genres", F.array()), F.lit(None).cast("string")
    )
    counts = (
        likes.select("user_id", F.explode(genres_with_sentinel).alias("genre"))
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("like_count"))
    )
    total_likes = F.max("like_count").over(Window.partitionBy("user_id"))
    shares = counts.withColumn("like_share", F.col("like_count") / total_likes)
    return shares.filter(F.col("genre").isNotNull())
