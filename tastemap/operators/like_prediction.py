"""Evaluate popularity, mean ratings and genres as predictors of whether a rating is a like."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.functions.vectors import indices_to_vector
from tastemap.operators.catalogue import genre_indexes, genre_vocabulary
from tastemap.operators.groups import lookup_join
from tastemap.operators.logistic import fit_logistic, predict_positive_probability
from tastemap.operators.numeric import exact_quantile
from tastemap.operators.ratings import is_like
from tastemap.operators.roc import (
    approximate_auc,
    to_scored_observations,
    roc_auc,
    roc_curve,
)
from tastemap.operators.splits import TRAIN_SHARE
from tastemap.scratch import materialize


def popularity_roc_curve(ratings: DataFrame) -> DataFrame:
    """Compute the ROC curve, scoring each rating by its movie's rating count."""
    per_movie = (
        ratings.dropna(subset=["movie_id", "rating"])
        .groupBy("movie_id")
        .agg(F.count("*").alias("score"), *_label_counts(F.lit(True)))
    )
    return roc_curve(per_movie)


def mean_rating_auc(ratings: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Estimate ROC AUC, scoring each rating by the sum of its movie's and user's mean ratings."""
    scored = valid_ratings = materialize(
        ratings.select("user_id", "movie_id", "rating").dropna()
    )
    for key, mean_column in (("movie_id", "movie_mean"), ("user_id", "user_mean")):
        means = materialize(
            valid_ratings.groupBy(key).agg(F.avg("rating").alias(mean_column))
        )
        scored = lookup_join(scored, means, key)
    score = F.col("movie_mean") + F.col("user_mean")
    return approximate_auc(
        to_scored_observations(scored, score, is_like()), relative_error
    )


def genre_like_model(
    ratings: DataFrame, movies: DataFrame, train_ratio: float = TRAIN_SHARE
) -> DataFrame:
    """Predict likes from genres, training on the earliest ratings and testing on the rest.

    Returns `(movie_id, train_rows, test_rows, probability, test_auc)`. Movies with the same genres
    share a feature vector, so the solver trains on two weighted rows per genre combination and
    does not rescan the rating log on each iteration.
    """
    valid_df = materialize(ratings.select("movie_id", "rating", "ts").dropna())
    is_train = F.col("ts") <= F.lit(
        exact_quantile(valid_df, "ts", Fraction(str(train_ratio)))
    )
    vocabulary = genre_vocabulary(movies)
    per_movie = materialize(
        valid_df.groupBy("movie_id")
        .agg(*_label_counts(is_train, "train_"), *_label_counts(~is_train))
        .join(genre_indexes(movies, vocabulary), "movie_id", "left")
        .withColumn("genre_indexes", F.coalesce("genre_indexes", F.array()))
    )

    num_features = max(vocabulary.sizes["genre"], 1)
    features = indices_to_vector(F.col("genre_indexes"), num_features).alias("features")
    weights = F.array(F.sum("train_negatives"), F.sum("train_positives"))
    train_df = materialize(
        per_movie.groupBy("genre_indexes")
        .agg(weights.alias("weights"))
        .select("genre_indexes", F.posexplode("weights").alias("label", "weight"))
        .filter(F.col("weight") > 0)
        .select("label", "weight", features)
    )
    model = fit_logistic(train_df, num_features)

    scored = materialize(
        predict_positive_probability(model, per_movie.select("*", features))
    )
    auc = (
        roc_auc(scored.withColumn("score", F.col("probability"))).select("auc").scalar()
    )
    return scored.select(
        "movie_id",
        (F.col("train_positives") + F.col("train_negatives")).alias("train_rows"),
        (F.col("positives") + F.col("negatives")).alias("test_rows"),
        "probability",
        auc.alias("test_auc"),
    )


def _label_counts(condition: Column, prefix: str = "") -> list[Column]:
    """Build aggregates counting positives (likes) and negatives among rows matching `condition`."""
    return [
        F.count_if(condition & is_like()).alias(f"{prefix}positives"),
        F.count_if(condition & ~is_like()).alias(f"{prefix}negatives"),
    ]
