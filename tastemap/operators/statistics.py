"""Rating count, mean and variance as partial aggregates that merge without the raw ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.operators.groups import clear_output_partitioning, lookup_join

# A HyperLogLog sketch with 2 ** 12 registers has a relative standard error of 1.6%.
_SKETCH_REGISTER_BITS = 12


def rating_moments(ratings: DataFrame, key_col: str) -> DataFrame:
    """Compute rating moments for each non-null value of `key_col`.

    `rating_count` counts all rows and `rated` counts non-null ratings. `avg_rating` is the mean and
    `squared_error` is the sum of squared deviations from the mean.
    """
    return (
        ratings.filter(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(
            F.count("*").alias("rating_count"),
            F.count("rating").alias("rated"),
            F.avg("rating").alias("avg_rating"),
            (F.var_pop("rating") * F.count("rating")).alias("squared_error"),
        )
    )


def merge_moments(moments: DataFrame, key_col: str) -> DataFrame:
    """Merge partial aggregates from `rating_moments` by `key_col`.

    The pooled mean is computed first, because subtracting sums of squares would lose precision.
    """
    rated_count = F.col("rated")
    mean = F.col("avg_rating")
    pooled_means = moments.groupBy(key_col).agg(
        F.try_divide(F.sum(rated_count * mean), F.sum(rated_count)).alias("joint_mean")
    )
    mean_delta = mean - F.col("joint_mean")
    return (
        clear_output_partitioning(lookup_join(moments, pooled_means, key_col))
        .groupBy(key_col)
        .agg(
            F.sum("rating_count").alias("rating_count"),
            F.sum(rated_count).alias("rated"),
            F.max("joint_mean").alias("avg_rating"),
            F.sum(F.col("squared_error") + rated_count * mean_delta * mean_delta).alias(
                "squared_error"
            ),
        )
    )


def moments_to_stats(moments: DataFrame) -> DataFrame:
    """Convert moments to `rating_count`, `avg_rating` and the sample variance `var_rating`."""
    variance = F.when(F.col("rated") > 1, F.col("squared_error") / (F.col("rated") - 1))
    return moments.withColumn("var_rating", variance).drop("rated", "squared_error")


def rating_stats(ratings: DataFrame, key_col: str) -> DataFrame:
    """Return `(key_col, rating_count, avg_rating, var_rating)`. The count includes null ratings."""
    return moments_to_stats(rating_moments(ratings, key_col))


def approximate_raters(ratings: DataFrame) -> DataFrame:
    """Return `(movie_id, rating_count, approx_raters)`, using HyperLogLog for distinct users."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _SKETCH_REGISTER_BITS))
    return (
        ratings.dropna(subset=["user_id", "movie_id"])
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("rating_count"),
            F.least(estimate, F.count("*")).alias("approx_raters"),
        )
    )
