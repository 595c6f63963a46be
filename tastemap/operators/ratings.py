"""Parsing, like filtering and data quality checks for the rating log."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.operators.catalogue import distinct_movie_ids
from tastemap.operators.columns import cast_columns
from tastemap.operators.one_hot import is_vector_index
from tastemap.operators.shares import count_in_shares

RATING_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "ts": "bigint",
}

# Bounds of the rating scale, and the minimum rating that counts as a like.
LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0
LIKE_THRESHOLD = 3.5


def parse_ratings(raw_df: DataFrame, string_ids: bool = False) -> DataFrame:
    """Cast `user_id`, `movie_id`, `rating` and `ts`, keeping all rows; invalid values become null.

    With `string_ids`, both id columns are left as unmodified strings.
    """
    columns_to_cast = ("rating", "ts") if string_ids else RATING_TYPES
    return cast_columns(raw_df, {name: RATING_TYPES[name] for name in columns_to_cast})


def parse_and_count_malformed(raw_df: DataFrame) -> DataFrame:
    """Apply `parse_ratings` and add each row's number of failed casts as `malformed_fields`."""
    non_nulls = reduce(
        operator.add, (F.col(name).isNotNull().cast("int") for name in RATING_TYPES)
    )
    parsed = parse_ratings(raw_df.withColumn("_filled", non_nulls))
    return parsed.withColumn("malformed_fields", F.col("_filled") - non_nulls).drop(
        "_filled"
    )


def is_like(min_rating: float = LIKE_THRESHOLD) -> Column:
    """Return whether a parsed rating counts as a like."""
    return F.col("rating") >= min_rating


def filter_liked(ratings: DataFrame, min_rating: float = LIKE_THRESHOLD) -> DataFrame:
    """Return parsed ratings of at least `min_rating`, without validating other columns."""
    return ratings.filter(is_like(min_rating))


def extract_likes(ratings: DataFrame, min_rating: float = LIKE_THRESHOLD) -> DataFrame:
    """Return likes as `(user_id, movie_id, ts)` for sequence building, dropping rows with nulls."""
    return (
        filter_liked(ratings, min_rating).select("user_id", "movie_id", "ts").dropna()
    )


def audit_ratings(raw_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Count the rows of the raw log that fail each data quality check.

    Returns `(check_name, failed_rows, total_rows)`. Duplicate rows are collapsed into counts and
    then aggregated per movie, so neither duplicates nor popular movies skew the catalogue join.
    """
    parsed = parse_ratings(count_in_shares(raw_df.select(*RATING_TYPES), "copies"))
    failures = {name: F.col(name).isNull() for name in RATING_TYPES} | {
        "rating_range": ~F.col("rating").between(LOWEST_RATING, HIGHEST_RATING),
        "id_range": ~is_vector_index(F.col("user_id"))
        | ~is_vector_index(F.col("movie_id")),
    }
    per_movie = parsed.groupBy(F.col("movie_id").alias("movie")).agg(
        *(
            F.sum(F.when(failed, F.col("copies"))).alias(name)
            for name, failed in failures.items()
        ),
        F.sum(F.col("copies") - 1).alias("repeat"),
        F.sum("copies").alias("total_rows"),
    )
    catalogue_ids = distinct_movie_ids(movies).select(F.col("movie_id").alias("listed"))
    is_unmatched = F.col("movie").isNotNull() & F.col("listed").isNull()
    checks = [*failures, "repeat", "unlisted_movie"]
    return (
        per_movie.join(catalogue_ids, F.col("movie") == F.col("listed"), "left")
        .withColumn("unlisted_movie", F.when(is_unmatched, F.col("total_rows")))
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in [*checks, "total_rows"]
            )
        )
        .unpivot("total_rows", checks, "check_name", "failed_rows")
        .select("check_name", "failed_rows", "total_rows")
    )
