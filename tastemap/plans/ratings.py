"""Queries that clean, validate and encode the rating log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.vectors import sparse_indexes, sparse_size
from tastemap.operators.columns import project_columns
from tastemap.operators.one_hot import MAX_VECTOR_INDEX, one_hot_encode_ids
from tastemap.operators.ratings import (
    audit_ratings,
    filter_liked,
    parse_and_count_malformed,
)
from tastemap.plans.sql import (
    GENRES_CTE,
    TYPED_RATINGS_CTE,
    parse_finite_double_expr,
    parse_bigint_expr,
)
from tastemap.sources.files import RATINGS_HEADER
from tastemap.sources.tables import load_movies, load_ratings, load_table

RATINGS_IN_FILE_LAYOUT_SQL = """
SELECT user_id AS "userId", movie_id AS "movieId", rating, ts AS "timestamp" FROM ratings
"""


def ratings_in_file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ratings with columns renamed to match the CSV header."""
    column_mapping = {header: name for name, header in RATINGS_HEADER.items()}
    return project_columns(load_table(spark, data_dir, "ratings"), column_mapping)


TYPED_RATINGS_SQL = f"""
WITH parsed AS (
    SELECT {parse_bigint_expr("user_id")} AS user_id, {parse_bigint_expr("movie_id")} AS movie_id,
           {parse_finite_double_expr("rating")} AS rating, {parse_bigint_expr("ts")} AS ts,
           list_count([r.user_id, r.movie_id, r.rating, r.ts]) AS filled
    FROM ratings r)
SELECT user_id, movie_id, rating, ts,
       (filled - list_count([user_id, movie_id, rating, ts]))::INT AS malformed_fields
FROM parsed
"""


def typed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ratings into typed columns and count the malformed fields in each row."""
    return parse_and_count_malformed(load_table(spark, data_dir, "ratings"))


LIKED_RATINGS_SQL = f"WITH {TYPED_RATINGS_CTE} SELECT * FROM typed WHERE rating >= 3.5"


def liked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings at or above the like threshold."""
    return filter_liked(load_ratings(spark, data_dir))


RATING_INPUT_AUDIT_SQL = f"""
WITH {TYPED_RATINGS_CTE}, {GENRES_CTE},
failures AS (
    SELECT count(*) - count(user_id) AS user_id, count(*) - count(movie_id) AS movie_id,
           count(*) - count(rating) AS rating, count(*) - count(ts) AS ts,
           count(*) FILTER (t.rating < 0.5 OR t.rating > 5) AS rating_range,
           count(*) FILTER (t.user_id NOT BETWEEN 0 AND {MAX_VECTOR_INDEX}
                            OR t.movie_id NOT BETWEEN 0 AND {MAX_VECTOR_INDEX}) AS id_range,
           count(movie_id) - count(listed) AS unlisted_movie,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS "repeat",
           count(*) AS total_rows
    FROM typed t
    LEFT JOIN (SELECT DISTINCT movie_id AS listed FROM catalogue) ON listed = t.movie_id)
SELECT check_name, failed_rows, total_rows
FROM failures UNPIVOT (failed_rows FOR check_name IN (
    user_id, movie_id, rating, ts, rating_range, id_range, unlisted_movie, "repeat"))
"""


def rating_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that jobs would drop, fail to encode or fail to match to the catalogue."""
    return audit_ratings(
        load_table(spark, data_dir, "ratings"), load_movies(spark, data_dir)
    )


RATING_IDS_ONE_HOT_SQL = f"""
WITH {TYPED_RATINGS_CTE}
SELECT user_id::INT AS user_index, (max(user_id) OVER () + 1)::INT AS user_vector_size,
       movie_id::INT AS movie_index, (max(movie_id) OVER () + 1)::INT AS movie_vector_size,
       rating, ts
FROM typed
WHERE user_id BETWEEN 0 AND {MAX_VECTOR_INDEX} AND movie_id BETWEEN 0 AND {MAX_VECTOR_INDEX}
"""


def rating_ids_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index and size of each encodable rating's user and movie vectors."""
    output_columns = {"user_id": "user_vector", "movie_id": "movie_vector"}
    encoded_df = one_hot_encode_ids(
        load_ratings(spark, data_dir), output_columns, skip_invalid=True
    )
    user_vector, movie_vector = map(F.col, output_columns.values())
    return encoded_df.select(
        sparse_indexes(user_vector)[0].alias("user_index"),
        sparse_size(user_vector).alias("user_vector_size"),
        sparse_indexes(movie_vector)[0].alias("movie_index"),
        sparse_size(movie_vector).alias("movie_vector_size"),
        "rating",
        "ts",
    )
