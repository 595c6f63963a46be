"""Loaders for a data directory, which holds one Parquet table of raw values per input."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators.catalogue import parse_movies
from tastemap.operators.ratings import extract_likes, parse_ratings

SCHEMAS = {
    "ratings": "user_id string, movie_id string, rating string, ts string",
    "movies": "movie_id string, title string, genres string",
    "survey": (
        "response_id bigint, affairs bigint, gender string, children string, age double, "
        "yearsmarried double, religiousness bigint, education bigint, occupation bigint, "
        "rating bigint"
    ),
    "text_lines": "file_id bigint, line_no bigint, line string",
    "rating_lines": "delivery_id bigint, line_no bigint, line string",
    "survey_lines": "file_id bigint, line_no bigint, line string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating log with typed columns."""
    return parse_ratings(load_table(spark, data_dir, "ratings"))


def load_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the likes from the rating log."""
    return extract_likes(load_ratings(spark, data_dir))


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie catalogue with typed columns."""
    return parse_movies(load_table(spark, data_dir, "movies"))


def load_questionnaires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled survey responses."""
    return load_table(spark, data_dir, "survey")


def load_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the item embeddings as `(id, vector)`."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return embeddings.select("vec_id", "embedding").toDF("id", "vector")
