"""Operators on the movie catalogue `(movie_id, title, genres)`, which may contain duplicate ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.text import split_tags
from tastemap.functions.vectors import indices_to_vector
from tastemap.operators.columns import cast_columns
from tastemap.operators.vocabulary import Vocabulary


def parse_movies(raw_df: DataFrame) -> DataFrame:
    """Cast `movie_id` to bigint. Malformed ids become null; no rows are dropped."""
    return cast_columns(raw_df, {"movie_id": "bigint"})


def distinct_movie_ids(movies: DataFrame) -> DataFrame:
    """Return the distinct non-null `movie_id` values."""
    return movies.select("movie_id").dropna().distinct()


def movie_titles(movies: DataFrame) -> DataFrame:
    """Return one `title` per `movie_id`, choosing the first in code point order."""
    return (
        movies.dropna(subset="movie_id")
        .groupBy("movie_id")
        .agg(F.min("title").alias("title"))
    )


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode `genres` into one row per `genre`, without deduplicating."""
    return movies.withColumn("genre", F.explode(split_tags(F.col("genres")))).drop(
        "genres"
    )


def genre_sets(movies: DataFrame) -> DataFrame:
    """Return a sorted array of distinct `genres` for each `movie_id` that has a genre."""
    return _collect_distinct(explode_genres(movies), "genre", "genres")


def genre_vocabulary(movies: DataFrame) -> Vocabulary:
    """Fit a genre vocabulary ordered by frequency across all rows, including those with null ids."""
    return Vocabulary.fit(explode_genres(movies), ["genre"])


def genre_indexes(movies: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the distinct `genre_indexes`, ascending, for each `movie_id` that has a genre."""
    indexed = vocabulary.index(explode_genres(movies), "genre", "genre_index")
    return _collect_distinct(indexed, "genre_index", "genre_indexes")


def multi_hot_genres(movies: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return a sparse multi-hot `genre_vector` for each `movie_id` that has a genre."""
    vector = indices_to_vector(F.col("genre_indexes"), vocabulary.sizes["genre"])
    return genre_indexes(movies, vocabulary).select(
        "movie_id", vector.alias("genre_vector")
    )


def _collect_distinct(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    values = F.sort_array(F.collect_set(input_col))
    return (
        df.dropna(subset="movie_id").groupBy("movie_id").agg(values.alias(output_col))
    )
