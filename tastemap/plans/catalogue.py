"""Queries on the `movies` catalogue table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.vectors import sparse_indexes, sparse_size
from tastemap.operators.catalogue import (
    explode_genres,
    genre_indexes,
    genre_vocabulary,
    multi_hot_genres,
)
from tastemap.operators.genre_neighbours import similar_by_genre
from tastemap.operators.one_hot import MAX_VECTOR_INDEX, one_hot_encode_ids
from tastemap.plans.sql import GENRES_CTE
from tastemap.sources.tables import load_movies

MOVIE_GENRE_ROWS_SQL = f"WITH {GENRES_CTE} SELECT * FROM genre_rows"


def movie_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each catalogue row into one row per genre."""
    return explode_genres(load_movies(spark, data_dir))


GENRE_INDEX_SQL = f"""
WITH {GENRES_CTE} SELECT *, (count(*) OVER ())::INT AS vocabulary_size FROM vocabulary
"""


def genre_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's count and multi-hot vector index, along with the vocabulary size."""
    vocabulary = genre_vocabulary(load_movies(spark, data_dir))
    genres = vocabulary.categories("genre").toDF("genre", "cnt", "genre_index")
    return genres.withColumn("vocabulary_size", F.lit(vocabulary.sizes["genre"]))


GENRE_VOCABULARY_SIZE_SQL = f"""
WITH {GENRES_CTE} SELECT max(genre_index) + 1 AS vocabulary_size FROM vocabulary
"""


def genre_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary size, which is the dimension of a genre vector."""
    vocabulary = genre_vocabulary(load_movies(spark, data_dir))
    return vocabulary.table.agg((F.max("category_index") + 1).alias("vocabulary_size"))


MOVIE_GENRE_INDEXES_SQL = f"WITH {GENRES_CTE} SELECT * FROM multi_hot"


def movie_genre_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary indices of each movie's genres."""
    movies = load_movies(spark, data_dir)
    return genre_indexes(movies, genre_vocabulary(movies))


GENRE_MULTI_HOT_SQL = f"""
WITH {GENRES_CTE}
SELECT movie_id, (SELECT count(*) FROM vocabulary)::INT AS vector_size, genre_indexes
FROM multi_hot
"""


def genre_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and active indices of each movie's sparse multi-hot genre vector."""
    movies = load_movies(spark, data_dir)
    return describe_genre_vectors(multi_hot_genres(movies, genre_vocabulary(movies)))


def describe_genre_vectors(encoded: DataFrame) -> DataFrame:
    """Replace `genre_vector` with `vector_size` and `genre_indexes` columns."""
    vector = F.col("genre_vector")
    vector_fields = {
        "vector_size": sparse_size(vector),
        "genre_indexes": sparse_indexes(vector),
    }
    return encoded.withColumns(vector_fields).drop(vector)


MOVIE_ID_ONE_HOT_SQL = f"""
WITH {GENRES_CTE}
SELECT *, (max(movie_id) OVER () + 1)::INT AS vector_size, movie_id::INT AS hot_index
FROM catalogue WHERE movie_id BETWEEN 0 AND {MAX_VECTOR_INDEX}
"""


def movie_id_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot vector size and active index for each catalogue row with a valid id."""
    movies = load_movies(spark, data_dir)
    return describe_id_vectors(
        one_hot_encode_ids(movies, {"movie_id": "movie_vector"}, skip_invalid=True)
    )


def describe_id_vectors(encoded: DataFrame) -> DataFrame:
    """Replace `movie_vector` with `vector_size` and `hot_index` columns."""
    vector = F.col("movie_vector")
    vector_fields = {
        "vector_size": sparse_size(vector),
        "hot_index": sparse_indexes(vector)[0],
    }
    return encoded.withColumns(vector_fields).drop(vector)


SIMILAR_MOVIES_BY_GENRE_SQL = f"""
WITH {GENRES_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS size FROM movie_genres),
scored AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id,
           sqrt(count(*) * count(*) / (a.size * b.size)) AS cosine
    FROM sized a JOIN sized b ON a.genre = b.genre AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.size, b.size)
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY cosine DESC, neighbour_id))::INT
           AS neighbour_rank,
       neighbour_id, cosine
FROM scored QUALIFY neighbour_rank <= 10
"""


def similar_movies_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 10 nearest neighbours by genre cosine similarity. Needs no ratings."""
    return similar_by_genre(load_movies(spark, data_dir))
