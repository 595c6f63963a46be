"""Jobs that train movie embeddings from a ratings CSV and export them as CSV.

User and movie ids are parsed as integers unless `text_ids` is set, which keeps them as strings.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.draws import DEFAULT_SEED
from tastemap.operators.embeddings import (
    catalogue_vectors,
    graph_vectors,
    nearest_movies,
    sentence_vectors,
    sequence_vectors,
    stored_sentences,
    walk_vectors,
)
from tastemap.operators.ratings import extract_likes, parse_ratings
from tastemap.operators.skip_gram import SkipGram
from tastemap.operators.transitions import sentence_transition_counts
from tastemap.operators.walks import WALK_COUNT, WALK_LENGTH, WALKS_PER_MOVIE
from tastemap.scratch import materialize, scratch_scope
from tastemap.session import run_concurrently
from tastemap.sources.exports import write_vectors_csv
from tastemap.sources.files import read_ratings_csv, write_table

logger = logging.getLogger(__name__)

# A well-known movie whose nearest neighbours serve as a sanity check of the embeddings.
QUERY_MOVIE = 592


def sequence_embedding(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    vector_size: int = SkipGram.vector_size,
    seed: int = DEFAULT_SEED,
    query_movie: str | int = QUERY_MOVIE,
    multi_line: bool | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Train movie embeddings on each user's time-ordered likes.

    Exports `sequence_vectors`, and writes the query movie's nearest neighbours to
    `sequence_neighbours`. Returns the embeddings, with `neighbour_rank` set for those neighbours.
    """
    with scratch_scope(spark) as keep:
        likes = _read_likes(spark, ratings_path, multi_line, text_ids)
        vectors = sequence_vectors(likes, SkipGram(vector_size=vector_size, seed=seed))
        return keep(
            _write_embeddings_and_neighbours(
                vectors,
                f"{output_path}/sequence",
                _cast_movie_id(query_movie, text_ids),
            )
        )


def graph_embedding(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    walk_count: int = WALK_COUNT,
    walk_length: int = WALK_LENGTH,
    vector_size: int = SkipGram.vector_size,
    seed: int = DEFAULT_SEED,
    query_movie: str | int = QUERY_MOVIE,
    multi_line: bool | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Train movie embeddings on weighted random walks over the graph of consecutive likes.

    Exports `graph_vectors`, and writes the query movie's nearest neighbours to
    `graph_neighbours`. Returns the embeddings, with `neighbour_rank` set for those neighbours.
    """
    settings = SkipGram(vector_size=vector_size, seed=seed)
    with scratch_scope(spark) as keep:
        likes = _read_likes(spark, ratings_path, multi_line, text_ids)
        vectors = graph_vectors(likes, settings, walk_count, walk_length)
        return keep(
            _write_embeddings_and_neighbours(
                vectors, f"{output_path}/graph", _cast_movie_id(query_movie, text_ids)
            )
        )


def catalogue_embedding(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    walks_per_movie: int = WALKS_PER_MOVIE,
    walk_length: int = WALK_LENGTH,
    vector_size: int = SkipGram.vector_size,
    seed: int = DEFAULT_SEED,
    multi_line: bool | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Train graph embeddings on random walks from every movie, including rarely liked ones.

    Exports `catalogue_vectors`.
    """
    settings = SkipGram(vector_size=vector_size, seed=seed)
    with scratch_scope(spark) as keep:
        likes = _read_likes(spark, ratings_path, multi_line, text_ids)
        vectors = keep(catalogue_vectors(likes, settings, walks_per_movie, walk_length))
    write_vectors_csv(vectors, f"{output_path}/catalogue_vectors", "movie_id")
    return vectors


def both_embeddings(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    walk_count: int = WALK_COUNT,
    walk_length: int = WALK_LENGTH,
    vector_size: int = SkipGram.vector_size,
    seed: int = DEFAULT_SEED,
    query_movie: str | int = QUERY_MOVIE,
    multi_line: bool | None = None,
    text_ids: bool = False,
) -> DataFrame:
    """Train sequence and graph embeddings, reading and sorting the ratings only once.

    Writes the outputs of both individual jobs. Returns, for each `model`, the query movie at
    `neighbour_rank` 0 and its nearest neighbours.
    """
    settings = SkipGram(vector_size=vector_size, seed=seed)
    query_movie = _cast_movie_id(query_movie, text_ids)

    def train_and_export(
        model_name: str, train_fn: Callable[..., DataFrame], *args
    ) -> DataFrame:
        ranked = _write_embeddings_and_neighbours(
            train_fn(*args), f"{output_path}/{model_name}", query_movie
        )
        return _get_query_neighbours(model_name, ranked, query_movie)

    with scratch_scope(spark) as keep:
        likes = _read_likes(spark, ratings_path, multi_line, text_ids)
        sentences = stored_sentences(likes, settings)
        edges = sentence_transition_counts(sentences)
        steps = [
            partial(
                train_and_export, "sequence", sentence_vectors, sentences, settings
            ),
            partial(
                train_and_export,
                "graph",
                walk_vectors,
                edges,
                settings,
                walk_count,
                walk_length,
            ),
        ]
        sequence_neighbours, graph_neighbours = run_concurrently(spark, steps)
        return keep(sequence_neighbours.unionByName(graph_neighbours)).orderBy(
            "model", "neighbour_rank"
        )


def _cast_movie_id(movie_id: str | int, text_ids: bool) -> str | int:
    return str(movie_id) if text_ids else int(movie_id)


def _read_likes(
    spark: SparkSession, ratings_path: str, multi_line: bool | None, text_ids: bool
) -> DataFrame:
    ratings = parse_ratings(read_ratings_csv(spark, ratings_path, multi_line), text_ids)
    likes = materialize(extract_likes(ratings))
    if not text_ids and likes.isEmpty():
        logger.warning(
            "%s has no like with whole-number ids. Are its ids text?", ratings_path
        )
    return likes


def _write_embeddings_and_neighbours(
    vectors: DataFrame, prefix: str, query_movie: str | int
) -> DataFrame:
    """Write the embeddings and the query movie's neighbours, and return their left join."""
    neighbours, _ = run_concurrently(
        vectors.sparkSession,
        [
            lambda: write_table(
                nearest_movies(vectors, query_movie), f"{prefix}_neighbours"
            ),
            lambda: write_vectors_csv(vectors, f"{prefix}_vectors", "movie_id"),
        ],
    )
    return vectors.join(neighbours, "movie_id", "left")


def _get_query_neighbours(
    model_name: str, ranked: DataFrame, query_movie: str | int
) -> DataFrame:
    is_query = F.col("movie_id") == query_movie
    candidates = ranked.select(
        F.lit(model_name).alias("model"),
        F.when(is_query, 0).otherwise(F.col("neighbour_rank")).alias("neighbour_rank"),
        "movie_id",
        F.when(is_query, 1.0).otherwise(F.col("cosine")).alias("cosine"),
        "embedding",
    )
    return candidates.filter(F.col("neighbour_rank").isNotNull())
