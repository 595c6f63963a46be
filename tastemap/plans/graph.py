"""Queries and random walks on the transition graph of consecutive likes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.draws import DEFAULT_SEED
from tastemap.jobs.embeddings import QUERY_MOVIE
from tastemap.operators import transitions, walk_analysis
from tastemap.operators.sequences import get_latest_likes
from tastemap.operators.skip_gram import SkipGram
from tastemap.operators.walks import WalkGraph
from tastemap.plans.sql import EDGES_CTE, GENRES_CTE
from tastemap.scratch import materialize
from tastemap.sources.tables import load_likes, load_movies

TRANSITION_COUNTS_SQL = f"WITH {EDGES_CTE} SELECT * FROM edges"


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between consecutively liked movies."""
    return transitions.transition_counts(load_likes(spark, data_dir))


TRANSITION_PROBABILITIES_SQL = f"""
WITH {EDGES_CTE} SELECT *, cnt / sum(cnt) OVER (PARTITION BY src) AS prob FROM edges
"""


def transition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition probabilities between consecutively liked movies."""
    return transitions.with_probabilities(transition_counts(spark, data_dir))


START_DISTRIBUTION_SQL = f"""
WITH {EDGES_CTE}
SELECT src AS movie_id, count(*) AS out_cnt, count(*) / (SELECT count(*) FROM pairs) AS prob
FROM pairs GROUP BY src
"""


def start_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's probability of starting a random walk."""
    return transitions.start_distribution(transition_counts(spark, data_dir))


GENRE_TRANSITIONS_SQL = f"""
WITH {EDGES_CTE}, {GENRES_CTE}
SELECT a.genre AS src_genre, b.genre AS dst_genre, count(*) AS cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY a.genre) AS prob
FROM pairs JOIN movie_genres a ON a.movie_id = src JOIN movie_genres b ON b.movie_id = dst
GROUP BY a.genre, b.genre
"""


def genre_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre-to-genre transition counts and probabilities."""
    edges = transition_counts(spark, data_dir)
    return transitions.genre_transitions(edges, load_movies(spark, data_dir))


EMBEDDING_COVERAGE_SQL = f"""
WITH {EDGES_CTE}, {GENRES_CTE},
known AS (SELECT movie_id FROM likes UNION SELECT movie_id FROM catalogue)
SELECT movie_id, EXISTS (FROM catalogue c WHERE c.movie_id = k.movie_id) AS listed,
       like_count, like_count >= 5 AS in_vocabulary, successors, predecessors,
       predecessors > 0 AND successors = 0 AS dead_end
FROM known k, LATERAL (
    SELECT (SELECT count(*) FROM likes l WHERE l.movie_id = k.movie_id) AS like_count,
           (SELECT count(*) FROM edges WHERE src = k.movie_id) AS successors,
           (SELECT count(*) FROM edges WHERE dst = k.movie_id) AS predecessors)
WHERE movie_id IS NOT NULL
"""


def embedding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which movies have too few likes to get an embedding and which are sink nodes."""
    likes = load_likes(spark, data_dir)
    movies = load_movies(spark, data_dir)
    return transitions.embedding_coverage(likes, movies, SkipGram.min_count)


def walk_starts(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample the start movies for 20,000 walks in proportion to weighted out-degree."""
    return WalkGraph(transition_counts(spark, data_dir), seed).draw_starts()


def walk_step(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one weighted random walk step from each user's latest like."""
    likes = materialize(load_likes(spark, data_dir))
    start_nodes = get_latest_likes(likes).select(
        "user_id", F.col("movie_id").alias("src")
    )
    return WalkGraph(transitions.transition_counts(likes), seed).step(
        start_nodes, ["user_id"]
    )


def random_walks(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate 20,000 weighted random walks of up to 10 movies."""
    return WalkGraph(transition_counts(spark, data_dir), seed).random_walks()


def walks_from_every_movie(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate five walks from every movie, so coverage holds for any catalogue size."""
    return WalkGraph(transition_counts(spark, data_dir), seed).walks_from_every_movie()


WALK_VISIT_EXPECTATION_SQL = f"""
WITH RECURSIVE steps AS ({TRANSITION_PROBABILITIES_SQL}),
standing(place, movie_id, chance) AS (
    SELECT 1, movie_id, prob FROM ({START_DISTRIBUTION_SQL})
    UNION ALL
    SELECT place + 1, dst, sum(chance * prob) FROM standing JOIN steps ON src = movie_id
    WHERE place < 10 GROUP BY place, dst)
SELECT movie_id, sum(chance) AS expected_visits,
       sum(CASE WHEN place = 10 OR movie_id NOT IN (SELECT src FROM steps) THEN chance ELSE 0 END)
           AS end_prob
FROM standing GROUP BY movie_id
"""


def walk_visit_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's exact expected visits per walk, to help choose the number of walks."""
    return walk_analysis.expected_visits(transition_counts(spark, data_dir))


def movie_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's personalized PageRank score in the weighted transition graph."""
    return walk_analysis.personalized_pagerank(transition_counts(spark, data_dir))


MOVIES_WITHIN_WALK_REACH_SQL = f"""
WITH RECURSIVE {EDGES_CTE},
visits(movie_id, hops) AS (
    SELECT {QUERY_MOVIE}::BIGINT, 0 FROM edges WHERE {QUERY_MOVIE} IN (src, dst)
    UNION
    SELECT dst, hops + 1 FROM visits JOIN edges ON src = movie_id WHERE hops < 9),
reached AS (SELECT movie_id, min(hops) AS hops FROM visits GROUP BY movie_id)
SELECT *, (SELECT min(src) FROM edges JOIN reached p ON p.movie_id = src
           WHERE dst = r.movie_id AND p.hops = r.hops - 1) AS previous_id
FROM reached r
"""


def movies_within_walk_reach(
    spark: SparkSession, data_dir: str, origin: int = QUERY_MOVIE
) -> DataFrame:
    """Return every movie reachable by a walk from `origin`, with its shortest-path hop count."""
    return walk_analysis.find_reachable_nodes(
        transition_counts(spark, data_dir), origin
    )


def transition_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weakly connected components of the transition graph.

    Walks never cross components, so embeddings from different components are not comparable.
    """
    return walk_analysis.connected_components(transition_counts(spark, data_dir))
