"""Queries that recommend what to watch next from the transition graph of consecutive likes."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators.next_movie import (
    held_out_hit_rates,
    suggest_next_movies,
    top_successors,
)
from tastemap.operators.transitions import transition_counts
from tastemap.plans.sql import EDGES_CTE, GENRES_CTE
from tastemap.sources.tables import load_likes, load_movies, load_ratings

NEXT_MOVIE_TOP_TEN_SQL = f"""
WITH {EDGES_CTE}, {GENRES_CTE}
SELECT src, (row_number() OVER (PARTITION BY src ORDER BY cnt DESC, dst))::INT AS next_rank, dst,
       (SELECT min(title) FROM catalogue WHERE movie_id = dst) AS title, cnt, prob
FROM (SELECT *, cnt / sum(cnt) OVER (PARTITION BY src) AS prob FROM edges)
WHERE src <> dst QUALIFY next_rank <= 10
"""


def next_movie_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies most often liked after each movie, with their titles."""
    edges = transition_counts(load_likes(spark, data_dir))
    return top_successors(edges, load_movies(spark, data_dir))


USER_NEXT_MOVIE_SUGGESTIONS_SQL = f"""
WITH {EDGES_CTE},
latest AS (SELECT user_id, last(movie_id ORDER BY ts, movie_id) AS src FROM likes GROUP BY user_id)
SELECT l.user_id,
       (row_number() OVER (PARTITION BY l.user_id ORDER BY cnt DESC, dst))::INT AS suggestion_rank,
       src AS last_movie_id, dst AS movie_id, cnt
FROM latest l JOIN edges USING (src)
ANTI JOIN typed t ON t.user_id = l.user_id AND t.movie_id = dst
QUALIFY suggestion_rank <= 10
"""


def user_next_movie_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top successors of each user's latest like, excluding movies they have rated."""
    return suggest_next_movies(load_ratings(spark, data_dir))


NEXT_MOVIE_HIT_RATE_SQL = f"""
WITH {EDGES_CTE},
marked AS (SELECT *, pair_no = max(pair_no) OVER (PARTITION BY user_id) AS held_out FROM pairs),
ranks AS (
    SELECT src, dst, row_number() OVER (PARTITION BY src ORDER BY count(*) DESC, dst) AS rank
    FROM marked WHERE NOT held_out GROUP BY src, dst),
tested AS (SELECT rank FROM marked LEFT JOIN ranks USING (src, dst) WHERE held_out),
counted AS (
    SELECT k, (SELECT count(*) FROM tested) AS user_count,
           (SELECT count(*) FROM tested WHERE rank <= k) AS hits
    FROM (VALUES (1), (5), (10), (20)) cutoffs(k))
SELECT *, hits / nullif(user_count, 0) AS hit_rate FROM counted
"""


def next_movie_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition graph's hit rate at k, holding out each user's last like."""
    return held_out_hit_rates(load_likes(spark, data_dir))
