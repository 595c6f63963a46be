"""Queries on the users' sequences of likes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.text import sequence_to_text
from tastemap.operators import sequences
from tastemap.operators.skip_gram import SkipGram
from tastemap.plans.sql import EDGES_CTE, LIKES_CTE
from tastemap.scratch import materialize, new_scratch_path
from tastemap.sources.exports import read_sequences_text, write_sequences_text
from tastemap.sources.tables import load_likes

USER_SEQUENCES_SQL = f"""
WITH {LIKES_CTE}
SELECT user_id, count(*) AS like_count, string_agg(movie_id, ' ' ORDER BY ts, movie_id) AS movie_ids
FROM likes GROUP BY user_id
"""


def user_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's liked movies in chronological order as a space-separated string."""
    sequences_df = sequences.user_sequences(load_likes(spark, data_dir))
    return sequences_df.withColumn("movie_ids", sequence_to_text(F.col("movie_ids")))


SEQUENCE_TEXT_ROUND_TRIP_SQL = f"""
WITH {LIKES_CTE}
SELECT list(movie_id ORDER BY ts, movie_id) AS movie_ids, count(*) AS like_count
FROM likes GROUP BY user_id
"""


def sequence_text_round_trip(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the sequences to text files and read them back as arrays of movie ids."""
    path = path or new_scratch_path(spark, "sequences")
    write_sequences_text(sequences.user_sequences(load_likes(spark, data_dir)), path)
    reloaded_df = read_sequences_text(spark, path)
    return reloaded_df.withColumn("like_count", F.size("movie_ids").cast("bigint"))


ADJACENT_PAIRS_SQL = f"WITH {EDGES_CTE} SELECT * FROM pairs"


def adjacent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of movies that a user liked consecutively."""
    return sequences.adjacent_pairs(load_likes(spark, data_dir))


CONTEXT_PAIR_COUNTS_SQL = f"""
WITH {LIKES_CTE},
frequent AS (SELECT * FROM likes QUALIFY count(*) OVER (PARTITION BY movie_id) >= 5),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, movie_id) AS position
    FROM frequent)
SELECT least(a.movie_id, b.movie_id) AS movie_a, greatest(a.movie_id, b.movie_id) AS movie_b,
       count(*) AS cnt
FROM (SELECT *, position + unnest([1, 2, 3, 4, 5]) AS later FROM placed) a
JOIN placed b ON a.user_id = b.user_id AND a.later = b.position GROUP BY ALL
"""


def context_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences of liked movies within the skip-gram context window."""
    likes = materialize(load_likes(spark, data_dir))
    return sequences.context_pair_counts(likes, SkipGram.window, SkipGram.min_count)
