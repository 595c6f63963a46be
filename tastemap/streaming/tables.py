"""Incremental table implementations. All except `WordCounts` take batches of typed ratings.

No table depends on arrival order, so none needs a watermark: late-arriving rows are fully applied.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.numbers import integer_divide
from tastemap.operators.catalogue import genre_sets
from tastemap.operators.groups import lookup_join, top_k_per_group
from tastemap.operators.ratings import RATING_TYPES, extract_likes
from tastemap.operators.sequences import time_order
from tastemap.operators.statistics import (
    merge_moments,
    rating_moments,
    moments_to_stats,
)
from tastemap.operators.transitions import transition_count_deltas, transition_counts
from tastemap.operators.words import count_words
from tastemap.scratch import materialize
from tastemap.sources.commits import DatasetWriter
from tastemap.streaming.history import SequenceTable
from tastemap.streaming.maintained import IncrementalTable

RECENT_LIKE_COUNT = 5

_SECONDS_PER_DAY = 86_400
# The last second of 2099. Later timestamps are assumed to be in the wrong unit.
_MAX_VALID_TS = 4_102_444_799


class WordCounts(IncrementalTable):
    """Word counts as `(word, cnt)`, from batches with a `line` column."""

    keys = ["word"]

    def summarise(self, batch: DataFrame, write_dataset: DatasetWriter) -> DataFrame:
        return count_words(batch)

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.keys).agg(F.sum("cnt").alias("cnt"))


class MovieRatingStats(IncrementalTable):
    """Rating statistics per movie as `(movie_id, rating_count, avg_rating, var_rating)`."""

    keys = ["movie_id"]

    def summarise(self, batch: DataFrame, write_dataset: DatasetWriter) -> DataFrame:
        return rating_moments(batch, "movie_id")

    def merge(self, df: DataFrame) -> DataFrame:
        return merge_moments(df, "movie_id")

    def present(self, df: DataFrame) -> DataFrame:
        return moments_to_stats(df)


class LatestRatings(IncrementalTable):
    """The latest `(user_id, movie_id, rating, ts)` per key, with ties broken by highest rating."""

    keys = ["user_id", "movie_id"]

    def summarise(self, batch: DataFrame, write_dataset: DatasetWriter) -> DataFrame:
        return self.merge(batch.dropna(subset=list(RATING_TYPES)))

    def merge(self, df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("ts", "rating")).alias("latest")
        merged = df.groupBy(self.keys).agg(latest)
        return merged.select("user_id", "movie_id", "latest.rating", "latest.ts")


class DailyGenreLikes(IncrementalTable):
    """Likes per UTC day and genre as `(like_date, genre, like_count)`, using a static catalogue."""

    keys = ["like_date", "genre"]

    def __init__(self, spark: SparkSession, path: str, movies: DataFrame):
        super().__init__(spark, path)
        self._genres = materialize(genre_sets(movies))

    def summarise(self, batch: DataFrame, write_dataset: DatasetWriter) -> DataFrame:
        like_date = F.date_from_unix_date(
            integer_divide(F.col("ts"), _SECONDS_PER_DAY).cast("int")
        )
        daily_movie_likes = (
            extract_likes(batch)
            .filter(F.col("ts").between(0, _MAX_VALID_TS))
            .groupBy(like_date.alias("like_date"), "movie_id")
            .agg(F.count("*").alias("like_count"))
        )
        with_genres = lookup_join(daily_movie_likes, self._genres, "movie_id")
        return self.merge(with_genres.withColumn("genre", F.explode("genres")))

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.keys).agg(F.sum("like_count").alias("like_count"))


class RecentLikes(IncrementalTable):
    """`(user_id, like_count, last_ts, recent_movie_ids)`, with the last `length` likes oldest first."""

    keys = ["user_id"]

    def __init__(self, spark: SparkSession, path: str, length: int = RECENT_LIKE_COUNT):
        super().__init__(spark, path)
        self._length = length

    def summarise(self, batch: DataFrame, write_dataset: DatasetWriter) -> DataFrame:
        likes = extract_likes(batch)
        newest_first = [column.desc() for column in time_order()]
        recent = top_k_per_group(likes, ["user_id"], newest_first, self._length).select(
            "user_id", F.array(F.struct(*time_order())).alias("recent")
        )
        counts = likes.groupBy("user_id").agg(F.count("*").alias("like_count"))
        return self.merge(counts.unionByName(recent, allowMissingColumns=True))

    def merge(self, df: DataFrame) -> DataFrame:
        newest_first = F.sort_array(F.flatten(F.collect_list("recent")), asc=False)
        return df.groupBy(self.keys).agg(
            F.sum("like_count").alias("like_count"),
            F.slice(newest_first, 1, self._length).alias("recent"),
        )

    def present(self, df: DataFrame) -> DataFrame:
        recent = F.col("recent")
        return df.select(
            "user_id",
            "like_count",
            recent[0]["ts"].alias("last_ts"),
            F.reverse(recent["movie_id"]).alias("recent_movie_ids"),
        )


class TransitionCounts(SequenceTable):
    """`(src, dst, cnt)`. Late likes update adjacent transitions, and zero-count pairs are deleted."""

    keys = ["src", "dst"]

    def summarise(self, batch: DataFrame, write_dataset: DatasetWriter) -> DataFrame:
        likes, history = self.record(batch, write_dataset)
        return (
            transition_counts(likes)
            if history is None
            else transition_count_deltas(history, likes)
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(self.keys)
            .agg(F.sum("cnt").alias("cnt"))
            .filter(F.col("cnt") != 0)
        )

    def compare_with(self, version: int) -> DataFrame:
        """Return `(src, dst, old_cnt, new_cnt)` for each pair in `version` or the latest version."""
        old_counts = self.read(version).withColumnRenamed("cnt", "old_cnt")
        new_counts = self.read().withColumnRenamed("cnt", "new_cnt")
        return old_counts.join(new_counts, self.keys, "full").fillna(
            0, ["old_cnt", "new_cnt"]
        )
