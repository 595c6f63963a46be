"""Base class for incremental tables that depend on each user's like history."""

from abc import ABC

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.functions.draws import random_int_below
from tastemap.operators.groups import lookup_join
from tastemap.operators.ratings import extract_likes
from tastemap.operators.sequences import get_last_n_likes, time_order
from tastemap.scratch import materialize
from tastemap.sources.commits import DatasetWriter
from tastemap.streaming.maintained import IncrementalTable

_LIKES_DATASET = "likes"
_TAILS_DATASET = "tails"
_BUCKET_COUNT = 4096


class SequenceTable(IncrementalTable, ABC):
    """A table with two journals: all likes, and each user's last `context_length` likes (tails).

    In-order likes need only the small tails journal. The full journal is read only for users with
    late-arriving likes. Both are sorted by user bucket, so that scans can skip the row groups of
    unrelated buckets.
    """

    context_length: int = 1

    def record(
        self, batch: DataFrame, write_dataset: DatasetWriter
    ) -> tuple[DataFrame, DataFrame | None]:
        """Append a batch to the journals. Return its likes and the history needed as context."""
        likes = write_dataset(
            _LIKES_DATASET, _rebalance_by_bucket(extract_likes(batch))
        ).drop("bucket")
        write_dataset(_TAILS_DATASET, self.condense(_TAILS_DATASET, likes))
        return likes, self._stored_context(likes) if self.version >= 0 else None

    def condense(self, journal_name: str, entries: DataFrame) -> DataFrame:
        if journal_name == _TAILS_DATASET:
            return _rebalance_by_bucket(get_last_n_likes(entries, self.context_length))
        return (
            _rebalance_by_bucket(entries) if journal_name == _LIKES_DATASET else entries
        )

    def journal_near(self, journal_name: str, users: DataFrame) -> DataFrame:
        """Read the journal entries that share a bucket with any `user_id` in `users`."""
        buckets = [
            str(row[0]) for row in users.select(_user_bucket()).distinct().collect()
        ]
        return self.journal(journal_name).filter(
            f"bucket IN ({', '.join(buckets) or 'NULL'})"
        )

    def _stored_context(self, likes: DataFrame) -> DataFrame:
        sort_key = F.struct(*time_order())
        earliest = likes.groupBy("user_id").agg(F.min(sort_key).alias("earliest"))
        tails = materialize(
            lookup_join(self.journal_near(_TAILS_DATASET, likes), earliest, "user_id")
        )
        late_users = (
            tails.filter(sort_key > F.col("earliest")).select("user_id").distinct()
        )
        full_histories = lookup_join(
            self.journal_near(_LIKES_DATASET, late_users), late_users, "user_id"
        )
        in_order_tails = tails.join(late_users, "user_id", "left_anti")
        return materialize(
            full_histories.select(likes.columns).union(
                in_order_tails.select(likes.columns)
            )
        )


def _user_bucket() -> Column:
    return random_int_below(_BUCKET_COUNT, 0, "user_id").cast("int")


def _rebalance_by_bucket(likes: DataFrame) -> DataFrame:
    """Cluster rows by user bucket. The rebalance hint splits skewed buckets across tasks."""
    bucketed = likes.withColumn("bucket", _user_bucket())
    return bucketed.hint("rebalance", "bucket").sortWithinPartitions("bucket")
