"""Chronological like sequences per user, and the movie pairs derived from them.

The operators take likes as non-null `(user_id, movie_id, ts)` rows. Timestamp ties are broken by
movie id, and duplicate likes are kept. Highly active users are split across several tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.functions.numbers import integer_divide
from tastemap.operators.groups import (
    clear_output_partitioning,
    lookup_join,
    top_k_per_group,
)
from tastemap.operators.ordered import Lag, with_skew_slices, with_window_columns
from tastemap.operators.shares import count_in_shares
from tastemap.scratch import materialize

# Longer sequences are stored for training as overlapping chunks of this many movies.
SENTENCE_LENGTH = 1000


def time_order() -> list[Column]:
    """Return the sort key for a user's sequence."""
    return [F.col("ts"), F.col("movie_id")]


def with_previous_like(
    likes: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Add `previous_id`, the previously liked movie; null for the first like of a sequence."""
    lags = {"previous_id": Lag("movie_id")}
    return with_window_columns(likes, keys, time_order(), preceding=lags)


def with_distance_from_end(likes: DataFrame) -> DataFrame:
    """Add `from_end`, which is 1 for a user's last like, and `next_id`, the movie liked next."""
    return with_window_columns(
        likes,
        ["user_id"],
        [F.bitwise_not(column) for column in time_order()],
        running={"from_end": F.lit(1)},
        preceding={"next_id": Lag("movie_id")},
    )


def adjacent_pairs(likes: DataFrame) -> DataFrame:
    """Return `(user_id, pair_no, src, dst)` for each pair of consecutive likes by a user."""
    windowed = with_window_columns(
        likes,
        ["user_id"],
        time_order(),
        running={"position": F.lit(1)},
        preceding={"src": Lag("movie_id")},
    )
    return windowed.filter(F.col("src").isNotNull()).select(
        "user_id",
        (F.col("position") - 1).alias("pair_no"),
        "src",
        F.col("movie_id").alias("dst"),
    )


def get_latest_likes(likes: DataFrame) -> DataFrame:
    """Return each user's latest like as `(user_id, movie_id, ts)`."""
    latest = likes.groupBy("user_id").agg(
        F.max(F.struct(*time_order())).alias("latest")
    )
    return latest.select("user_id", "latest.movie_id", "latest.ts")


def get_last_n_likes(likes: DataFrame, n: int) -> DataFrame:
    """Return each user's last `n` likes."""
    return top_k_per_group(
        likes, ["user_id"], [column.desc() for column in time_order()], n
    )


def get_affected_history(
    history: DataFrame, new_likes: DataFrame, context_length: int
) -> DataFrame:
    """Return `history` starting `context_length` likes before each user's earliest new like."""
    sort_key = F.struct(*time_order())
    earliest = new_likes.groupBy("user_id").agg(F.min(sort_key).alias("earliest"))
    affected = lookup_join(history, materialize(earliest), "user_id")
    is_prior = sort_key < F.col("earliest")
    context = get_last_n_likes(
        clear_output_partitioning(affected.filter(is_prior)), context_length
    )
    return context.union(affected.filter(~is_prior)).drop("earliest")


def like_sentences(
    likes: DataFrame, window: int, length: int = SENTENCE_LENGTH
) -> DataFrame:
    """Split each sequence into `(user_id, lead, movie_ids)` chunks of at most `length` likes.

    `movie_ids` is prefixed with the `lead` likes preceding the chunk (at most `window`). This
    overlap ensures that any two likes within a window co-occur in the later like's chunk.
    """
    lags = {
        f"back_{distance}": Lag("movie_id", distance)
        for distance in range(window, 0, -1)
    }
    ranked = with_window_columns(
        likes,
        ["user_id"],
        time_order(),
        running={"position": F.lit(1)},
        preceding=lags,
        slice_column="slice",
    )
    chunks = ranked.groupBy(
        "user_id", "slice", integer_divide(F.col("position") - 1, length)
    ).agg(
        F.array_compact(F.array(*(F.min_by(name, "position") for name in lags))).alias(
            "before"
        ),
        F.sort_array(F.collect_list(F.struct("position", "movie_id")))[
            "movie_id"
        ].alias("own"),
    )
    return chunks.select(
        "user_id",
        F.size("before").alias("lead"),
        F.concat("before", "own").alias("movie_ids"),
    )


def user_sequences(likes: DataFrame) -> DataFrame:
    """Collect each user's full sequence into one `(user_id, like_count, movie_ids)` row.

    Typical users need one shuffle. Highly active users are sorted in slices that are then
    concatenated, but the output row still holds the user's entire history. Intended for export;
    the other operators work on likes or sentences and never build the full sequence.
    """
    sorted_likes = F.sort_array(F.collect_list(F.struct(*time_order())))
    sliced = with_skew_slices(likes, ["user_id"], time_order(), "slice")
    chunks = sliced.groupBy("user_id", "slice").agg(
        sorted_likes["movie_id"].alias("movie_ids")
    )

    is_unsplit = F.col("slice").isNull()
    sorted_chunks = F.sort_array(F.collect_list(F.struct("slice", "movie_ids")))
    merged = (
        chunks.filter(~is_unsplit)
        .groupBy("user_id")
        .agg(F.flatten(sorted_chunks["movie_ids"]))
    )
    like_count = F.size("movie_ids").cast("bigint").alias("like_count")
    sequences = chunks.filter(is_unsplit).drop("slice").union(merged)
    return sequences.select("user_id", like_count, "movie_ids")


def context_pairs(likes: DataFrame, window: int) -> DataFrame:
    """Return `(movie_id, earlier_id)` for each pair of a user's likes at most `window` apart."""
    lags = {
        f"back_{distance}": Lag("movie_id", distance)
        for distance in range(1, window + 1)
    }
    windowed = with_window_columns(likes, ["user_id"], time_order(), preceding=lags)
    contexts = materialize(windowed.select("movie_id", *lags))
    pairs = contexts.select("movie_id", F.explode(F.array(*lags)).alias("earlier_id"))
    return pairs.filter(F.col("earlier_id").isNotNull())


def like_counts(likes: DataFrame) -> DataFrame:
    """Return the `like_count` for each liked `movie_id`."""
    return likes.groupBy("movie_id").agg(F.count("*").alias("like_count"))


def context_pair_counts(likes: DataFrame, window: int, min_count: int) -> DataFrame:
    """Count co-occurrences within a context window as `(movie_a, movie_b, cnt)`, smaller id first.

    Movies with fewer than `min_count` likes are filtered out before pairing.
    """
    frequent_movies = like_counts(likes).filter(F.col("like_count") >= min_count)
    pairs = context_pairs(
        lookup_join(likes, frequent_movies, "movie_id", "left_semi"), window
    )
    sorted_pair = F.least("movie_id", "earlier_id"), F.greatest(
        "movie_id", "earlier_id"
    )
    return count_in_shares(pairs.select(*sorted_pair).toDF("movie_a", "movie_b"), "cnt")
