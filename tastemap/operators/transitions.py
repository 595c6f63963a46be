"""The weighted transition graph of consecutive likes, as an edge list `(src, dst, cnt)`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.operators.catalogue import genre_sets
from tastemap.operators.groups import lookup_join, global_aggregate
from tastemap.operators.ordered import Lag, with_window_columns
from tastemap.operators.sequences import time_order, with_previous_like
from tastemap.scratch import materialize


def transition_counts(likes: DataFrame) -> DataFrame:
    """Count how often each movie `dst` was liked directly after `src`, including self-loops."""
    return _count_pairs(with_previous_like(likes), F.count("*"))


def sentence_transition_counts(sentences: DataFrame) -> DataFrame:
    """Count transitions from `(lead, movie_ids)` sequence chunks, which need no sorting."""
    start = F.greatest("lead", F.lit(1))
    slices = [
        F.slice("movie_ids", start + offset, F.size("movie_ids") - start)
        for offset in (0, 1)
    ]
    pairs = sentences.select(F.inline(F.arrays_zip(*slices))).toDF(
        "previous_id", "movie_id"
    )
    return _count_pairs(pairs, F.count("*"))


def transition_count_deltas(history: DataFrame, new_likes: DataFrame) -> DataFrame:
    """Return the signed count deltas `(src, dst, cnt)` from adding `new_likes` to `history`.

    Old and new likes are sorted together once. Each transition to or from a new like adds 1, and
    each run of new likes between two old ones subtracts 1 from the transition it replaces.
    """
    old_df, new_df = (
        df.select("user_id", "movie_id", "ts") for df in (history, new_likes)
    )
    is_old = F.col("old") == 1
    follows_old = F.col("previous_old") == 1
    # The window uses only plain column references, so both branches below reuse one shuffle.
    windowed = with_window_columns(
        old_df.withColumn("old", F.lit(1)).union(new_df.withColumn("old", F.lit(0))),
        ["user_id"],
        [*time_order(), F.col("old")],
        running={"old_no": F.col("old")},
        preceding={"previous_id": Lag("movie_id"), "previous_old": Lag("old")},
    ).filter(F.col("previous_id").isNotNull())
    added = windowed.filter(~(is_old & follows_old)).select(
        "previous_id", "movie_id", F.lit(1)
    )
    run_boundaries = (
        windowed.filter(is_old != follows_old)
        .groupBy("user_id", F.col("old_no") - F.col("old"))
        .agg(
            F.max(F.when(follows_old, F.col("previous_id"))).alias("before"),
            F.max(F.when(is_old, F.col("movie_id"))).alias("after"),
        )
    )
    removed = run_boundaries.filter(F.col("after").isNotNull()).select(
        "before", "after", F.lit(-1)
    )
    pairs = added.union(removed).toDF("previous_id", "movie_id", "sign")
    return _count_pairs(pairs, F.sum("sign")).filter(F.col("cnt") != 0)


def weighted_out_degrees(edges: DataFrame, src_col: str = "src") -> DataFrame:
    """Return the weighted out-degree `out_cnt` of each node in `src_col`."""
    return edges.groupBy(src_col).agg(F.sum("cnt").alias("out_cnt"))


def with_probabilities(
    edges: DataFrame, src_col: str = "src", all_edges: DataFrame | None = None
) -> DataFrame:
    """Add the transition probability `prob` by normalising edge counts per `src_col`.

    If `edges` is a subgraph, pass the full graph as `all_edges` to compute the totals.
    """
    out_degrees = weighted_out_degrees(
        edges if all_edges is None else all_edges, src_col
    )
    prob = F.col("cnt") / F.col("out_cnt")
    return lookup_join(edges, out_degrees, src_col).select(
        *edges.columns, prob.alias("prob")
    )


def start_distribution(edges: DataFrame) -> DataFrame:
    """Return each movie's probability of starting a walk as `(movie_id, out_cnt, prob)`."""
    out_degrees = weighted_out_degrees(edges).withColumnRenamed("src", "movie_id")
    return out_degrees.withColumn(
        "prob", F.col("out_cnt") / global_aggregate(out_degrees, F.sum("out_cnt"))
    )


def weighted_degrees(edges: DataFrame) -> DataFrame:
    """Return the weighted degrees `(movie_id, out_cnt, in_cnt)` of every movie in the graph."""
    zero = F.lit(0).cast("bigint")
    endpoints = F.stack(F.lit(2), "src", "cnt", zero, "dst", zero, "cnt")
    return (
        edges.select(endpoints.alias("movie_id", "out_cnt", "in_cnt"))
        .groupBy("movie_id")
        .agg(F.sum("out_cnt").alias("out_cnt"), F.sum("in_cnt").alias("in_cnt"))
    )


def genre_transitions(edges: DataFrame, movies: DataFrame) -> DataFrame:
    """Aggregate movie transitions to `(src_genre, dst_genre, cnt, prob)`.

    Endpoints are aggregated one at a time to avoid a cross product of genres for every edge.
    """
    genres = genre_sets(movies)

    def aggregate_by_genre(
        counts: DataFrame, endpoint: str, other_endpoint: str
    ) -> DataFrame:
        return (
            lookup_join(
                counts, genres.withColumnRenamed("movie_id", endpoint), endpoint
            )
            .select(
                F.explode("genres").alias(f"{endpoint}_genre"), other_endpoint, "cnt"
            )
            .groupBy(f"{endpoint}_genre", other_endpoint)
            .agg(F.sum("cnt").alias("cnt"))
        )

    counts = aggregate_by_genre(
        aggregate_by_genre(edges, "dst", "src"), "src", "dst_genre"
    )
    return with_probabilities(counts, "src_genre")


def embedding_coverage(
    likes: DataFrame, movies: DataFrame, min_count: int
) -> DataFrame:
    """Report which liked or catalogued movies would get an embedding and which are sink nodes.

    Returns `(movie_id, listed, like_count, in_vocabulary, successors, predecessors, dead_end)`.
    """
    pair_counts = with_previous_like(likes).groupBy("previous_id", "movie_id").count()
    is_edge = F.col("previous_id").isNotNull().cast("bigint")
    zero = F.lit(0).cast("bigint")
    endpoints = F.stack(
        F.lit(2), "movie_id", "count", zero, is_edge, "previous_id", zero, is_edge, zero
    )
    metric_cols = ["like_count", "successors", "predecessors"]
    counts = (
        pair_counts.select(endpoints.alias("movie_id", *metric_cols))
        .unionByName(movies.select("movie_id", F.lit(1).alias("listings")), True)
        .filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            *(
                F.coalesce(F.sum(name), zero).alias(name)
                for name in [*metric_cols, "listings"]
            )
        )
    )
    return counts.select(
        "movie_id",
        (F.col("listings") > 0).alias("listed"),
        "like_count",
        (F.col("like_count") >= min_count).alias("in_vocabulary"),
        "successors",
        "predecessors",
        ((F.col("predecessors") > 0) & (F.col("successors") == 0)).alias("dead_end"),
    )


def _count_pairs(pairs: DataFrame, count_expr: Column) -> DataFrame:
    return (
        pairs.filter(F.col("previous_id").isNotNull())
        .groupBy(F.col("previous_id").alias("src"), F.col("movie_id").alias("dst"))
        .agg(count_expr.alias("cnt"))
    )
