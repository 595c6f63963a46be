"""Skew-tolerant joins and rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tastemap.sizing import get_shuffle_partitions


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a `lookup_df` with few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits each skewed partition of `df` across tasks. Pass the result through
    `clear_output_partitioning` if the next step groups by the same key.
    """
    return df.join(clear_output_partitioning(lookup_df), on, how)


def clear_output_partitioning(df: DataFrame) -> DataFrame:
    """Prevent downstream operators from reusing the partitioning of `df`, without a shuffle.

    Spark splits skewed join partitions only if no upstream or downstream aggregation shares the
    join's shuffle.
    """
    return df.coalesce(get_shuffle_partitions(df.sparkSession))


def group_per_task(df: DataFrame, key: str, num_partitions: int) -> GroupedData:
    """Group by an integer `key` below `num_partitions`, with one task per key value.

    Columns get new expression ids because both sides of a cogroup may share a source.
    """
    return df.toDF(*df.columns).repartitionById(num_partitions, key).groupBy(key)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based rank in `rank_column` if given.

    Spark also applies the limit before the shuffle, so each task shuffles at most `k` rows of a
    skewed group. This applies for `k` up to spark.sql.optimizer.windowGroupLimitThreshold.
    """
    rank = rank_column or "_rank"
    window = Window.partitionBy(*keys).orderBy(*order_by)
    top_k = df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) <= k)
    return top_k if rank_column else top_k.drop(rank)


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery usable in any DataFrame."""
    return df.select(aggregate).scalar()
