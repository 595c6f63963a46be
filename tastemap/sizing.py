"""Helpers for choosing partition counts and block sizes."""

import math

from pyspark.sql import DataFrame, SparkSession

SMALL_GROUP_SETTING = "spark.tastemap.smallGroupRows"
DEFAULT_SMALL_GROUP_ROWS = 1 << 16

_TARGET_PARTITION_BYTES = 64 * 1024
_MAX_REPARTITION_BYTES = 6 * 1024 * 1024


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions configured for this session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_small_group_threshold(spark: SparkSession) -> int:
    """Return the row count considered small enough to process in a single task or broadcast."""
    return int(spark.conf.get(SMALL_GROUP_SETTING, str(DEFAULT_SMALL_GROUP_ROWS)))


def compute_block_size(
    spark: SparkSession, total: int, min_size: int, max_size: int
) -> int:
    """Return a block size that spreads `total` over the shuffle partitions, within the bounds."""
    return min(
        max(math.ceil(total / get_shuffle_partitions(spark)), min_size), max_size
    )


def repartition_if_small(df: DataFrame, max_partitions: int | None = None) -> DataFrame:
    """Repartition a small table, which few tasks would read, to parallelize expensive work."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if not _TARGET_PARTITION_BYTES < size_bytes <= _MAX_REPARTITION_BYTES:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        min(
            math.ceil(size_bytes / _TARGET_PARTITION_BYTES), max_partitions or num_cores
        )
    )
