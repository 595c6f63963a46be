"""Deterministic train/test splits and k-fold assignment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.draws import DEFAULT_SEED, random_int_below, random_fraction

TRAIN_SHARE = 0.6
FOLD_COUNT = 5


def with_train_test_split(
    df: DataFrame,
    key_col: str | None = None,
    train_fraction: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
    fallback_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a `split` column: 'train' with probability `train_fraction`, otherwise 'test'.

    Rows are assigned by `key_col` alone. If the key is omitted or null, `fallback_cols` (default:
    all columns) are used, so duplicates stay in the same split. Other rows never affect the result.
    """
    random_value = random_fraction(seed, *(fallback_cols or df.columns))
    if key_col:
        random_value = F.when(F.col(key_col).isNull(), random_value).otherwise(
            random_fraction(seed, key_col)
        )
    return df.withColumn(
        "split", F.when(random_value < train_fraction, "train").otherwise("test")
    )


def split_sizes(df: DataFrame) -> DataFrame:
    """Return the row count of each `split` as `split_rows`."""
    return df.groupBy("split").agg(F.count("*").alias("split_rows"))


def with_fold(
    df: DataFrame, key_col: str, num_folds: int = FOLD_COUNT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a `fold` column from 1 to `num_folds`, assigned pseudorandomly by `key_col`."""
    return df.withColumn(
        "fold", (random_int_below(num_folds, seed, key_col) + 1).cast("int")
    )
