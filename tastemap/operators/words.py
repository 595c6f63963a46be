"""Tokenization and word counts for DataFrames with a `line` column."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.text import TOKEN_DELIMITERS, tokens

# A frequent-items sketch with m counters has a count error of at most factor * total_tokens / m.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_MERGE_GROUPS = 256


def tokenize(lines: DataFrame, delimiters: str = TOKEN_DELIMITERS) -> DataFrame:
    """Explode `line` into one row per `token`, with its 1-based position in `token_no`."""
    passthrough_cols = [name for name in lines.columns if name != "line"]
    exploded = F.posexplode(tokens(F.col("line"), delimiters)).alias(
        "token_no", "token"
    )
    return lines.select(*passthrough_cols, exploded).withColumn(
        "token_no", F.col("token_no") + 1
    )


def count_words(lines: DataFrame, delimiters: str = TOKEN_DELIMITERS) -> DataFrame:
    """Count the occurrences of each token and return `(word, cnt)`."""
    return _words(lines, delimiters).groupBy("word").agg(F.count("*").alias("cnt"))


def frequent_words(
    lines: DataFrame,
    min_support: float = 0.001,
    max_error: float = 0.0001,
    delimiters: str = TOKEN_DELIMITERS,
) -> DataFrame:
    """Estimate the frequent tokens without shuffling the vocabulary.

    Returns `(word, approx_cnt, total_tokens)` for every token with a relative frequency of at least
    `min_support`, and for none below `min_support - max_error`. Counts are accurate to within
    `max_error * total_tokens`. Each task builds one fixed-size sketch, and the sketches are merged
    in two stages.
    """
    if not 0 < max_error < min_support:
        raise ValueError("The error must be positive and smaller than the support.")
    num_counters = math.ceil(_SKETCH_ERROR_FACTOR / (max_error / 2))
    top_k = math.ceil(1 / (min_support - max_error))
    sketches = (
        _words(lines, delimiters)
        .withColumn("group", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
            F.count("*").alias("tokens"),
        )
    )
    # Group by a constant: on empty input, a global aggregate would try to merge zero sketches.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("tokens").alias("total_tokens"),
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged.select(estimates.alias("word", "approx_cnt"), "total_tokens").filter(
        F.col("approx_cnt") >= (min_support - max_error / 2) * F.col("total_tokens")
    )


def _words(lines: DataFrame, delimiters: str) -> DataFrame:
    return lines.select(F.explode(tokens(F.col("line"), delimiters)).alias("word"))
