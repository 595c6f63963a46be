"""ROC curves and AUC, using every distinct score as a threshold.

The operators take `(score, positives, negatives)` rows, so observations can be pre-aggregated by
score. AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with
ties counted as half. It is null if either class is missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.operators.groups import global_aggregate
from tastemap.operators.ordered import compute_running_totals, with_window_columns
from tastemap.scratch import materialize, materialize_with_metrics

# Resolutions, in bins per unit of score, that `approximate_auc` tries before using exact scores.
_GRID_STEPS = (2**10, 2**20)


def to_scored_observations(
    df: DataFrame, score: Column, is_positive: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Convert individual observations to the `(*keys, score, positives, negatives)` schema."""
    return df.select(
        *keys,
        score.alias("score"),
        is_positive.cast("bigint").alias("positives"),
        (~is_positive).cast("bigint").alias("negatives"),
    )


def roc_auc(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return `(*keys, positives, negatives, auc)` per group, or exactly one row without `keys`."""
    return (
        _scan(scored, keys)
        .groupBy(*keys)
        .agg(*_class_count_aggregates(), _auc_aggregate().alias("auc"))
    )


def roc_curve(scored: DataFrame) -> DataFrame:
    """Return `(threshold, true_positives, false_positives, tpr, fpr, auc)` per distinct score."""
    points, totals = compute_running_totals(
        _score_histogram(scored, []), _descending_score_order(), _running_counts()
    )
    return points.select(
        F.col("score").alias("threshold"),
        "true_positives",
        "false_positives",
        F.try_divide("true_positives", F.lit(totals["true_positives"])).alias("tpr"),
        F.try_divide("false_positives", F.lit(totals["false_positives"])).alias("fpr"),
        global_aggregate(points, _auc_aggregate()).alias("auc"),
    )


def approximate_auc(scored: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Approximate `roc_auc` by binning scores whose cardinality is too high to sort.

    Only pairs in the same bin can be miscounted, each by at most 0.5. If that error bound exceeds
    `relative_error` of the AUC, retry with finer bins and finally fall back to the exact AUC.
    """
    tied_pairs = F.sum(F.col("positives").cast("double") * F.col("negatives"))
    error_bound = F.try_divide(tied_pairs / 2, _total_pair_count())
    for resolution in _GRID_STEPS:
        binned = scored.withColumn("score", F.rint(F.col("score") * resolution))
        result = _scan(binned, []).agg(
            *_class_count_aggregates(),
            _auc_aggregate().alias("auc"),
            error_bound.alias("doubt"),
        )
        result, (auc, max_error) = materialize_with_metrics(
            result, F.max("auc"), F.max("doubt")
        )
        if auc is None or max_error <= relative_error * (auc - max_error):
            return result.drop("doubt")
    return roc_auc(scored)


def _score_histogram(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scored.groupBy(*keys, "score").agg(*_class_count_aggregates())


def _scan(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    histogram = _score_histogram(scored, keys)
    if keys:
        return with_window_columns(
            materialize(histogram),
            keys,
            _descending_score_order(),
            running=_running_counts(),
        )
    points, _ = compute_running_totals(
        histogram, _descending_score_order(), _running_counts()
    )
    return points


def _descending_score_order() -> list[Column]:
    return [-F.col("score")]


def _running_counts() -> dict[str, Column]:
    return {"true_positives": F.col("positives"), "false_positives": F.col("negatives")}


def _class_count_aggregates() -> list[Column]:
    return [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("positives", "negatives")
    ]


def _total_pair_count() -> Column:
    return F.sum("positives").cast("double") * F.sum("negatives")


def _auc_aggregate() -> Column:
    positives_above = F.col("true_positives") - F.col("positives") / 2
    return F.try_divide(
        F.sum(F.col("negatives") * positives_above), _total_pair_count()
    )
