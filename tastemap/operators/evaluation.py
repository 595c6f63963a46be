"""ROC AUC evaluation of classifiers and individual features against binary (0/1) labels."""

from collections import Counter
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.draws import DEFAULT_SEED
from tastemap.functions.numbers import is_finite
from tastemap.operators.columns import create_literal_df
from tastemap.operators.encoding import FeatureColumns
from tastemap.operators.logistic import (
    Classifier,
    encode_for_fit,
    fit_logistic,
    is_trainable,
    predict_positive_probability,
)
from tastemap.operators.roc import to_scored_observations, roc_auc
from tastemap.operators.splits import (
    FOLD_COUNT,
    TRAIN_SHARE,
    with_fold,
    with_train_test_split,
)
from tastemap.scratch import materialize
from tastemap.session import run_concurrently


class SplitReport(NamedTuple):
    train_rows: int
    test_rows: int
    test_auc: float | None


def split_and_score(
    rows: DataFrame,
    columns: FeatureColumns,
    label: str,
    key: str | None,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the trainable rows, fit the encoder and model on the training set, and score both sets.

    Adds `label`, `split` and the `Classifier.score` output columns, and materializes the result.
    """
    trainable = rows.filter(is_trainable(columns, label))
    split_df = with_train_test_split(
        trainable, key, train_share, seed, [label, *columns.names]
    )
    classifier = Classifier.fit(
        split_df.filter(F.col("split") == "train"), columns, label
    )
    labelled = split_df.withColumn("label", F.col(label).cast("int"))
    return materialize(classifier.score(labelled, allow_unseen=True))


def report_on(scored: DataFrame) -> SplitReport:
    """Compute train and test row counts and the test ROC AUC from a single score histogram."""
    test_score = F.when(F.col("split") == "test", F.col("probability")).otherwise(0.0)
    observations = to_scored_observations(
        scored, test_score, F.col("label") == 1, ["split"]
    )
    metrics = roc_auc(observations, ["split"]).collect()
    row_counts = Counter({row.split: row.positives + row.negatives for row in metrics})
    auc = next((row.auc for row in metrics if row.split == "test"), None)
    return SplitReport(row_counts["train"], row_counts["test"], auc)


def train_and_test(
    rows: DataFrame,
    columns: FeatureColumns,
    label: str,
    key: str | None,
    **split_options
) -> DataFrame:
    """Run `split_and_score` and add the test ROC AUC to every row as `test_auc`."""
    scored = split_and_score(rows, columns, label, key, **split_options)
    return scored.withColumn(
        "test_auc", F.lit(report_on(scored).test_auc).cast("double")
    )


def cross_validate(
    rows: DataFrame,
    columns: FeatureColumns,
    label: str,
    key: str,
    num_folds: int = FOLD_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute an out-of-fold prediction for each trainable row.

    Returns `(key, label, fold, probability, fold_auc)`. Rows are encoded once for all folds, which
    does not leak labels, and the models are fitted concurrently.
    """
    trainable = with_fold(
        rows.filter(is_trainable(columns, label)), key, num_folds, seed
    )
    encoder, encoded = encode_for_fit(
        trainable, columns, F.col(label).cast("int"), key, "fold"
    )

    def score_fold(fold: int) -> DataFrame:
        model = fit_logistic(encoded.filter(F.col("fold") != fold), encoder.size)
        return predict_positive_probability(
            model, encoded.filter(F.col("fold") == fold)
        )

    jobs = [partial(score_fold, fold) for fold in range(1, num_folds + 1)]
    scored = materialize(
        reduce(DataFrame.union, run_concurrently(rows.sparkSession, jobs))
    )
    held_out = to_scored_observations(
        scored, F.col("probability"), F.col("label") == 1, ["fold"]
    )
    fold_aucs = F.broadcast(
        roc_auc(held_out, ["fold"]).withColumnRenamed("auc", "fold_auc")
    )
    return scored.join(fold_aucs, "fold").select(
        key, "label", "fold", "probability", "fold_auc"
    )


def feature_aucs(rows: DataFrame, columns: FeatureColumns, label: str) -> DataFrame:
    """Return each numeric column's univariate ROC AUC as `(feature, positives, negatives, auc)`."""
    names = list(columns.numeric)
    unpivoted = (
        rows.filter(F.col(label).isin(0, 1))
        .select(
            F.col(label).alias("_label"),
            *(F.col(name).cast("double") for name in names)
        )
        .unpivot("_label", names, "feature", "value")
        .filter(is_finite(F.col("value")))
    )
    scored = to_scored_observations(
        unpivoted, F.col("value"), F.col("_label") == 1, ["feature"]
    )
    features = create_literal_df(
        rows.sparkSession, "feature string", [(name,) for name in names]
    )
    aucs = features.join(roc_auc(scored, ["feature"]), "feature", "left")
    return aucs.fillna({"positives": 0, "negatives": 0})
