"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) turn the Gaussian kernel into a linear model. Each
task accumulates the normal equations of its rows, so training uses every labelled document and the
driver collects only fixed-size Gram matrices, one per cross-validation fold. Without further
passes, these give the best penalty and one model per fold, whose out-of-fold scores are then used
for calibration.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.functions.draws import DEFAULT_SEED, random_int_below
from tastemap.llm.arrays import vectors_to_matrix
from tastemap.llm.joins import split_by_key_bitmap
from tastemap.llm.text_statistics import STATISTIC_COUNT, text_statistics
from tastemap.llm.texts import limit_arrow_batch_size
from tastemap.operators.groups import lookup_join
from tastemap.scratch import materialize, materialize_with_metrics
from tastemap.sizing import get_shuffle_partitions

_NUM_FOLDS = 4
_RIDGE_PENALTIES = (0.01, 0.1, 1.0, 10.0)
_ROWS_PER_TASK = 20_000
_ROWS_PER_PRODUCT = 2048
# For calibration, ridge scores are clipped to [-1, 2] and grouped into bins of this width.
_SCORE_BIN_WIDTH = 1 / 512
# Minimum standard deviation, so that a statistic that is nearly constant in the training data
# does not dominate distances for unseen rows.
_MIN_SPREAD = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map that approximates a Gaussian kernel on standardised values."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, size: int, seed: int
    ) -> "FourierFeatures":
        """Sample a feature map whose bandwidth is the RMS distance between standardised rows."""
        scale = np.maximum(stddev, _MIN_SPREAD) * math.sqrt(2 * len(mean))
        normal = np.random.default_rng(seed).standard_normal((len(mean), size // 2))
        return cls(mean, normal / scale[:, None])

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, values: np.ndarray) -> np.ndarray:
        angles = (values - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])

    def of_slices(self, statistics: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, features) pairs for a column, in chunks of bounded size."""
        for start in range(0, len(statistics), _ROWS_PER_PRODUCT):
            rows = slice(start, start + _ROWS_PER_PRODUCT)
            yield rows, self(vectors_to_matrix(statistics[rows]))


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` and an isotonic curve from scores (`knots`) to probabilities (`chances`)."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the calibrated probability that a text with these statistics has label 1."""

        def predict_proba(values: pa.Array) -> pa.Array:
            raw_scores = np.zeros(len(values))
            for rows, features in self.features.of_slices(values):
                raw_scores[rows] = 0.5 + features @ self.weights
            return pa.array(np.interp(raw_scores, self.knots, self.chances))

        return F.arrow_udf(predict_proba, "double")(statistics)

    def keep_good(
        self, documents: DataFrame, text_column: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows whose text scores at least `threshold`, unchanged and with no shuffle."""
        score = self.score(text_statistics(text_column))
        return limit_arrow_batch_size(documents).filter(score >= threshold)


def compute_document_statistics(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return a materialized DataFrame with the id and `statistics` of every row."""
    statistics = text_statistics(text_column).alias("statistics")
    return materialize(limit_arrow_batch_size(documents).select(id_column, statistics))


def compute_labelled_statistics(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Run `compute_document_statistics` on the labelled documents, without shuffling any text.

    The result has every labelled row and possibly a few false positives, which training ignores.
    """
    key = F.col(id_column).cast("string")
    labelled, _ = split_by_key_bitmap(documents, key, labels.select(key.alias("key")))
    return compute_document_statistics(labelled, id_column, text_column)


def fit_quality_model(
    document_stats: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "quality",
    feature_count: int = 384,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit a model on all rows of `document_stats` labelled 0 or 1. Other labels are ignored.

    Multiple labels for an id are averaged, duplicate rows each count, and null ids never match.
    With no labelled rows every score is 0.5, and with a single class every score is that class.
    """
    labels = labels.select(id_column, F.col(label_column).cast("double")).toDF(
        "id", "label"
    )
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    joined = lookup_join(
        document_stats.select(id_column, "statistics").toDF("id", "statistics"),
        mean_labels,
        "id",
    )
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    fold = random_int_below(_NUM_FOLDS, seed, "statistics").alias("fold")
    stat_columns = [F.col("statistics")[i] for i in range(STATISTIC_COUNT)]
    examples, (row_count, mean, stddev) = materialize_with_metrics(
        joined.select("statistics", "label", fold),
        F.count("*"),
        F.array(*(F.coalesce(F.avg(column), F.lit(0.0)) for column in stat_columns)),
        F.array(
            *(F.coalesce(F.stddev_pop(column), F.lit(1.0)) for column in stat_columns)
        ),
    )
    feature_map = FourierFeatures.draw(
        np.round(mean, 6), np.round(stddev, 6), feature_count, seed
    )
    if not row_count:
        return QualityModel(
            feature_map, np.zeros(feature_map.size), np.zeros(1), np.full(1, 0.5)
        )

    # Each task emits a full set of Gram matrices, so cap tasks at the shuffle partition count.
    num_tasks = min(
        math.ceil(row_count / _ROWS_PER_TASK),
        get_shuffle_partitions(examples.sparkSession),
    )
    examples = examples.coalesce(num_tasks)
    fold_grams = _normal_equations(examples, feature_map)
    penalty = min(
        _RIDGE_PENALTIES,
        key=lambda candidate: _out_of_fold_error(fold_grams, candidate),
    )
    histogram = _score_histogram(
        examples, feature_map, _out_of_fold_weights(fold_grams, penalty)
    )
    return QualityModel(
        feature_map,
        _solve_ridge(fold_grams.sum(axis=0), penalty),
        *fit_isotonic_curve(*histogram.T),
    )


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positive_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of the positive rate on `scores`, which must be ascending.

    Uses the pool adjacent violators algorithm. Returns each pool's minimum and maximum score with
    its positive rate.
    """
    pools = []
    for score, count, positives in zip(scores, counts, positive_counts):
        min_score = score
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            min_score, _, prev_count, prev_positives = pools.pop()
            count = count + prev_count
            positives = positives + prev_positives
        pools.append((min_score, score, count, positives))
    pools = np.array(pools)
    return pools[:, :2].ravel(), np.repeat(pools[:, 3] / pools[:, 2], 2)


def _normal_equations(examples: DataFrame, feature_map: FourierFeatures) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with `label - 0.5` as the last column."""
    dim = feature_map.size + 1

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fold_grams = np.zeros((_NUM_FOLDS, dim, dim))
        for batch in batches:
            for rows, features in feature_map.of_slices(batch["statistics"]):
                design = np.column_stack(
                    [features, batch["label"][rows].to_numpy() - 0.5]
                )
                for fold in range(_NUM_FOLDS):
                    fold_design = design[batch["fold"][rows].to_numpy() == fold]
                    fold_grams[fold] += fold_design.T @ fold_design
        cells = np.flatnonzero(np.triu(fold_grams))
        yield pa.record_batch({"cell": cells, "value": fold_grams.ravel()[cells]})

    cells = examples.mapInArrow(
        compute_partial_grams, "cell long, value double"
    ).groupBy("cell")
    totals = cells.agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((_NUM_FOLDS, dim, dim))
    upper.ravel()[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return upper + np.triu(upper, 1).swapaxes(1, 2)


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
    )


def _out_of_fold_weights(fold_grams: np.ndarray, penalty: float) -> np.ndarray:
    return np.array(
        [_solve_ridge(fold_grams.sum(axis=0) - gram, penalty) for gram in fold_grams]
    )


def _out_of_fold_error(fold_grams: np.ndarray, penalty: float) -> float:
    residual_coefs = (
        np.append(weights, -1) for weights in _out_of_fold_weights(fold_grams, penalty)
    )
    return sum(coefs @ gram @ coefs for coefs, gram in zip(residual_coefs, fold_grams))


def _score_histogram(
    examples: DataFrame, feature_map: FourierFeatures, fold_weights: np.ndarray
) -> np.ndarray:
    """Return one (score, example count, label sum) row per bin of out-of-fold ridge scores."""

    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        raw_scores = np.zeros(len(statistics))
        for rows, features in feature_map.of_slices(statistics):
            raw_scores[rows] = 0.5 + (
                features * fold_weights[folds[rows].to_numpy()]
            ).sum(axis=1)
        return pa.array(
            np.round(raw_scores.clip(-1, 2) / _SCORE_BIN_WIDTH) * _SCORE_BIN_WIDTH
        )

    score = F.arrow_udf(score_out_of_fold, "double")("statistics", "fold").alias(
        "score"
    )
    bins = (
        examples.select(score, "label")
        .groupBy("score")
        .agg(F.count("*"), F.sum("label"))
    )
    return np.array(sorted(bins.collect()))
