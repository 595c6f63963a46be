"""Logistic regression on categorical and numeric columns, using MLlib as the solver."""

import logging
import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.filesystem import Location
from tastemap.operators.columns import create_literal_df
from tastemap.operators.encoding import FeatureColumns, TabularEncoder
from tastemap.scratch import materialize
from tastemap.sizing import repartition_if_small

logger = logging.getLogger(__name__)

DECISION_THRESHOLD = 0.5

# The solver stops on convergence; this limit only matters for linearly separable classes.
_MAX_ITERATIONS = 300
# With MLlib's default tolerance, one extreme outlier can stop a fit before its feature is learned.
_TOLERANCE = 1e-9
# Every task holds a copy of the coefficients, so model size is checked before fitting.
_MAX_COEFFICIENTS = 1 << 24
_MAX_CLASSES = 1000
# With this few partitions an iteration takes one stage, not two; stage count dominates small fits.
_SMALL_FIT_PARTITIONS = 4


def encode_for_fit(
    df: DataFrame, columns: FeatureColumns, label: Column, *passthrough: str
) -> tuple[TabularEncoder, DataFrame]:
    """Fit an encoder on complete rows and materialize them as `(*passthrough, label, features)`.

    The baseline is the most frequent category. With a rare baseline, the indicators are nearly
    collinear with the intercept and the solver needs several times as many passes over the data.
    """
    encoder = TabularEncoder.fit(df, columns, baseline="commonest")
    encoded = encoder.transform(repartition_if_small(df, _SMALL_FIT_PARTITIONS))
    return encoder, materialize(
        encoded.select(*passthrough, label.alias("label"), "features")
    )


def fit_logistic(
    encoded: DataFrame, num_features: int, num_classes: int | None = None
) -> LogisticRegressionModel | None:
    """Fit a model on `(label, features)` with an optional `weight`; return None for empty input.

    The model has an intercept and no regularization. It is multinomial if `num_classes` is given.
    The solver makes several passes, so the input should be materialized. Logs a warning if the fit
    reaches the iteration limit.
    """
    if num_features * (num_classes or 1) > _MAX_COEFFICIENTS:
        raise ValueError(
            f"{num_features} features are too many; is a category column an id?"
        )
    if encoded.isEmpty():
        return None
    family = "multinomial" if num_classes else "binomial"
    estimator = LogisticRegression(
        family=family, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    if "weight" in encoded.columns:
        estimator.setWeightCol("weight")
    model = estimator.fit(encoded)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        logger.warning(
            "The logistic fit had not converged after %d iterations.", _MAX_ITERATIONS
        )
    return model


def predict_positive_probability(
    model: LogisticRegressionModel | None, encoded: DataFrame
) -> DataFrame:
    """Replace `features` with the `log_odds` and `probability` of label 1 (0.5 without a model)."""
    if model is None:
        scored = encoded.withColumns(
            {"log_odds": F.lit(0.0), "probability": F.lit(0.5)}
        )
    else:
        output_params = {model.rawPredictionCol: "log_odds", model.predictionCol: ""}
        scored = model.transform(encoded, output_params).withColumns(
            {
                name: vector_to_array(F.col(name))[1]
                for name in ("log_odds", "probability")
            }
        )
    return scored.drop("features")


def is_trainable(columns: FeatureColumns, label: str) -> Column:
    """Return whether a row has complete features and a label of 0 or 1. Never null."""
    _check_label_leakage(columns, label)
    return columns.is_complete() & F.coalesce(F.col(label).isin(0, 1), F.lit(False))


@dataclass(frozen=True)
class Classifier:
    """A binary logistic regression model and its feature encoder.

    `model` is None if the training set was empty.
    """

    encoder: TabularEncoder
    model: LogisticRegressionModel | None

    @classmethod
    def fit(cls, df: DataFrame, columns: FeatureColumns, label: str) -> "Classifier":
        """Fit on rows with complete features and a label of 0 or 1."""
        train_df = df.filter(is_trainable(columns, label))
        encoder, encoded = encode_for_fit(train_df, columns, F.col(label))
        return cls(encoder, fit_logistic(encoded, encoder.size))

    def score(self, df: DataFrame, allow_unseen: bool = False) -> DataFrame:
        """Add the `log_odds` and `probability` of label 1, and `prediction`. Supports streaming.

        Outputs are null for rows with missing features or categories not seen in training. With
        `allow_unseen`, unseen categories are scored as the most frequent category.
        """
        scored = predict_positive_probability(
            self.model, self.encoder.transform(df, "keep")
        )
        is_scorable = (
            self.encoder.columns.is_complete() if allow_unseen else F.col("is_valid")
        )
        probability = F.when(is_scorable, F.col("probability"))
        return scored.select(
            *df.columns,
            F.when(is_scorable, F.col("log_odds")).alias("log_odds"),
            probability.alias("probability"),
            (probability > DECISION_THRESHOLD).cast("int").alias("prediction"),
        )

    def coefficients(self) -> DataFrame:
        """Return `(term, coefficient)` for unscaled features; empty unless both labels were seen.

        Categorical coefficients are relative to the rarest category of each column.
        """
        schema = "term string, coefficient double"
        if self.model is None or math.isinf(self.model.intercept):
            return create_literal_df(self.encoder.spark, schema, [])
        weights = self.model.coefficients.toArray().copy()
        intercept = self.model.intercept
        for name in self.encoder.columns.categorical:
            span = self.encoder.spans[name]
            *other_weights, rarest_weight = [0.0, *weights[span]]
            weights[span] = np.subtract(other_weights, rarest_weight)
            intercept += rarest_weight
        terms = replace(self.encoder, baseline="rarest").terms()
        coef_df = terms.select("term", F.lit(weights)[F.col("position")])
        return create_literal_df(
            self.encoder.spark, schema, [("intercept", intercept)]
        ).union(coef_df)

    def save(self, path: str) -> None:
        """Save the model and encoder to a new directory, writing the `_SUCCESS` marker last."""
        self.encoder.save(f"{path}/encoder")
        if self.model is not None:
            self.model.save(f"{path}/model")
        Location(self.encoder.spark, f"{path}/_SUCCESS").create_empty_file()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        if not Location(spark, f"{path}/_SUCCESS").exists():
            raise FileNotFoundError(f"There is no complete classifier in {path}.")
        has_model = Location(spark, f"{path}/model").exists()
        model = LogisticRegressionModel.load(f"{path}/model") if has_model else None
        return cls(TabularEncoder.load(spark, f"{path}/encoder"), model)


def predict_multiclass_scores(
    df: DataFrame, columns: FeatureColumns, label: str, key: str
) -> DataFrame:
    """Fit a multinomial model on the complete, labelled rows and score those rows.

    Returns `(key, class_label, probability, predicted)` for each row and class. The result is empty
    if there are fewer than two classes.
    """
    _check_label_leakage(columns, label)
    train_df = df.filter(columns.is_complete() & F.col(label).isNotNull())
    classes = sorted(
        row[0] for row in train_df.select(label).distinct().take(_MAX_CLASSES + 1)
    )
    if len(classes) > _MAX_CLASSES:
        raise ValueError(
            f"{label} has more than {_MAX_CLASSES} values; is it a class label?"
        )
    class_labels = F.lit(classes).cast(f"array<{dict(df.dtypes)[label]}>")

    if len(classes) < 2:
        scored = train_df.select(key, F.array().cast("array<double>").alias("chances"))
    else:
        class_index = F.array_position(class_labels, F.col(label)) - 1
        encoder, encoded = encode_for_fit(train_df, columns, class_index, key)
        model = fit_logistic(encoded, encoder.size, len(classes))
        probabilities = vector_to_array(F.col("probability"))
        scored = model.transform(encoded).select(key, probabilities.alias("chances"))

    predicted_index = F.array_position("chances", F.array_max("chances")) - 1
    return (
        scored.withColumn("best", predicted_index)
        .select(key, "best", F.posexplode("chances").alias("place", "probability"))
        .select(
            key,
            class_labels[F.col("place")].alias("class_label"),
            "probability",
            (F.col("place") == F.col("best")).alias("predicted"),
        )
    )


def _check_label_leakage(columns: FeatureColumns, label: str) -> None:
    if label in columns.names:
        raise ValueError(f"The label {label} cannot also be a feature.")
