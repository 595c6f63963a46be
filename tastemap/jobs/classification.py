"""Jobs that fit, evaluate and apply the questionnaire classifier."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.draws import DEFAULT_SEED
from tastemap.operators.columns import create_literal_df
from tastemap.operators.evaluation import report_on, split_and_score
from tastemap.operators.logistic import Classifier, is_trainable
from tastemap.operators.splits import TRAIN_SHARE
from tastemap.scratch import materialize, scratch_scope
from tastemap.session import run_concurrently
from tastemap.sources.files import write_table
from tastemap.sources.questionnaires import (
    FEATURE_COLUMNS,
    KEY_COLUMN,
    LABEL_COLUMN,
    read_questionnaires,
)

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = "train_rows bigint, test_rows bigint, test_auc double"


def evaluate_classifier(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    schema: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split labelled JSON Lines records, fit logistic regression and measure its test ROC AUC.

    Writes `test_predictions`, invalid records to `rejected_records`, and the train and test row
    counts and AUC to `report`. Returns the scored train and test rows. Records are assigned to a
    split by id, or by their values if the id is missing.
    """
    with scratch_scope(spark) as keep:
        records = materialize(read_questionnaires(spark, input_path, schema))
        rejected = records.filter(~is_trainable(FEATURE_COLUMNS, LABEL_COLUMN))
        scored, _ = run_concurrently(
            spark,
            [
                partial(
                    split_and_score,
                    records,
                    FEATURE_COLUMNS,
                    LABEL_COLUMN,
                    KEY_COLUMN,
                    train_share,
                    seed,
                ),
                partial(write_table, rejected, f"{output_path}/rejected_records"),
            ],
        )
        test_predictions = keep(scored).filter(F.col("split") == "test").drop("split")
        write_predictions = partial(
            write_table, test_predictions, f"{output_path}/test_predictions"
        )
        report, _ = run_concurrently(
            spark, [partial(report_on, scored), write_predictions]
        )
    write_table(
        create_literal_df(spark, _REPORT_SCHEMA, [report]), f"{output_path}/report"
    )
    logger.info("Trained on %d rows and tested on %d; the test AUC is %s.", *report)
    return scored.withColumn("test_auc", F.lit(report.test_auc).cast("double"))


def train_classifier(
    spark: SparkSession, input_path: str, model_path: str, schema: str | None = None
) -> DataFrame:
    """Fit the classifier on all labelled JSON Lines records and save it to a new directory.

    Returns the model coefficients.
    """
    with scratch_scope(spark) as keep:
        records = materialize(read_questionnaires(spark, input_path, schema))
        classifier = Classifier.fit(records, FEATURE_COLUMNS, LABEL_COLUMN)
        classifier.save(model_path)
        return keep(classifier.coefficients())


def score_questionnaires(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    schema: str | None = None,
) -> DataFrame:
    """Score labelled or unlabelled JSON Lines records with a saved classifier.

    Writes `scores`.
    """
    records = read_questionnaires(spark, input_path, schema)
    scored = Classifier.load(spark, model_path).score(records)
    return write_table(scored, f"{output_path}/scores")
