"""Queries that encode and classify the labelled questionnaires."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.draws import DEFAULT_SEED
from tastemap.operators.encoding import TabularEncoder
from tastemap.operators.evaluation import cross_validate, feature_aucs, train_and_test
from tastemap.operators.logistic import Classifier, predict_multiclass_scores
from tastemap.operators.splits import split_sizes, with_train_test_split
from tastemap.operators.vocabulary import one_hot_encode_categories
from tastemap.scratch import new_scratch_path
from tastemap.sources.questionnaires import FEATURE_COLUMNS, KEY_COLUMN, LABEL_COLUMN
from tastemap.sources.tables import load_questionnaires

_NUMERIC_SELECT_LIST = ", ".join(FEATURE_COLUMNS.numeric)
_INDEXED_CATEGORIES_CTE = """answers AS (
    SELECT response_id, column_name, category
    FROM used UNPIVOT (category FOR column_name IN (gender, children))),
categories AS (
    SELECT column_name, category,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT
               AS category_index,
           (count(*) OVER (PARTITION BY column_name) - 1)::INT AS vector_size
    FROM answers GROUP BY column_name, category)"""

CATEGORY_ONE_HOT_SQL = f"""
WITH used AS (FROM survey), {_INDEXED_CATEGORIES_CTE}
SELECT *, nullif(category_index, vector_size) AS hot_index
FROM answers JOIN categories USING (column_name, category)
"""


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency-ordered index and one-hot position of each categorical answer."""
    return one_hot_encode_categories(
        load_questionnaires(spark, data_dir), [KEY_COLUMN], FEATURE_COLUMNS.categorical
    )


FEATURE_VECTORS_SQL = f"""
WITH used AS (
    FROM survey WHERE gender IS NOT NULL AND children IS NOT NULL
    AND {" AND ".join(f"isfinite({name}::DOUBLE)" for name in FEATURE_COLUMNS.numeric)}),
{_INDEXED_CATEGORIES_CTE},
indicators AS (
    SELECT column_name, category,
           [(place = category_index)::DOUBLE FOR place IN range(vector_size)] AS hot
    FROM categories)
SELECT response_id, affairs, g.hot || c.hot || [{_NUMERIC_SELECT_LIST}] AS features
FROM used JOIN indicators g ON g.column_name = 'gender' AND g.category = gender
JOIN indicators c ON c.column_name = 'children' AND c.category = children
"""


def feature_vectors(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Encode complete questionnaires as feature vectors, saving the encoder to `path` for reuse."""
    df = load_questionnaires(spark, data_dir)
    encoder = TabularEncoder.fit(df, FEATURE_COLUMNS)
    encoder.save(path or new_scratch_path(spark, "encoder"))
    features = vector_to_array(F.col("features")).alias("features")
    return encoder.transform(df, "skip").select(KEY_COLUMN, LABEL_COLUMN, features)


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign questionnaires to a deterministic 60/40 train/test split, with each split's size."""
    split_df = with_train_test_split(
        load_questionnaires(spark, data_dir).select(KEY_COLUMN), KEY_COLUMN, seed=seed
    )
    sizes_df = F.broadcast(split_sizes(split_df))
    return split_df.join(sizes_df, "split").select(KEY_COLUMN, "split", "split_rows")


def train_test_sizes(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the row counts of the train and test sets."""
    return split_sizes(
        with_train_test_split(
            load_questionnaires(spark, data_dir), KEY_COLUMN, seed=seed
        )
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all labelled questionnaires and return named coefficients."""
    return Classifier.fit(
        load_questionnaires(spark, data_dir), FEATURE_COLUMNS, LABEL_COLUMN
    ).coefficients()


def logistic_batch_scores(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Fit the classifier, save it to `path`, reload it and score every questionnaire."""
    df = load_questionnaires(spark, data_dir)
    path = path or new_scratch_path(spark, "classifier")
    Classifier.fit(df, FEATURE_COLUMNS, LABEL_COLUMN).save(path)
    return (
        Classifier.load(spark, path)
        .score(df)
        .select(KEY_COLUMN, LABEL_COLUMN, "probability", "prediction")
    )


def logistic_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 60% of the labelled questionnaires and return the scores and holdout AUC."""
    scored_df = train_and_test(
        load_questionnaires(spark, data_dir), FEATURE_COLUMNS, LABEL_COLUMN, KEY_COLUMN
    )
    return scored_df.select(
        KEY_COLUMN, "label", "split", "probability", "prediction", "test_auc"
    )


def logistic_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold probabilities and per-fold ROC AUC from five-fold cross-validation."""
    return cross_validate(
        load_questionnaires(spark, data_dir), FEATURE_COLUMNS, LABEL_COLUMN, KEY_COLUMN
    )


def multiclass_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict class probabilities for each questionnaire with a non-negative label."""
    labelled_df = load_questionnaires(spark, data_dir).filter(F.col(LABEL_COLUMN) >= 0)
    return predict_multiclass_scores(
        labelled_df, FEATURE_COLUMNS, LABEL_COLUMN, KEY_COLUMN
    )


FEATURE_ROC_AUC_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) FILTER (affairs = 1) AS positives,
           count(*) FILTER (affairs = 0) AS negatives,
           (sum(mean_rank) FILTER (affairs = 1) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT affairs, rank() OVER (ORDER BY {name})
                        + (count(*) OVER (PARTITION BY {name}) - 1) / 2 AS mean_rank
        FROM survey WHERE isfinite({name}::DOUBLE) AND affairs IN (0, 1))
    """ for name in FEATURE_COLUMNS.numeric)


def feature_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's exact ROC AUC to find strong predictors or target leakage."""
    return feature_aucs(
        load_questionnaires(spark, data_dir), FEATURE_COLUMNS, LABEL_COLUMN
    )
