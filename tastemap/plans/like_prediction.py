"""Queries that measure how well likes can be predicted."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators.like_prediction import (
    genre_like_model,
    mean_rating_auc,
    popularity_roc_curve,
)
from tastemap.plans.sql import TYPED_RATINGS_CTE
from tastemap.sources.tables import load_movies, load_ratings

LIKE_ROC_CURVE_SQL = f"""
WITH {TYPED_RATINGS_CTE},
scored AS (
    SELECT count(*) OVER (PARTITION BY movie_id) AS threshold, rating >= 3.5 AS liked
    FROM typed WHERE movie_id IS NOT NULL AND rating IS NOT NULL),
counts AS (
    SELECT threshold, (sum(count(*) FILTER (liked)) OVER w)::BIGINT AS true_positives,
           (sum(count(*) FILTER (NOT liked)) OVER w)::BIGINT AS false_positives
    FROM scored GROUP BY threshold WINDOW w AS (ORDER BY threshold DESC)),
points AS (
    SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS tpr,
           false_positives / nullif(max(false_positives) OVER (), 0) AS fpr
    FROM counts),
strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER w) * (tpr + lag(tpr, 1, 0) OVER w) / 2 AS strip
    FROM points WINDOW w AS (ORDER BY threshold DESC))
SELECT * EXCLUDE (strip), sum(strip) OVER () AS auc FROM strips
"""


def like_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve and AUC of movie popularity as a predictor of likes."""
    return popularity_roc_curve(load_ratings(spark, data_dir))


def approx_like_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC, to within 0.1%, of the sum of the movie and user mean ratings."""
    return mean_rating_auc(load_ratings(spark, data_dir))


def like_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each movie's like probability by genre, training on the earliest 60% of ratings."""
    return genre_like_model(load_ratings(spark, data_dir), load_movies(spark, data_dir))
