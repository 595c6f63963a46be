"""Jobs that incrementally merge ratings CSV files into persisted tables.

The first run bootstraps the table from the rating log. Every run then applies the unprocessed files
in the deliveries directory, identifying them by relative path. A file must be fully written by the
time it appears there.
"""

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators.ratings import parse_ratings
from tastemap.sources.files import read_deliveries, read_ratings_csv
from tastemap.streaming.feeds import sync_table
from tastemap.streaming.maintained import IncrementalTable
from tastemap.streaming.tables import LatestRatings, MovieRatingStats, TransitionCounts
from tastemap.streaming.vectors import MovieVectors


def merge_rating_stats(
    spark: SparkSession, ratings_path: str, deliveries_path: str, table_path: str
) -> DataFrame:
    """Merge new ratings files into each movie's rating count, mean and variance."""
    return _merge_deliveries(
        MovieRatingStats(spark, table_path), ratings_path, deliveries_path
    )


def merge_transition_counts(
    spark: SparkSession, ratings_path: str, deliveries_path: str, table_path: str
) -> DataFrame:
    """Merge new ratings files, including late-arriving ratings, into the like transition counts."""
    return _merge_deliveries(
        TransitionCounts(spark, table_path), ratings_path, deliveries_path
    )


def upsert_latest_ratings(
    spark: SparkSession, ratings_path: str, deliveries_path: str, table_path: str
) -> DataFrame:
    """Upsert new ratings files, keeping the latest rating per user and movie."""
    return _merge_deliveries(
        LatestRatings(spark, table_path), ratings_path, deliveries_path
    )


def refresh_embeddings(
    spark: SparkSession, ratings_path: str, deliveries_path: str, table_path: str
) -> DataFrame:
    """Update movie embeddings from new ratings files, keeping old and new vectors comparable."""
    return _merge_deliveries(
        MovieVectors(spark, table_path), ratings_path, deliveries_path
    )


def _merge_deliveries(
    table: IncrementalTable, ratings_path: str, deliveries_path: str
) -> DataFrame:
    lines = read_deliveries(table.spark, deliveries_path)
    sync_table(
        table, lambda: parse_ratings(read_ratings_csv(table.spark, ratings_path)), lines
    )
    return table.read()
