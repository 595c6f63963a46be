"""Plain-text exports of vectors and sequences, for systems that do not read Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.text import sequence_to_text, text_to_sequence
from tastemap.functions.vectors import is_finite_vector, text_to_vector, vector_to_text
from tastemap.sources.files import read_csv, write_csv


def write_vectors_csv(
    df: DataFrame, path: str, id_column: str, vector_column: str = "embedding"
) -> None:
    """Export `item,embedding` records, overwriting any existing export.

    Each vector is serialized as one comma-separated field. Rows whose vector is null, empty or
    non-finite are skipped.
    """
    vector = F.col(vector_column)
    records = df.filter(is_finite_vector(vector)).select(
        id_column, vector_to_text(vector)
    )
    write_csv(records.toDF("item", "embedding"), path)


def read_vectors_csv(
    spark: SparkSession, path: str, id_type: str = "bigint"
) -> DataFrame:
    """Load an export as `(item, embedding)`."""
    records = read_csv(spark, path, f"item {id_type}, embedding string")
    return records.withColumn("embedding", text_to_vector(F.col("embedding")))


def write_sequences_text(sequences: DataFrame, path: str) -> None:
    """Export each row's `movie_ids` as one line, overwriting any existing export."""
    sequences.select(sequence_to_text(F.col("movie_ids"))).write.mode("overwrite").text(
        path
    )


def read_sequences_text(spark: SparkSession, path: str) -> DataFrame:
    """Load lines of space-separated ids as `movie_ids`."""
    return spark.read.text(path).select(
        text_to_sequence(F.col("value")).alias("movie_ids")
    )
