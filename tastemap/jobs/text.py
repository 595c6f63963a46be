"""Jobs that process text files."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.functions.text import TOKEN_DELIMITERS
from tastemap.operators.words import count_words
from tastemap.sources.files import read_text, write_table


def word_count(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    delimiters: str = TOKEN_DELIMITERS,
) -> DataFrame:
    """Count the occurrences of each token in a directory of text files.

    Writes `word_counts`.
    """
    counts = count_words(read_text(spark, input_path), delimiters)
    return write_table(counts, f"{output_path}/word_counts")
