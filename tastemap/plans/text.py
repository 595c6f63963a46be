"""Queries on `text_lines`."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators.words import count_words, frequent_words, tokenize
from tastemap.sources.tables import load_table

LINE_TOKENS_SQL = """
WITH split AS (
    SELECT file_id, line_no, regexp_split_to_array(rtrim(line, ',| '), '[,| ]') AS tokens
    FROM text_lines WHERE line = '' OR rtrim(line, ',| ') <> '')
SELECT file_id, line_no, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token
FROM split
"""


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, with its line number and position in the line."""
    return tokenize(load_table(spark, data_dir, "text_lines"))


WORD_COUNTS_SQL = (
    f"SELECT token AS word, count(*) AS cnt FROM ({LINE_TOKENS_SQL}) GROUP BY token"
)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token."""
    return count_words(load_table(spark, data_dir, "text_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens that make up at least 0.1% of the text, with counts estimated by a sketch."""
    return frequent_words(load_table(spark, data_dir, "text_lines"))
