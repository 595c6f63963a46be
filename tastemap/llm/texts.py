"""Helpers for passing text to Python workers in size-limited Arrow batches."""

from pyspark.sql import Column, DataFrame

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(documents: DataFrame) -> DataFrame:
    """Set the session's Arrow batch byte limit if it is unset, and return `documents` unchanged.

    The default batch size is 10,000 rows. For documents, that is tens of megabytes per task, held
    both in JVM off-heap memory and in Python.
    """
    conf = documents.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, str(_MAX_BATCH_BYTES))
    return documents


def select_key_and_text(
    documents: DataFrame, text_column: str, **key: Column
) -> DataFrame:
    """Select only the named key and `text` to avoid name collisions with intermediate columns."""
    return (
        limit_arrow_batch_size(documents)
        .select(*key.values(), text_column)
        .toDF(*key, "text")
    )
