"""Text, CSV and JSON Lines file I/O. Every reader accepts a single file or a directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemap.filesystem import Location
from tastemap.operators.columns import project_columns

# Mappings from the library's column names to CSV header names.
RATINGS_HEADER = {
    "user_id": "userId",
    "movie_id": "movieId",
    "rating": "rating",
    "ts": "timestamp",
}
MOVIES_HEADER = {"movie_id": "movieId", "title": "title", "genres": "genres"}

# RFC 4180: quotes inside a field are escaped by doubling, and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text as one `(file, line)` row per line. LF, CR and CRLF are all line terminators."""
    lines = spark.read.text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read a directory's files as one `(delivery_id, line)` row per line.

    The id is the file's relative path, so it stays stable if the whole directory is moved.
    """
    lines = spark.read.text(path, recursiveFileLookup=True)
    base_depth = Location(spark, re.sub(r"[^/]*[*?\[{].*", ".", path)).depth()
    segments = F.split(
        F.regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?/", ""), "/"
    )
    relative_segments = F.slice(
        segments, F.least(F.lit(base_depth + 1), F.size(segments)), F.size(segments)
    )
    return lines.select(F.array_join(relative_segments, "/"), "value").toDF(
        "delivery_id", "line"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV with a header, as string columns unless a `schema` is given. Empty fields are null.

    A mismatched header fails the read. `multi_line` allows line breaks in quoted fields, but makes
    files non-splittable. If omitted, it is auto-detected with a quick scan for lines that have
    unbalanced quotes.
    """
    if multi_line is None:
        quote_count = F.octet_length("value") - F.octet_length(
            F.replace("value", F.lit('"'))
        )
        multi_line = spark.read.text(path).filter(quote_count % 2 == 1).count() > 0
    return spark.read.csv(
        path, schema, multiLine=multi_line, enforceSchema=False, **_CSV_DIALECT
    )


def read_ratings_csv(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read the raw rating log as string columns `(user_id, movie_id, rating, ts)`."""
    return _select_by_header(
        read_csv(spark, path, multi_line=multi_line), RATINGS_HEADER
    )


def read_movies_csv(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read the raw movie catalogue as string columns `(movie_id, title, genres)`."""
    return _select_by_header(
        read_csv(spark, path, multi_line=multi_line), MOVIES_HEADER
    )


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines. Without a `schema`, an extra pass infers one from all records."""
    return spark.read.json(path, schema)


def write_csv(rows: DataFrame, path: str, rows_per_file: int | None = None) -> None:
    """Write a CSV directory compatible with `read_csv`, overwriting any existing output."""
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    rows.write.options(**options).csv(path, mode="overwrite", **_CSV_DIALECT)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and return a scan of it."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _select_by_header(rows: DataFrame, header: dict[str, str]) -> DataFrame:
    if not set(header.values()) <= set(rows.columns):
        raise ValueError(
            f"Expected the CSV columns {[*header.values()]}, found {rows.columns}."
        )
    return project_columns(rows, header)
