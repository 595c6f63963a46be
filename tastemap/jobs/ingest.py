"""Jobs that ingest raw lines into typed tables and quarantine lines that fail validation."""

from pyspark.sql import DataFrame, SparkSession

from tastemap.scratch import scratch_scope
from tastemap.sources.files import read_text, write_table
from tastemap.sources.questionnaires import FIELD_TYPES
from tastemap.sources.raw_lines import ParsedLines, parse_json_lines, parse_rating_lines


def ingest_ratings(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Ingest ratings CSV files, validating each line against the four-column schema.

    Writes `records` and `quarantine`, both including the source file of each line.
    """
    with scratch_scope(spark):
        return write_parsed_lines(
            parse_rating_lines(read_text(spark, input_path)), output_path
        )


def ingest_questionnaires(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Ingest JSON Lines questionnaires, validating each line against the declared field types.

    Writes `records` and `quarantine`, both including the source file of each line.
    """
    with scratch_scope(spark):
        parsed = parse_json_lines(read_text(spark, input_path), FIELD_TYPES)
        return write_parsed_lines(parsed, output_path)


def write_parsed_lines(parsed: ParsedLines, output_path: str) -> DataFrame:
    """Write `records` and `quarantine`, and return the records."""
    write_table(parsed.quarantine, f"{output_path}/quarantine")
    return write_table(parsed.records, f"{output_path}/records")
