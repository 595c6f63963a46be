"""Strict parsing of raw CSV and JSON lines, with malformed lines routed to a quarantine.

The parsers take a DataFrame with a `line` column and pass its other columns through.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.operators.ratings import RATING_TYPES, parse_ratings
from tastemap.scratch import materialize
from tastemap.sizing import repartition_if_small
from tastemap.sources.files import RATINGS_HEADER

_CSV_FIELD_PATTERN = r'(?:"[^",]*+"|[^",]*+)'
_QUOTED_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


@dataclass(frozen=True)
class ParsedLines:
    """Typed `records`, and the raw malformed lines in `quarantine`. Blank lines are dropped."""

    records: DataFrame
    quarantine: DataFrame


def parse_rating_lines(lines: DataFrame) -> ParsedLines:
    """Parse CSV lines of exactly four numbers, each optionally quoted. Header lines are skipped."""
    line, fields = F.col("line"), list(RATING_TYPES)
    data_lines = repartition_if_small(lines).filter(
        ~_is_blank(line) & (line != ",".join(RATINGS_HEADER.values()))
    )
    has_valid_quoting = ~line.contains('"') | line.rlike(_QUOTED_CSV_LINE_PATTERN)
    unquoted = F.when(has_valid_quoting, F.replace(line, F.lit('"')))
    # Extra fields stay attached to the last one, which then fails numeric parsing.
    split_lines = data_lines.withColumn("_values", F.split(unquoted, ",", len(fields)))
    field_cols = [
        F.get("_values", index).alias(name) for index, name in enumerate(fields)
    ]
    parsed = parse_ratings(split_lines.select(*lines.columns, *field_cols))
    is_valid = reduce(operator.and_, (F.col(name).isNotNull() for name in fields))
    return _split_valid_and_quarantined(
        parsed.withColumn("line", F.when(~is_valid, line)), fields
    )


def parse_json_lines(lines: DataFrame, field_types: Mapping[str, str]) -> ParsedLines:
    """Parse one JSON object per line. Declared fields must be absent, null or correctly typed.

    `field_types` maps each field to 'string' or 'double'. Other fields are ignored.
    """
    line = F.col("line")
    parsed = (
        repartition_if_small(lines)
        .filter(~_is_blank(line))
        .withColumn("_members", _parse_json_object(line))
    )
    members = {name: F.col("_members")[name] for name in field_types}
    allowed_types = {
        "string": ["null", "string"],
        "double": ["null", "bigint", "double"],
    }
    type_checks = [
        _json_type(members[name]).isin(allowed_types[dtype])
        for name, dtype in field_types.items()
    ]
    is_valid = reduce(operator.and_, type_checks, F.col("_members").isNotNull())
    validated = parsed.withColumns(
        {name: members[name].try_cast(dtype) for name, dtype in field_types.items()}
        | {"line": F.when(~is_valid, line)}
    )
    return _split_valid_and_quarantined(validated.drop("_members"), list(field_types))


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Infer `(field_name, field_type, filled_rows)` from every line that is a JSON object.

    A mix of 'bigint' and 'double' widens to 'double'. Any other mix falls back to 'string'.
    """
    exploded = F.explode(_parse_json_object(F.col("line"))).alias("field_name", "value")
    members = repartition_if_small(lines).select(exploded)
    type_counts = members.groupBy(
        "field_name", _json_type(F.col("value")).alias("kind")
    ).count()
    is_non_null = F.col("kind") != "null"
    observed_types = F.sort_array(F.collect_set(F.when(is_non_null, F.col("kind"))))
    field_type = (
        F.when(F.size(observed_types) == 1, observed_types[0])
        .when(observed_types == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return type_counts.groupBy("field_name").agg(
        field_type.alias("field_type"),
        F.sum(F.when(is_non_null, F.col("count")).otherwise(0)).alias("filled_rows"),
    )


def _split_valid_and_quarantined(df: DataFrame, fields: list[str]) -> ParsedLines:
    """Split valid rows (null `line`) from malformed ones, materializing first to parse only once."""
    materialized = materialize(df)
    is_valid = F.col("line").isNull()
    return ParsedLines(
        materialized.filter(is_valid).drop("line"),
        materialized.filter(~is_valid).drop(*fields),
    )


def _is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def _parse_json_object(line: Column) -> Column:
    """Parse a line into a map of variants, or null if it is not exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the line is wrapped
    in an array with its own hash as a sentinel, which is the second element only if there is none.
    """
    sentinel = F.xxhash64(line)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(","), sentinel, F.lit("]"))
    )

    def extract_members(wrapped: Column) -> Column:
        members = F.try_variant_get(wrapped, "$[0]", "map<string,variant>")
        return F.when(F.try_variant_get(wrapped, "$[1]", "bigint") == sentinel, members)

    return F.transform(F.array(parsed), extract_members)[0]


def _json_type(value: Column) -> Column:
    """Classify a variant as 'null', 'string', 'boolean', 'bigint', 'double', 'array' or 'struct'."""
    variant_types = {
        "VOI": "null",
        "STR": "string",
        "BOO": "boolean",
        "BIG": "bigint",
        "DEC": "double",
        "DOU": "double",
        "ARR": "array",
        "OBJ": "struct",
    }
    type_map = F.create_map(
        *(F.lit(item) for entry in variant_types.items() for item in entry)
    )
    return type_map[
        F.coalesce(F.substring(F.schema_of_variant(value), 1, 3), F.lit("VOI"))
    ]
