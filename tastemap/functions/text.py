"""Column expressions for tokenizing, splitting and joining strings."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each character is a separate delimiter: space, comma and pipe.
TOKEN_DELIMITERS = " ,|"
TAG_SEPARATOR = "|"


def tokens(line: Column, delimiters: str = TOKEN_DELIMITERS) -> Column:
    """Split a line on every delimiter, keeping empty tokens except trailing ones.

    An empty line yields one empty token, and a line of only delimiters yields an empty array.
    """
    separator, *other_delimiters = delimiters
    normalized = line
    for delimiter in other_delimiters:
        normalized = F.replace(normalized, F.lit(delimiter), F.lit(separator))
    has_token = F.ltrim(line, F.lit(delimiters)) != ""
    parts = F.split(F.rtrim(normalized, F.lit(separator)), re.escape(separator))
    return F.when(has_token | (line == ""), parts).otherwise(F.array())


def split_tags(tags: Column, separator: str = TAG_SEPARATOR) -> Column:
    """Split on `separator`, keeping empty tags. Null or empty input yields an empty array."""
    return F.when(tags != "", F.split(tags, re.escape(separator))).otherwise(F.array())


def sequence_to_text(items: Column) -> Column:
    """Join an array of ids with single spaces."""
    return F.array_join(items.cast("array<string>"), " ")


def text_to_sequence(text: Column, item_type: str = "bigint") -> Column:
    """Parse `sequence_to_text` output. Items that cannot be cast to `item_type` become null."""
    return tokens(text, " ").try_cast(f"array<{item_type}>")
