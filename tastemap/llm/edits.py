"""Apply a table of byte-range replacements to document text."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.joins import split_by_key_bitmap, unique_column_name
from tastemap.operators.groups import lookup_join
from tastemap.scratch import materialize


def collect_edit_lists(edits: DataFrame) -> DataFrame:
    """Aggregate `(key, start, end, replacement)` rows into a sorted, deduplicated list per key."""
    sorted_edits = F.sort_array(F.collect_set(F.struct("start", "end", "replacement")))
    return edits.groupBy("key").agg(sorted_edits.alias("edits"))


def apply_edits(
    documents: DataFrame,
    key: Column,
    edit_lists: DataFrame,
    text_column: str,
    count_column: str,
) -> DataFrame:
    """Replace byte ranges in `text_column` and add each document's edit count as `count_column`.

    `edit_lists` is the output of `collect_edit_lists`, and `key` computes each document's join key.
    Ranges may overlap. Documents without edits skip the shuffle, except for bitmap false positives.
    """
    key_name = unique_column_name(documents, "edit_key")
    list_name = unique_column_name(documents, "edit_list")
    edit_lists = materialize(edit_lists).toDF(key_name, list_name)

    candidates, unmatched = split_by_key_bitmap(
        documents, key, edit_lists.select(key_name)
    )
    edited = lookup_join(
        candidates.withColumn(key_name, key), edit_lists, key_name, "left"
    ).withColumns(
        {
            text_column: F.arrow_udf(_splice_texts, "binary")(
                text_column, list_name
            ).cast("string"),
            count_column: F.coalesce(F.array_size(list_name), F.lit(0)),
        }
    )
    return unmatched.withColumn(count_column, F.lit(0)).union(
        edited.drop(key_name, list_name)
    )


def _splice_texts(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
    def splice(text: bytes | None, edits: list[dict] | None) -> bytes | None:
        if not edits:
            return text
        parts, offset = [], 0
        for edit in edits:
            parts += [text[offset : edit["start"]], edit["replacement"].encode()]
            offset = max(offset, edit["end"])
        return b"".join([*parts, text[offset:]])

    pairs = zip(texts.cast(pa.large_binary()), edit_lists)
    return pa.array(
        [splice(text.as_py(), edits.as_py()) for text, edits in pairs], pa.binary()
    )
