"""Passage-level deduplication based on repeated spans of consecutive sentences."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.arrays import (
    Words,
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from tastemap.llm.edits import apply_edits, collect_edit_lists
from tastemap.llm.joins import row_key, split_by_key_bitmap
from tastemap.llm.texts import select_key_and_text
from tastemap.operators.groups import lookup_join
from tastemap.scratch import materialize, scratch_scope

# Punctuation that ends a sentence at the end of a word, and closing marks that may follow it.
_ASCII_TERMINATORS = np.frombuffer(b".!?", np.uint8)
_CLOSING_PUNCTUATION = np.frombuffer(b"\"')]", np.uint8)
# Sentence terminators that need no trailing space: ideographic, full-width and Devanagari.
_MULTIBYTE_TERMINATORS = [int.from_bytes(mark.encode(), "little") for mark in "。！？।"]
_MAX_CLAUSE_LENGTH = 8
_MAX_POSITION = 2**63 - 1


@dataclass(frozen=True)
class SpanRule:
    """Settings that define the spans compared during deduplication.

    Each sentence starts a span: the shortest run with at least `sentences` sentences and `words`
    words. The word minimum prevents a few short sentences from matching by chance. A sentence ends
    at a terminator or at the end of a line. Sentences over `longest_sentence` words are split into
    clauses of up to eight words, with boundaries chosen by word hash. Unpunctuated text therefore
    aligns wherever it is copied: with the defaults, two copies of 50 such words always share a span.
    """

    sentences: int = 3
    words: int = 20
    longest_sentence: int = 20


def remove_repeated_spans(
    documents: DataFrame,
    rule: SpanRule = SpanRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sentence in a previously seen span, along with its trailing whitespace.

    Returns all rows and columns, with the cleaned text and its number of duplicate spans in
    `n_repeated_spans`, overwriting any column of that name. Spans are compared by their words,
    ignoring whitespace. They are ordered by id (nulls last) and then by position in the text, so
    rows with the same id are not deduplicated against each other. Null text stays null, text
    shorter than a span is unchanged, and a fully duplicated text becomes empty.
    """
    with scratch_scope(documents.sparkSession) as keep:
        duplicate_spans = find_repeated_spans(documents, rule, id_column, text_column)
        edit_lists = keep(
            collect_edit_lists(duplicate_spans.withColumn("replacement", F.lit("")))
        )
    key = row_key(id_column, text_column)
    return apply_edits(documents, key, edit_lists, text_column, "n_repeated_spans")


def find_repeated_spans(
    documents: DataFrame,
    rule: SpanRule = SpanRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `key.id`, UTF-8 offsets `start` and `end`, and `first_id` for previously seen spans.

    Only hashes are shuffled. They are aggregated map-side, so even a passage shared by a third of
    the corpus is shuffled only once per task.
    """
    texts = select_key_and_text(
        documents, text_column, key=row_key(id_column, text_column)
    )
    key_type = texts.schema["key"].dataType.simpleString()
    spans = materialize(
        texts.mapInArrow(
            lambda batches: _span_batches(batches, rule),
            f"key {key_type}, start int, end int, high long, low long, again boolean",
        )
    )
    sort_key = F.coalesce("key.id", F.lit(_MAX_POSITION))
    duplicate_hashes = materialize(
        spans.groupBy("high", "low")
        .agg(F.min(sort_key).alias("first_id"), F.count("*").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    candidates, _ = split_by_key_bitmap(spans, "high", duplicate_hashes.select("high"))
    return (
        lookup_join(candidates, duplicate_hashes, ["high", "low"])
        .filter(F.col("again") | (sort_key > F.col("first_id")))
        .select("key", "start", "end", "first_id")
    )


def _span_batches(
    batches: Iterator[pa.RecordBatch], rule: SpanRule
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per span. `again` flags spans seen earlier in the same text."""
    for batch in slice_text_batches(batches):
        words, multibyte_ends = _split_at_multibyte_terminators(Words.of(batch["text"]))
        hashes = words.hashes()
        bounds = _sentence_bounds(words, hashes, multibyte_ends, rule.longest_sentence)

        starts = bounds[:-1]
        stop_indices = np.searchsorted(bounds, starts + rule.words)
        stop_indices = np.maximum(stop_indices, np.arange(len(starts)) + rule.sentences)
        stops = np.append(bounds, _MAX_POSITION).take(stop_indices, mode="clip")
        rows = np.searchsorted(words.first, starts, side="right") - 1
        within_text = stops <= words.first[rows + 1]
        starts, stops, rows = starts[within_text], stops[within_text], rows[within_text]

        view = memoryview(hashes)
        digests = [
            xxhash.xxh3_128_digest(view[start:stop])
            for start, stop in zip(starts, stops)
        ]
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        first_seen = {}
        is_repeat = [
            first_seen.setdefault(key, start) != start
            for key, start in zip(zip(rows, digests), starts)
        ]

        text_starts = words.text_offsets[rows]
        text_ends = words.text_offsets[rows + 1]
        end_offsets = np.minimum(
            np.append(words.starts, len(words.data))[stops], text_ends
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "start": (words.starts[starts] - text_starts).astype(np.int32),
                "end": (end_offsets - text_starts).astype(np.int32),
                "high": high,
                "low": low,
                "again": np.array(is_repeat, bool),
            }
        )


def _split_at_multibyte_terminators(words: Words) -> tuple[Words, np.ndarray]:
    """Split words after multibyte terminators; also return the indices of words ending in one."""
    lead_offsets = np.flatnonzero(words.data >= 0xE0)
    split_offsets = (
        lead_offsets[
            np.isin(
                uint64_windows(words.data)[lead_offsets] & 0xFFFFFF,
                _MULTIBYTE_TERMINATORS,
            )
        ]
        + 3
    )
    word_indices = np.searchsorted(words.ends, split_offsets)
    is_mid_word = words.ends[word_indices] != split_offsets
    starts = np.insert(
        words.starts, word_indices[is_mid_word] + 1, split_offsets[is_mid_word]
    )
    ends = np.insert(words.ends, word_indices[is_mid_word], split_offsets[is_mid_word])
    first_words = np.searchsorted(starts, words.text_offsets)
    return Words(
        words.data, words.text_offsets, starts, ends, first_words
    ), np.searchsorted(ends, split_offsets)


def _sentence_bounds(
    words: Words,
    hashes: np.ndarray,
    multibyte_ends: np.ndarray,
    max_sentence_words: int,
) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[np.maximum(words.ends - 2, words.starts)]
    ends_sentence = (
        np.isin(
            np.where(np.isin(last_byte, _CLOSING_PUNCTUATION), prev_byte, last_byte),
            _ASCII_TERMINATORS,
        )
        | words.ends_line()
    )
    ends_sentence[multibyte_ends] = True
    lengths = np.diff(np.flatnonzero(ends_sentence), prepend=-1)
    ends_sentence[_clause_ends(hashes, lengths, max_sentence_words)] = True
    return np.append(0, np.flatnonzero(ends_sentence) + 1)


def _clause_ends(
    hashes: np.ndarray, lengths: np.ndarray, max_sentence_words: int
) -> np.ndarray:
    """Find clause boundaries in long sentences by winnowing (Schleimer et al., 2003).

    The word with the minimum hash in each window ends a clause, so every window contains a
    boundary, however few distinct words the sentence has.
    """
    is_long = lengths > max(max_sentence_words, _MAX_CLAUSE_LENGTH)
    window_starts = concat_ranges(
        lengths_to_offsets(lengths)[:-1][is_long],
        lengths[is_long] - _MAX_CLAUSE_LENGTH + 1,
    )
    argmin = window_starts
    for step in range(1, _MAX_CLAUSE_LENGTH):
        argmin = np.where(
            hashes[window_starts + step] < hashes[argmin], window_starts + step, argmin
        )
    return argmin
