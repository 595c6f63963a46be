"""Language-agnostic text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tastemap.llm.arrays import (
    Words,
    mix64,
    lengths_to_segment_ids,
    matrix_to_list_array,
    segment_sums,
    iter_slice_bounds,
)

_SENTENCE_TERMINATORS = ".!?"
_PROSE_PUNCTUATION = ",;:'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    "!?",
    _PROSE_PUNCTUATION,
    "".join(
        char
        for char in string.punctuation
        if char not in _SENTENCE_TERMINATORS + _PROSE_PUNCTUATION
    ),
)
STATISTIC_COUNT = len(_BYTE_CLASSES) + 12


def text_statistics(text: Column | str) -> Column:
    """Return an array column of lengths, character and word class ratios, and repetition metrics.

    Statistics are computed over the full text. Null is treated as an empty string.
    """

    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_statistics(Words.of(texts[bounds]))
            for bounds in iter_slice_bounds(texts)
        ]
        return matrix_to_list_array(
            np.concatenate([np.zeros((0, STATISTIC_COUNT)), *chunks], dtype=np.float32)
        )

    return F.arrow_udf(compute_batch_statistics, "array<float>")(text)


def _compute_statistics(words: Words) -> np.ndarray:
    word_counts = words.counts
    lengths = words.ends - words.starts
    hashes = words.hashes()
    text_indices = lengths_to_segment_ids(word_counts)
    ends_line = words.ends_line()

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.first) / np.maximum(word_counts, 1)

    first_bytes = words.data[words.starts]
    begins_with_letter = np.isin(first_bytes, list(string.ascii_letters.encode())) | (
        first_bytes > 0x7F
    )
    ends_sentence = np.isin(
        words.data[words.ends - 1], list(_SENTENCE_TERMINATORS.encode())
    )
    previous_hashes = _lag_hashes(hashes, text_indices, 1)
    trigram_hashes = (
        mix64(mix64(_lag_hashes(hashes, text_indices, 2)) + previous_hashes) + hashes
    )
    return np.column_stack(
        [
            np.log1p(word_counts),
            np.log1p(mean_per_text(lengths)),
            np.sqrt(mean_per_text(ends_line)),
            mean_per_text(lengths <= 3),
            mean_per_text(lengths >= 12),
            mean_per_text(begins_with_letter),
            mean_per_text(ends_sentence),
            np.sqrt(mean_per_text(ends_line & ~ends_sentence)),
            mean_per_text(hashes == previous_hashes),
            *_repetition_ratios(hashes, text_indices, word_counts),
            _repetition_ratios(trigram_hashes, text_indices, word_counts)[0],
            np.sqrt(_byte_class_ratios(words)),
        ]
    )


def _lag_hashes(hashes: np.ndarray, text_indices: np.ndarray, lag: int) -> np.ndarray:
    """Return the hash of the word `lag` positions earlier in the same text, or zero if none."""
    lagged = np.zeros_like(hashes)
    lagged[lag:] = hashes[:-lag] * (text_indices[lag:] == text_indices[:-lag])
    return lagged


def _repetition_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate values and fraction of duplicates of its mode."""
    keys = np.sort((text_indices << 40) | (hashes >> 24).view(np.int64))
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(len(word_counts), np.int64)
    np.maximum.at(max_repeats, text_indices[run_starts], repeats)
    total_repeats = np.bincount(
        text_indices[run_starts], repeats, minlength=len(word_counts)
    )
    return total_repeats / np.maximum(word_counts, 1), max_repeats / np.maximum(
        word_counts, 1
    )


def _byte_class_ratios(words: Words) -> np.ndarray:
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES, start=1):
        class_by_byte[list(chars.encode())] = class_id
    class_ids = class_by_byte[words.data]
    positions = np.flatnonzero(class_ids != 0)
    offsets, class_ids = (
        np.searchsorted(positions, words.text_offsets),
        class_ids[positions],
    )
    counts = [
        segment_sums(class_ids == i + 1, offsets) for i in range(len(_BYTE_CLASSES))
    ]
    return np.column_stack(counts) / np.maximum(np.diff(words.text_offsets), 1)[:, None]
