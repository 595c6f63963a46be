"""Encode text as token ids using the `tokenizers` library."""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tastemap.llm.arrays import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    concat_ranges,
    hash_byte_ranges,
)

TEXT_BYTES_PER_CALL = 6 << 20

_WORDS_PER_CALL = 128
_PLAIN_WORD_PATTERN = r"^ \pL+$"
# Leading-space markers used by byte-level and SentencePiece vocabularies.
_SPACE_MARKERS = ("Ġ", "▁")
# Synthetic text used to detect whether tokenization depends on context across word boundaries.
_PROBE_TEXT = "One two,  three.\n\n four's 56 7.8 é   NEW York \t été,... (a) . of the x.y a-b_C#! "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """Encodes full texts without adding special tokens, then appends `end_id` to each.

    Null is treated as an empty string. The tokenizer definition is serialized with the encoder, so
    executors do not need the file. Most tokenizers encode each word independently. For those, the
    encoder tokenizes each distinct word once and caches up to `remembered_words` words (about 100
    bytes each), producing the same token ids several times faster.

    If `special_tokens_as_text` is set, special token strings in the input are encoded as plain text.
    """

    def __init__(
        self,
        path: str,
        end_id: int,
        special_tokens_as_text: bool = False,
        remembered_words: int = 1 << 18,
    ):
        self.end_id = end_id
        self._most_words = remembered_words
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_tokens_as_text = special_tokens_as_text
        self._tokenizer: Tokenizer | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._tokenizer is None:
            self._load()
        if self._word_by_word:
            token_ids, offsets = self._encode_by_word(texts)
        else:
            token_ids, lengths = _encode_in_batches(
                self._encode_apart, texts.fill_null(""), 1
            )
            offsets = lengths_to_offsets(lengths)
        return np.insert(token_ids, offsets[1:], self.end_id), np.diff(offsets) + 1

    def per_worker(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Return a getter for the worker-local encoder, whose word cache is reused across tasks.

        This relies on workers caching a broadcast value for as long as their tasks use it.
        """
        worker_cache = spark.sparkContext.broadcast({})
        return lambda: worker_cache.value.setdefault("encoder", self)

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.encode_special_tokens = self._special_tokens_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Cache entry 0 is an empty-word sentinel, so lookups always have an entry to compare with.
        self._words = pa.array([b""], pa.large_binary())
        self._ids, self._offsets = np.zeros(0, "<u4"), np.zeros(2, np.int64)
        self._hashes, self._entries = np.zeros(1, np.uint64), np.zeros(1, np.int32)
        self._marked, self._marks_end = _word_boundary_flags(self._tokenizer)
        reserved_chars = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._separable = [
            ord(char) for char in string.punctuation if char not in f"'{reserved_chars}"
        ]
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._word_by_word = (
            expected_ids == self._encode_by_word(pa.array([_PROBE_TEXT]))[0].tolist()
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = byte_view(texts)
        word_offsets = _word_split_offsets(data, text_offsets, self._separable)
        words = binary_array(data, word_offsets).dictionary_encode()
        token_ids, starts, lengths = self._look_up(words.dictionary)
        dictionary_tokens = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), token_ids[concat_ranges(starts, lengths)]
        )
        word_tokens = dictionary_tokens.take(words.indices)
        offsets = word_tokens.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return word_tokens.flatten().to_numpy(), offsets

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and each distinct word's start offset and length within it.

        Cached words are found by binary search on the sorted hashes and verified by comparing
        bytes. Cache misses are encoded, then cached if they all fit.
        """
        data, word_offsets = byte_view(words)
        hashes = hash_byte_ranges(data, word_offsets[:-1], word_offsets[1:])
        hash_order = np.argsort(hashes)
        entries = np.empty(len(words), np.int64)
        positions = np.searchsorted(self._hashes, hashes[hash_order])
        entries[hash_order] = self._entries.take(positions, mode="clip")
        is_miss = np.asarray(pc.not_equal(self._words.take(entries), words), bool)

        miss_indices = np.flatnonzero(is_miss)
        uncached_words = words.take(miss_indices).view(pa.large_utf8())
        is_plain = np.asarray(
            pc.match_substring_regex(uncached_words, _PLAIN_WORD_PATTERN)
        )
        plain_words = words.take(miss_indices[is_plain])
        other_words = words.take(miss_indices[~is_plain])
        miss_indices = np.append(miss_indices[is_plain], miss_indices[~is_plain])
        entries[miss_indices] = len(self._words) + np.arange(len(miss_indices))

        new_token_ids, lengths = zip(
            _encode_in_batches(self._encode_together, plain_words, _WORDS_PER_CALL),
            _encode_in_batches(self._encode_apart, other_words, _WORDS_PER_CALL),
        )
        token_ids = np.concatenate([self._ids, *new_token_ids])
        offsets = np.append(
            self._offsets, len(self._ids) + np.concatenate(lengths).cumsum()
        )
        if len(offsets) <= self._most_words and len(token_ids) <= 8 * self._most_words:
            self._words = pa.concat_arrays([self._words, plain_words, other_words])
            self._ids, self._offsets = token_ids, offsets
            positions = positions[is_miss[hash_order]]
            sorted_misses = hash_order[is_miss[hash_order]]
            self._hashes = np.insert(self._hashes, positions, hashes[sorted_misses])
            self._entries = np.insert(self._entries, positions, entries[sorted_misses])
        return token_ids, offsets[entries], offsets[entries + 1] - offsets[entries]

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one string, matching the output of `_encode_apart` at half the cost.

        Falls back to `_encode_apart` unless there is exactly one boundary token per word.
        """
        (encoded,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        token_ids = np.array(encoded.ids, "<u4")
        boundaries = np.flatnonzero(self._marked[token_ids])
        if len(boundaries) != len(words):
            return self._encode_apart(words)
        return token_ids, np.diff(
            np.append(-1, boundaries)
            if self._marks_end
            else np.append(boundaries, len(token_ids))
        )

    def _encode_apart(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text independently and return the token ids and per-text token counts."""
        encoded = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        text_indices = np.array(encoded.word_ids, np.int64)
        return np.array(encoded.ids, "<u4"), np.bincount(
            text_indices, minlength=len(texts)
        )


def _encode_in_batches(
    encode: Callable, texts: pa.Array, batch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    strings = [
        raw.decode(errors="replace")
        for raw in np.asarray(texts.cast(pa.large_binary()))
    ]
    results = [
        encode(strings[start : start + batch_size])
        for start in range(0, len(strings), batch_size)
    ]
    return tuple(
        map(np.concatenate, zip((np.zeros(0, "<u4"), np.zeros(0, np.int64)), *results))
    )


def _word_boundary_flags(tokenizer: Tokenizer) -> tuple[np.ndarray, bool]:
    """Return a mask of word-boundary token ids, and whether it marks word ends instead of starts."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    is_boundary = np.zeros(max(vocabulary.values()) + 1, bool)
    for token, token_id in vocabulary.items():
        is_boundary[token_id] = (
            token.endswith(suffix) if suffix else token.startswith(_SPACE_MARKERS)
        )
    return is_boundary, bool(suffix)


def _word_split_offsets(
    data: np.ndarray, text_offsets: np.ndarray, delimiters: list[int]
) -> np.ndarray:
    """Return the byte offsets at which to split words: between texts, before a space adjacent to a
    visible ASCII character, and between an ASCII letter and a following byte in `delimiters`.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - np.uint8(0x61) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    after_letter = np.flatnonzero(is_letter[:-1] & is_visible[1:] & ~is_letter[1:]) + 1
    is_boundary[after_letter] = np.isin(data[after_letter], delimiters)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
