"""Moving Arrow batches in and out of NumPy inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_SLICE_BYTES = 1 << 20
# What a row is taken to cost besides its text, so that a slice of tiny texts has few rows too.
_ROW_OVERHEAD_BYTES = 512


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For consecutive runs of these lengths, the number of the run that holds each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these lengths from these starts, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers or flags between each offset and the next."""
    return np.diff(lengths_to_offsets(values)[offsets])


def iter_slice_bounds(texts: pa.Array, size: int = _MAX_SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices of whole texts, each of about `size` bytes or of a single text."""
    costs = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    ends = (
        np.flatnonzero(np.diff(lengths_to_offsets(costs)[:-1] // size, append=-1)) + 1
    )
    return map(slice, [0, *ends[:-1]], ends)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = _MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by their column `text`, so that work arrays stay small.

    A worker outlives its task, so the memory that it no longer uses is handed back at the end.
    """
    for batch in batches:
        yield from (batch[bounds] for bounds in iter_slice_bounds(batch["text"], size))
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def byte_view(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offsets of the texts in them. Null is empty."""
    raw = _combine_chunks(texts).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = raw.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(raw) + 1, 8 * raw.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of `values` between each offset and the next, which count elements."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit integer that begins at each byte, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of the bytes from each start up to its end. No run may be empty."""
    lengths = ends - starts
    blocks = (lengths + 7) // 8
    within = 8 * concat_ranges(0, blocks)
    remaining = (np.repeat(lengths, blocks) - within).astype(np.uint64)
    content = uint64_windows(data)[np.repeat(starts, blocks) + within]
    content <<= 64 - 8 * np.minimum(remaining, 8)
    return np.add.reduceat(
        mix64(mix64(content) + remaining), lengths_to_offsets(blocks)[:-1]
    )


def vectors_to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Non-null vectors as the rows of a matrix. Shorter ones are padded with zeros."""
    vectors = _combine_chunks(vectors)
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an array of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


@dataclass(frozen=True)
class Words:
    """The runs of bytes between ASCII white space in a batch of texts.

    Word `w` is `data[starts[w]:ends[w]]`. Text `t` begins at byte `text_offsets[t]` and holds the
    words from `first[t]` up to `first[t + 1]`.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        data, offsets = byte_view(texts)
        solid = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        inside_word = np.zeros(len(data) + 1, bool)
        inside_word[1:-1] = solid[1:] & solid[:-1]
        inside_word[offsets] = False
        starts = np.flatnonzero(solid & ~inside_word[:-1])
        ends = np.flatnonzero(solid & ~inside_word[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        return hash_byte_ranges(self.data, self.starts, self.ends)

    def ends_line(self) -> np.ndarray:
        """Whether each word is the last of its line or of its text."""
        last = np.zeros(len(self.starts) + 1, bool)
        last[np.searchsorted(self.starts, np.flatnonzero(self.data == 0x0A))] = True
        last[self.first] = True
        return last[1:]


def _combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
