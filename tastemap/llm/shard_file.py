"""Shard file format: token ids compressed with a Re-Pair grammar, with random access.

All numbers are little-endian. The header is followed by these sections, without padding:

| Section | Contents |
| --- | --- |
| rules | Each rule's two symbols and expanded length in tokens, 32 bits each |
| seek points | The token offset of every 256th symbol, 64 bits |
| documents | Each document's id (64 bits), null id flag (8) and token count (64) |
| symbols | The compressed sequence, bit-packed at the minimum width the grammar allows |
"""

import struct

import numpy as np
import pyarrow as pa

from tastemap.llm.arrays import uint64_windows, lengths_to_offsets
from tastemap.llm.grammar import Grammar, compress

_MAGIC = b"REPAIR01"
# Magic bytes, followed by the terminal, rule, document and symbol counts.
_HEADER_FORMAT = "<8s4Q"
_RULE_DTYPE = np.dtype([("pair", "<u4", 2), ("length", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?"), ("length", "<i8")])
_SEEK_POINT_DTYPE = np.dtype("<i8")
_SYMBOLS_PER_SEEK_POINT = 256


def encode_shard(
    doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Encode a shard as bytes, given concatenated `token_ids` and each document's token count."""
    grammar, symbols = compress(token_ids)
    rules = np.empty(len(grammar.rules), _RULE_DTYPE)
    rules["pair"], rules["length"] = grammar.rules, grammar.lengths[grammar.terminals :]
    seek_points = lengths_to_offsets(grammar.lengths[symbols])[
        :-1:_SYMBOLS_PER_SEEK_POINT
    ].astype(_SEEK_POINT_DTYPE)
    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["id"], documents["is_null"] = doc_ids.fill_null(0), doc_ids.is_null()
    documents["length"] = lengths

    symbol_bytes = symbols.astype("<u4").view(np.uint8).reshape(-1, 4)
    bits = np.unpackbits(
        symbol_bytes, axis=1, count=_symbol_bits(grammar), bitorder="little"
    )
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        grammar.terminals,
        *map(len, (rules, documents, symbols))
    )
    sections = (rules, seek_points, documents, np.packbits(bits, bitorder="little"))
    return header + b"".join(section.tobytes() for section in sections)


class ShardReader:
    """Random-access shard reader. Document `d` has id `doc_ids[d]` and token offset `offsets[d]`."""

    def __init__(self, file: pa.NativeFile):
        def read_section(dtype: np.dtype, count: int) -> np.ndarray:
            return np.frombuffer(file.read(dtype.itemsize * count), dtype, count)

        magic, terminal_count, rule_count, document_count, self._symbols = (
            struct.unpack(_HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT)))
        )
        if magic != _MAGIC:
            raise ValueError("This is not a token shard.")
        rules = read_section(_RULE_DTYPE, rule_count)
        lengths = np.append(np.ones(terminal_count, np.int64), rules["length"])
        self._grammar = Grammar(terminal_count, rules["pair"].astype(np.int64), lengths)
        self._marks = read_section(
            _SEEK_POINT_DTYPE, -(-self._symbols // _SYMBOLS_PER_SEEK_POINT)
        )
        documents = read_section(_DOCUMENT_DTYPE, document_count)
        self._file, self._symbols_at = file, file.tell()

        self.doc_ids = pa.array(
            documents["id"].copy(), mask=documents["is_null"].copy()
        )
        self.offsets = lengths_to_offsets(documents["length"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading only the symbol blocks that cover them."""
        start = max(start, 0)
        stop = min(stop, self.offsets[-1])
        if start >= stop:
            return np.zeros(0, "<u4")
        seek_index, end_seek_index = map(
            int, np.searchsorted(self._marks, [start + 1, stop])
        )
        first_symbol = (seek_index - 1) * _SYMBOLS_PER_SEEK_POINT
        bit_width = _symbol_bits(self._grammar)
        symbol_count = (
            min(end_seek_index * _SYMBOLS_PER_SEEK_POINT, self._symbols) - first_symbol
        )

        byte_count = -(-symbol_count * bit_width // 8)
        packed = self._file.read_at(
            byte_count, self._symbols_at + first_symbol * bit_width // 8
        )
        bit_offsets = np.arange(symbol_count) * bit_width
        windows = uint64_windows(np.frombuffer(packed, np.uint8, byte_count))[
            bit_offsets >> 3
        ]
        symbols = (windows.view(np.int64) >> (bit_offsets & 7)) & ((1 << bit_width) - 1)
        return self._grammar.expand(
            symbols, start - self._marks[seek_index - 1], stop - start
        )


def _symbol_bits(grammar: Grammar) -> int:
    return len(grammar.lengths).bit_length()
