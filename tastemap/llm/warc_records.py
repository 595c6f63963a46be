"""Serialize and parse WARC records (ISO 28500), uncompressed or as one gzip member per record.

Reading is lazy: a record's headers are parsed first, and its block is read only on demand. Members
written by this module store their compressed length in a gzip extra field, which other readers
ignore. This allows records to be skipped without decompressing them.
"""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO
from urllib.parse import quote

# Gzip header with no timestamp and an 8-byte extra field, "sl": compressed and uncompressed size.
_GZIP_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack(
    "<H2sH", 12, b"sl", 8
)
_UINT32_PAIR_FORMAT = "<II"
_MAX_LINE_BYTES = 1 << 24
_BLANK_LINES = (b"\r\n", b"\n")
_HEADER_READ_SIZE = 1024
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x1f\x7f]|^ | $")


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated record."""


@dataclass(frozen=True)
class Record:
    """A WARC record with `headers` keyed by lowercase name and `stream` positioned at its block.

    The properties read the block lazily, so access them before advancing to the next record.
    """

    headers: dict[str, str]
    length: int
    stream: BinaryIO

    @property
    def http_status(self) -> int | None:
        status_match = self._http_head and re.match(
            rb"HTTP/\S+ +(\d{3})\b", self._http_head[0]
        )
        return int(status_match[1]) if status_match else None

    @cached_property
    def http_headers(self) -> dict[str, str]:
        return _parse_headers(self._http_head[1:])

    @cached_property
    def payload(self) -> bytes:
        """The content block, excluding any HTTP headers."""
        size = self.length - sum(map(len, self._http_head))
        if len(payload := self.stream.read(size)) < size:
            raise CorruptArchiveError("The last record is cut off.")
        return payload

    @cached_property
    def _http_head(self) -> list[bytes]:
        """The HTTP start line and header lines, including the terminating blank line."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        lines = []
        remaining_bytes = self.length if is_http else 0
        while remaining_bytes and not (len(lines) > 1 and lines[-1] in _BLANK_LINES):
            if not (line := self.stream.readline(remaining_bytes)):
                raise CorruptArchiveError("The last record is cut off.")
            lines.append(line)
            remaining_bytes -= len(line)
        return lines


def serialize_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting `None` headers and percent-encoding unsafe header characters."""
    lines = [
        ": ".join(map(_escape_header, header))
        for header in headers.items()
        if header[1] is not None
    ]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    return header_text.encode() + block + b"\r\n\r\n"


def build_gzip_member(record: bytes, level: int) -> bytes:
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    member_size = (
        len(_GZIP_MEMBER_PREFIX) + len(body) + 2 * struct.calcsize(_UINT32_PAIR_FORMAT)
    )
    trailer = struct.pack(_UINT32_PAIR_FORMAT, zlib.crc32(record), len(record))
    return (
        _GZIP_MEMBER_PREFIX
        + struct.pack(_UINT32_PAIR_FORMAT, member_size, len(record))
        + body
        + trailer
    )


def read_records(file: io.BufferedReader, file_size: int) -> Iterator[Record]:
    """Yield the records in a compressed or uncompressed WARC file of `file_size` bytes."""
    position = 0
    header_size = len(_GZIP_MEMBER_PREFIX) + struct.calcsize(_UINT32_PAIR_FORMAT)
    while (header := file.read(header_size)).startswith(_GZIP_MEMBER_PREFIX) and len(
        header
    ) == header_size:
        member_size, _ = struct.unpack_from(
            _UINT32_PAIR_FORMAT, header, len(_GZIP_MEMBER_PREFIX)
        )
        if not header_size < member_size <= file_size - position:
            raise CorruptArchiveError("The last record is cut off.")
        if record := _read_next_record(
            io.BufferedReader(_Inflater(file), _HEADER_READ_SIZE)
        ):
            yield record
        position = file.seek(position + member_size)

    file.seek(position)
    is_compressed = header.startswith(_GZIP_MEMBER_PREFIX[:2])
    stream = gzip.GzipFile(fileobj=file, mode="rb") if is_compressed else file
    while record := _read_next_record(stream):
        block_end = stream.tell() + record.length
        if block_end > file_size and not is_compressed:
            raise CorruptArchiveError("The last record is cut off.")
        yield record
        stream.seek(block_end)


def _escape_header(text: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), text)


class _Inflater(io.RawIOBase):
    """A stream that lazily decompresses raw DEFLATE data from a file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._state = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._state.eof:
            compressed = self._state.unconsumed_tail or self._file.read(len(buffer))
            data = self._state.decompress(compressed, len(buffer))
            if not compressed:
                break
        buffer[: len(data)] = data
        return len(data)


def _read_next_record(stream: BinaryIO) -> Record | None:
    while (line := stream.readline(_MAX_LINE_BYTES)) in _BLANK_LINES:
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"A record begins with {line[:20]!r}.")
    headers = _parse_headers(iter(lambda: stream.readline(_MAX_LINE_BYTES), b""))
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError("A record has no length.")
    return Record(headers, int(headers["content-length"]), stream)


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers up to the first blank line, lowercasing names and comma-joining duplicates."""
    headers, name = {}, ""
    for line in lines:
        if not (text := line.rstrip(b"\r\n").decode(errors="replace")):
            break
        if name and text[0] in " \t":
            headers[name] += " " + text.strip(" \t")
        else:
            name, _, value = text.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
