"""Decode the transfer and content encodings of an archived HTTP message (RFC 9110 and 9112)."""

import io
import re
from collections.abc import Mapping

import pyarrow as pa

# A body that decompresses to more than this is treated as a decompression bomb.
MAX_BODY_BYTES = 64 << 20

# PyArrow's codec for each encoding. Its gzip codec also reads the zlib streams used by "deflate".
_CODECS = {
    "gzip": "gzip",
    "x-gzip": "gzip",
    "deflate": "gzip",
    "br": "brotli",
    "zstd": "zstd",
}
_READ_SIZE = 1 << 16


def decode_body(payload: bytes, headers: Mapping[str, str]) -> bytes | None:
    """Return the decoded body, or None for an unknown encoding, corrupt data or a decompression bomb."""
    encodings = ",".join(
        headers.get(name, "") for name in ("content-encoding", "transfer-encoding")
    )
    try:
        for coding in reversed(re.findall(r"[^\s,]+", encodings.lower())):
            if payload and coding != "identity":
                payload = (
                    _dechunk(payload)
                    if coding == "chunked"
                    else _decompress(payload, coding)
                )
    except (OSError, ValueError):
        return None
    return payload


def _dechunk(data: bytes) -> bytes:
    stream, chunks = io.BytesIO(data), []
    while size := int(stream.readline().partition(b";")[0], 16):
        if not 0 < size <= len(data) - stream.tell():
            raise ValueError("A chunk is cut off.")
        chunks.append(stream.read(size))
        stream.readline()
    return b"".join(chunks)


def _decompress(data: bytes, coding: str) -> bytes:
    if coding not in _CODECS:
        raise ValueError(f"The coding {coding} is unknown.")
    body = bytearray()
    with pa.CompressedInputStream(pa.BufferReader(data), _CODECS[coding]) as stream:
        while chunk := stream.read(_READ_SIZE):
            body += chunk
            if len(body) > MAX_BODY_BYTES:
                raise ValueError("The body is too long.")
    return bytes(body)
