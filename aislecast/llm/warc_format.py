"""Encode and parse individual WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

type Reader = Callable[[int, int], bytes]
"""A ``read(offset, length)`` function that returns up to ``length`` bytes of a file, starting at ``offset``."""

RECORD_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
_DOUBLE_CRLF = b"\r\n\r\n"
_HEADER_LINES = re.compile(rb"WARC/1\.[01]\r\n((?:(?:[\w.-]+:|[ \t])[^\r\n]*\r\n)*+)")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 4096


class Header(NamedTuple):
    """A record's header fields, keyed by lowercase name, and the offset and length of its content block."""

    fields: dict[str, str]
    block_start: int
    block_length: int

    @property
    def successor(self) -> int:
        return self.block_start + self.block_length + len(_DOUBLE_CRLF)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def encode_record(
    fields: Mapping[str, object], block: bytes, *, compress: bool
) -> bytes:
    """Serialize a complete record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _DOUBLE_CRLF, block, _DOUBLE_CRLF])
    return zlib.compress(record, level=3, wbits=_GZIP_WBITS) if compress else record


def find_next_record_offset(
    read: Reader, offset: int, *, compressed: bool
) -> int | None:
    """Return the offset just past the record at ``offset``, or None if no complete record starts there."""
    if not compressed:
        header = _read_header(read, offset)
        return header.successor if header else None
    content, end = _inflate(read, offset)
    return end if content.startswith(RECORD_MAGIC) else None


def read_records(
    read: Reader, offset: int, end: int, *, compressed: bool
) -> Iterator[tuple[int, dict, bytes]]:
    """Yield the offset, fields and content block of each consecutive record from ``offset`` to ``end``."""
    while offset < end:
        if compressed:
            content, next_offset = _inflate(read, offset)
            for _, fields, block in read_records(
                _make_bytes_reader(content), 0, len(content), compressed=False
            ):
                yield offset, fields, block
        elif header := _read_header(read, offset):
            next_offset = header.successor
            yield offset, header.fields, read(header.block_start, header.block_length)
        else:
            raise ValueError("a gzip member holds a malformed WARC record")
        offset = next_offset


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the raw HTTP body, or the whole block if it is not an HTTP message."""
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return block.partition(_DOUBLE_CRLF)[2] if is_http else block


def _make_bytes_reader(content: bytes) -> Reader:
    return lambda offset, length: content[offset : offset + length]


def _read_header(read: Reader, offset: int) -> Header | None:
    read_size = _READ_CHUNK_BYTES
    while match := _HEADER_LINES.match(data := read(offset, read_size)):
        if len(data) < read_size or data.find(b"\n", match.end()) >= 0:
            break
        read_size *= 2
    if not match or not data.startswith(b"\r\n", match.end()):
        return None
    unfolded_lines = re.sub(
        r"\r\n[ \t]+", " ", match[1].decode(errors="replace")
    ).split("\r\n")[:-1]
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in unfolded_lines)
    }
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    header = Header(fields, offset + match.end() + 2, int(fields["content-length"]))
    return (
        header
        if read(header.successor - len(_DOUBLE_CRLF), len(_DOUBLE_CRLF)) == _DOUBLE_CRLF
        else None
    )


def _inflate(read: Reader, offset: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``offset``. Return its content (empty if truncated or corrupt) and end offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    try:
        while not decompressor.eof and (data := read(offset, _READ_CHUNK_BYTES)):
            chunks.append(decompressor.decompress(data))
            offset += len(data) - len(decompressor.unused_data)
    except zlib.error:
        return b"", offset
    return b"".join(chunks) if decompressor.eof else b"", offset
