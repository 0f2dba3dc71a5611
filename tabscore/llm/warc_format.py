"""Encode WARC records as gzip members (ISO 28500) and read them from any file offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")

_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 14

# A deflate stored block holds payload bytes verbatim, so a nested archive can look like valid
# records. Stored blocks are limited to this size, so any longer run of members must be top-level.
_MAX_STORED_BLOCK_BYTES = 65_535


class WarcRecord(NamedTuple):
    """A parsed record spanning file bytes ``offset`` to ``end``. Header names are lowercased."""

    offset: int
    end: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member.

    Null headers are omitted, and control characters in header values are percent-encoded.
    """
    lines = ["WARC/1.1"]
    for name, value in {**headers, "Content-Length": len(block)}.items():
        if value is not None:
            lines.append(
                f"{name}: "
                + _CONTROL_CHAR_PATTERN.sub(lambda m: f"%{ord(m[0]):02X}", str(value))
            )
    record = _HEADER_TERMINATOR.join(["\r\n".join(lines).encode(), block, b""])
    return zlib.compress(record, wbits=_GZIP_WBITS)


def _fields(raw_header: bytes) -> dict[str, str]:
    lines = (
        raw_header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    pairs = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


class WarcReader:
    """Reader for an open WARC file with one gzip member per record."""

    def __init__(self, file: pa.NativeFile, path: str):
        self._file = file
        self._path = path
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def _read(self, offset: int) -> bytes:
        buffer_pos = offset - self._buffer_start
        n_bytes = min(_INFLATE_BYTES, self._size - offset)
        if buffer_pos < 0 or buffer_pos + n_bytes > len(self._buffer):
            self._buffer = self._file.read_at(
                min(_READ_BYTES, self._size - offset), offset
            )
            self._buffer_start, buffer_pos = offset, 0
        return self._buffer[buffer_pos : buffer_pos + n_bytes]

    def _record_at(self, offset: int) -> WarcRecord | None:
        """Parse the record at ``offset``; return None on a decompression, CRC or format error."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        end = offset
        while not decompressor.eof:
            if not (chunk := self._read(end)):
                return None
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error:
                return None
            end += len(chunk) - len(decompressor.unused_data)
        warc_header, _, body = b"".join(parts).partition(_HEADER_TERMINATOR)
        headers = _fields(warc_header) if warc_header.startswith(b"WARC/") else {}
        length = headers.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != _HEADER_TERMINATOR:
            return None
        http_header, payload = b"", body[: int(length)]
        if headers.get("content-type", "").startswith("application/http"):
            http_header, _, payload = payload.partition(_HEADER_TERMINATOR)
        return WarcRecord(offset, end, headers, _fields(http_header), payload)

    def _runs_on(self, offset: int) -> bool:
        """Return whether valid records continue to EOF or beyond the maximum stored block size."""
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            if (record := self._record_at(offset)) is None:
                return False
            offset = record.end
        return True

    def _first_record(self, start: int, stop: int) -> int | None:
        while start < stop:
            chunk = self._read(start)
            if (magic_pos := chunk.find(_GZIP_MAGIC)) < 0:
                start += max(1, len(chunk) - len(_GZIP_MAGIC) + 1)
            elif start + magic_pos < stop and self._runs_on(start + magic_pos):
                return start + magic_pos
            else:
                start += magic_pos + 1
        return None

    def records(self, start: int = 0, stop: int | None = None) -> Iterator[WarcRecord]:
        """Yield the records that start in a byte range. Corrupt data raises and is never skipped."""
        stop = self._size if stop is None else min(stop, self._size)
        offset = self._first_record(start, stop) if start else 0
        if offset is None:
            return
        while offset < stop and (record := self._record_at(offset)):
            yield record
            offset = record.end
        # Look ahead: the next split would discard records just before corrupt data as false
        # positives.
        if not self._runs_on(offset):
            raise ValueError(
                f"Damaged WARC record at or after byte {offset} of {self._path}"
            )
