"""Task-local helpers to encode WARC records as gzip members and read them from a byte range."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_BUFFER_BYTES = 1 << 20
_STEP_BYTES = 1 << 14
# The maximum size of a stored (uncompressed) deflate block, after which a block header is inserted.
_MAX_STORED_BLOCK_BYTES = 65_535


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode one record as a gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE, 4, _GZIP_WBITS
    )


class Record(NamedTuple):
    """A record in the byte range ``[start, end)``. A corrupt range has no headers."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class ArchiveReader:
    """A reader over an open archive that can start at any byte offset."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._buffer, self._buffered_from = b"", 0

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield records from the first verified boundary at or after ``start`` to the first at or after ``end``.

        In an intact archive every record starts at a verified boundary. Records just before corrupt
        data do not, and are read with the preceding records, so adjacent splits never skip or
        duplicate a record.
        """
        offset = (
            next(filter(self._is_sure, self._candidates(start, end)), self._size)
            if start
            else 0
        )
        while offset < self._size and (offset < end or not self._is_sure(offset)):
            record = self._decode(offset)
            if record is None:
                resume_offset = next(
                    filter(self._decode, self._candidates(offset + 1, self._size)),
                    self._size,
                )
                record = Record(offset, resume_offset, {}, b"")
            yield record
            offset = record.end

    def _is_sure(self, start: int) -> bool:
        """Return whether a top-level record begins at ``start``, rather than one nested in a payload.

        A nested archive is incompressible, so its members may be stored verbatim and decode as valid.
        But a run of them cannot be longer than a stored block, or reach the end of the file.
        """
        offset = start
        while offset < self._size and offset - start <= _MAX_STORED_BLOCK_BYTES:
            if (record := self._decode(offset)) is None:
                return False
            offset = record.end
        return True

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, min(end, self._size), _STEP_BYTES):
            data = self._read(
                chunk_start, min(_STEP_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1
            )
            index = -1
            while (index := data.find(_GZIP_MAGIC, index + 1)) >= 0:
                yield chunk_start + index

    def _decode(self, start: int) -> Record | None:
        """Decode the gzip member at ``start``, or return None if its checksum, version or length is invalid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            data = self._read(offset, _STEP_BYTES)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not _VERSION.startswith(content[: len(_VERSION)]):
                return None
            offset += len(data)
        raw_headers, _, body = bytes(content).partition(_BLANK_LINE)
        unfolded = (
            raw_headers.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        block = body.removesuffix(_BLANK_LINE)
        if "warc-type" not in headers or headers.get("content-length") != str(
            len(block)
        ):
            return None
        return Record(start, offset - len(decompressor.unused_data), headers, block)

    def _read(self, start: int, length: int) -> bytes:
        end = min(start + length, self._size)
        if start < self._buffered_from or end > self._buffered_from + len(self._buffer):
            self._buffer, self._buffered_from = (
                self._file.read_at(_BUFFER_BYTES, start),
                start,
            )
        return self._buffer[start - self._buffered_from : end - self._buffered_from]
