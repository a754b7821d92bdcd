"""Executor-side file decoding: parse each file into rows of string cells, or record a rejection reason."""

from __future__ import annotations

import codecs
import csv
import io
from collections import Counter, deque
from collections.abc import Collection, Iterable, Iterator
from itertools import accumulate, chain, islice
from typing import NamedTuple

import pyarrow as pa

from tieout.functions.text import normalize_header
from tieout.sources.folders import CONTENT_COLUMNS, FileFetcher
from tieout.xlsx import CORRUPT_WORKBOOK_ERRORS, read_first_sheet

# Strings that source systems use for missing values. They are matched exactly.
NULL_TOKENS = frozenset(
    {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"}
)
DELIMITERS = {"csv": ",", "tsv": "\t"}
# The only transient rejection reason: the file may be accessible on the next run.
NOT_ACCESSIBLE = "not_accessible"

# Spark reads thousands of stored rows per batch, so each row holds only a small block of lines. Arrow
# is fastest on large batches, so lines are converted and sent in chunks of many blocks.
_BLOCK_LINES = 64
_CHUNK_LINES = 128 * _BLOCK_LINES
_MAX_ROW_NO = 2**31 - 1
_CHECKED_BYTES = 1 << 20

_STRING_LIST_TYPE = pa.list_(pa.string())
_LINE_TYPE = pa.struct([("row_no", pa.int32()), ("cells", _STRING_LIST_TYPE)])
_FILE_METADATA_SCHEMA = pa.schema(
    [
        ("reason", pa.string()),
        ("error", pa.string()),
        ("raw_headers", _STRING_LIST_TYPE),
        ("headers", _STRING_LIST_TYPE),
        ("line_count", pa.int64()),
    ]
)
DECODED_SCHEMA = pa.schema(
    [*_FILE_METADATA_SCHEMA, ("block_no", pa.int32()), ("lines", pa.list_(_LINE_TYPE))]
)

Rows = Iterator[tuple[int, list[str | None]]]


class DecodeOptions(NamedTuple):
    """Options for decoding files. See ``read_sheets`` for details."""

    wanted: Collection[str] | None
    null_tokens: Collection[str]
    exact_headers: bool


class _Chunk(NamedTuple):
    file_index: int
    facts: dict
    lines_before: int
    lines: pa.Array


class _UnreadableFileError(Exception):
    def __init__(self, reason: str, error: str):
        super().__init__(reason, error)
        self.facts = {"reason": reason, "error": error, "line_count": 0}


def decode_files(
    batches: Iterable[pa.RecordBatch], options: DecodeOptions
) -> Iterator[pa.RecordBatch]:
    """Decode batches of a file table, replacing the content columns with the ``DECODED_SCHEMA`` columns."""
    fetcher = FileFetcher()
    for batch in batches:
        pending_chunks, pending_line_count = [], 0
        for file_index in range(len(batch)):
            try:
                metadata, chunks = _read_sheet(
                    _read_file_rows(fetcher, batch, file_index), options
                )
            except _UnreadableFileError as error:
                metadata, chunks = error.facts, []
            for chunk_index, lines in enumerate(chunks or [pa.array([], _LINE_TYPE)]):
                pending_chunks.append(
                    _Chunk(file_index, metadata, chunk_index * _CHUNK_LINES, lines)
                )
                pending_line_count += len(lines)
                if pending_line_count >= _CHUNK_LINES:
                    yield _build_block_batch(batch, pending_chunks)
                    pending_chunks, pending_line_count = [], 0
        if pending_chunks:
            yield _build_block_batch(batch, pending_chunks)


def _build_block_batch(batch: pa.RecordBatch, chunks: list[_Chunk]) -> pa.RecordBatch:
    chunk_indices = []
    block_numbers = []
    block_sizes = []
    for chunk_index, chunk in enumerate(chunks):
        for start in range(0, len(chunk.lines) or 1, _BLOCK_LINES):
            chunk_indices.append(chunk_index)
            block_numbers.append((chunk.lines_before + start) // _BLOCK_LINES)
            block_sizes.append(min(_BLOCK_LINES, len(chunk.lines) - start))
    passthrough = batch.select(
        [name for name in batch.schema.names if name not in CONTENT_COLUMNS]
    )
    offsets = pa.array(accumulate(block_sizes, initial=0), pa.int32())
    columns = [
        *passthrough.take(
            [chunks[chunk_index].file_index for chunk_index in chunk_indices]
        ).columns,
        *pa.RecordBatch.from_pylist(
            [chunk.facts for chunk in chunks], _FILE_METADATA_SCHEMA
        )
        .take(chunk_indices)
        .columns,
        pa.array(block_numbers, pa.int32()),
        pa.ListArray.from_arrays(
            offsets, pa.concat_arrays([chunk.lines for chunk in chunks])
        ),
    ]
    return pa.record_batch(
        columns, names=[*passthrough.schema.names, *DECODED_SCHEMA.names]
    )


def _read_sheet(rows: Rows, options: DecodeOptions) -> tuple[dict, list[pa.Array]]:
    """Return a file's metadata and line chunks, reading eagerly so an invalid file emits no lines."""
    first_row_no, first_cells = next(rows, (1, []))
    raw_headers = first_cells if first_row_no == 1 else []
    headers = [normalize_header(header) for header in raw_headers]
    wanted = options.wanted
    null_values = {None, *options.null_tokens}
    column_mask = [wanted is None or header in wanted for header in headers]

    def mask_cells(cells: list[str | None]) -> list[str | None]:
        if wanted is None:
            return [None if cell in null_values else cell for cell in cells]
        return [
            cell if is_wanted and cell not in null_values else None
            for cell, is_wanted in zip(cells, column_mask)
        ]

    lines = (row for row in rows if not null_values.issuperset(row[1]))
    line_count, chunks = 0, []
    while chunk := list(islice(lines, _CHUNK_LINES)):
        line_count += len(chunk)
        if wanted is None or wanted:
            chunks.append(
                pa.array(
                    [(row_no, mask_cells(cells)) for row_no, cells in chunk], _LINE_TYPE
                )
            )

    header_counts = Counter(filter(None, headers))
    if not header_counts:
        raise _UnreadableFileError("no_header", "row 1 holds no header")
    duplicate_headers = [header for header, count in header_counts.items() if count > 1]
    if duplicate_headers and not options.exact_headers:
        raise _UnreadableFileError(
            "header_clash", f"several headers read as {duplicate_headers}"
        )
    return {
        "raw_headers": raw_headers,
        "headers": headers,
        "line_count": line_count,
    }, chunks


def _read_file_rows(
    fetcher: FileFetcher, batch: pa.RecordBatch, file_index: int
) -> Rows:
    suffix = batch["file_path"][file_index].as_py().rpartition(".")[2].lower()
    try:
        content = fetcher.content(batch, file_index)
    except (FileNotFoundError, PermissionError) as error:
        raise _UnreadableFileError(NOT_ACCESSIBLE, str(error)) from None
    if not content:
        raise _UnreadableFileError("empty_file", "the file has no bytes")
    if suffix == "xls":
        raise _UnreadableFileError(
            "legacy_format", "binary .xls is not read; save the file as .xlsx"
        )
    if suffix in DELIMITERS:
        return _read_delimited_rows(content, DELIMITERS[suffix])
    return _read_workbook_rows(content)


def _read_workbook_rows(content: bytes) -> Rows:
    try:
        prev_row_no = 0
        for row_no, cells in read_first_sheet(content):
            if not prev_row_no < row_no <= _MAX_ROW_NO:
                raise ValueError(f"row {row_no} follows row {prev_row_no}")
            prev_row_no = row_no
            yield row_no, cells
    except CORRUPT_WORKBOOK_ERRORS as error:
        raise _UnreadableFileError("damaged_workbook", repr(error)) from None


def _read_delimited_rows(content: bytes, delimiter: str) -> Rows:
    try:
        byte_chunks = (
            content[offset : offset + _CHECKED_BYTES]
            for offset in range(0, len(content), _CHECKED_BYTES)
        )
        deque(codecs.iterdecode(byte_chunks, "utf-8"), maxlen=0)
    except UnicodeDecodeError as error:
        raise _UnreadableFileError("not_utf8", str(error)) from None
    csv.field_size_limit(2**31 - 1)
    text_stream = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")
    # Append a blank sentinel line. It parses as an empty final record unless a quote is left unclosed.
    records = csv.reader(chain(text_stream, ["\n"]), delimiter=delimiter)
    for row_no, record in enumerate(records, 1):
        if row_no == 1:
            column_count = len(record)
        if len(record) > column_count:
            raise _UnreadableFileError(
                "bad_record", f"record {row_no} is longer than the header"
            )
        yield row_no, record
    if record:
        raise _UnreadableFileError(
            "bad_record", f"a quote in record {row_no} is never closed"
        )
