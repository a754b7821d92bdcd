"""Minimal Office Open XML (ECMA-376) support for reading or writing one plain worksheet in a single task."""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from itertools import count, islice
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc

MAX_COLUMNS = 16_384
MAX_CELL_LENGTH = 32_767
# Matches the suffix that ``add_continuation_columns`` appends to a header.
CONTINUATION_SUFFIX_PATTERN = r" \(continued \d+\)$"

# Exceptions raised when reading a corrupt or truncated workbook.
CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERAL_RE = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPE_SEQUENCE_RE = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")
_NEEDS_ESCAPE_RE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9a-fA-F]{4})")
_CHUNK_BYTES = 8192
_ROWS_PER_BATCH = 4096


def read_first_sheet(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the row number and cell strings for each stored row of the first sheet in tab order.

    Numbers are returned as stored, formulas as their cached value, dates as ISO strings, and missing
    or error cells as None. Raises one of ``CORRUPT_WORKBOOK_ERRORS`` on reaching an unreadable part.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    ns = workbook.tag.removesuffix("workbook")
    parts = _read_relationships(archive, workbook_part)
    sheet_ids = [
        v
        for sheet in workbook.iter(f"{ns}sheet")
        for k, v in sheet.items()
        if k.endswith("}id")
    ]
    is_1904 = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.iter(f"{ns}workbookPr")
    )
    shared_strings = [
        _text(si, ns)
        for si in _iter_elements(archive, parts.get("sharedStrings"), f"{ns}si")
    ]
    date_style_ids = (
        _find_date_style_ids(archive.read(parts["styles"]), ns)
        if "styles" in parts
        else ()
    )

    row_no = 0
    cell_tag = f"{ns}c"
    value_tag = f"{ns}v"
    column_indexes = {}
    for row in _iter_elements(archive, parts[sheet_ids[0]], f"{ns}sheetData/{ns}row"):
        row_no = int(row.get("r") or row_no + 1)
        cells: list[str | None] = []
        for cell in row.findall(cell_tag):
            cell_type = cell.get("t", "n")
            value = cell.findtext(value_tag) or None
            if cell_type == "inlineStr":
                inline_string = cell.find(f"{ns}is")
                value = None if inline_string is None else _text(inline_string, ns)
            elif value is None or cell_type == "e":
                value = None
            elif cell_type == "n":
                value = (
                    _format_serial_date(value, is_1904)
                    if cell.get("s", "0") in date_style_ids
                    else value
                )
            elif cell_type == "s":
                value = shared_strings[int(value)]
            elif cell_type == "b":
                value = "TRUE" if value in ("1", "true") else "FALSE"
            elif cell_type == "d":
                value = value[:19].replace("T", " ").removesuffix(" 00:00:00")
            letters = cell.get("r", "").rstrip("0123456789")
            if letters and column_indexes.get(letters) != len(cells):
                column_indexes[letters] = _column_letters_to_index(
                    letters, at_least=len(cells)
                )
                cells += [None] * (column_indexes[letters] - len(cells))
            cells.append(value)
        yield row_no, cells


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and the last segment of the type URI."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    targets = {}
    for rel in relationships:
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[rel.attrib["Type"].rpartition("/")[2]] = (
            target
        )
    return targets


def _iter_elements(archive: zipfile.ZipFile, part: str | None, path: str) -> Iterator:
    """Stream the elements matching ``path`` from a part without loading its whole XML tree into memory.

    ``iterparse`` would do the same, but at the cost of a Python call for every descendant element.
    """
    if part is None:
        return
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as xml:
        while chunk := xml.read(_CHUNK_BYTES):
            parser.feed(chunk)
            if len(chunk) == _CHUNK_BYTES and (
                parsed_elements := document.findall(f"*/{path}")[:-1]
            ):
                yield from parsed_elements
                parent = document.find(f"*/{path}/..")
                del parent[: list(parent).index(parsed_elements[-1]) + 1]
    parser.close()
    yield from document.findall(f"*/{path}")


def _text(element: ElementTree.Element, ns: str) -> str:
    """Return the unescaped text of a plain or rich text string element, excluding phonetic guides."""
    text = element.findtext(ns + "t", "")
    for run in element.findall(ns + "r"):
        text += run.findtext(ns + "t", "")
    return (
        _ESCAPE_SEQUENCE_RE.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _find_date_style_ids(styles_xml: bytes, ns: str) -> set[str]:
    styles = ElementTree.fromstring(styles_xml)
    is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for custom_format in styles.iterfind(f"{ns}numFmts/{ns}numFmt"):
        format_code = _FORMAT_LITERAL_RE.sub("", custom_format.get("formatCode", ""))
        is_date_format[custom_format.get("numFmtId")] = (
            re.search("[dmyhs]", format_code, re.IGNORECASE) is not None
        )
    cell_formats = enumerate(styles.iterfind(f"{ns}cellXfs/{ns}xf"))
    return {
        str(index)
        for index, style in cell_formats
        if is_date_format.get(style.get("numFmtId"))
    }


def _format_serial_date(serial: str, is_1904: bool) -> str:
    try:
        days = float(serial)
        # Excel's 1900 leap year bug: serial 60 is the nonexistent 29 February 1900.
        epoch = (
            datetime(1904, 1, 1)
            if is_1904
            else datetime(1899, 12, 31 if 0 < days < 60 else 30)
        )
        timestamp = epoch + timedelta(seconds=math.floor(days * 86_400 + 0.5))
    except (OverflowError, ValueError):
        return serial
    return timestamp.isoformat(" ").removesuffix(" 00:00:00")


def _column_letters_to_index(letters: str, at_least: int) -> int:
    column_no = 0
    for letter in letters:
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    if not at_least < column_no <= MAX_COLUMNS:
        raise ValueError(f"column {letters!r} is out of order or does not exist")
    return column_no - 1


def _column_index_to_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_column_index_to_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


_SCHEMA_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEETML_NS = f"{_SCHEMA_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'


def _build_relationships_xml(rel_type: str, target: str) -> str:
    return (
        f'<Relationships xmlns="{_SCHEMA_BASE_URI}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/></Relationships>'
    )


_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URI}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        '<Override PartName="/xl/workbook.xml" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.sheet.main+xml"/>'
        '<Override PartName="/xl/worksheets/sheet1.xml" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _build_relationships_xml("officeDocument", "xl/workbook.xml"),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SPREADSHEETML_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _build_relationships_xml(
        "worksheet", "worksheets/sheet1.xml"
    ),
}


def write_sheet(table: pa.Table, comment: bytes = b"") -> bytes:
    """Serialize the table as a single-sheet workbook with a header row. The output bytes are deterministic.

    Numbers are written as numeric cells, nulls as empty cells, and everything else, including infinity, as text.
    ``comment`` is stored as the ZIP archive comment, at the end of the file.
    """
    for name, values in zip(table.column_names, table.columns):
        _check_cell_lengths(name, values)
    header = [pa.array([name]) for name in table.column_names]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        archive.comment = comment
        for name, xml in _STATIC_PARTS.items():
            with archive.open(name, "w") as part:
                part.write((_XML_DECLARATION + xml).encode())
        needs_zip64 = (
            table.nbytes + 90 * table.num_rows * table.num_columns > zipfile.ZIP64_LIMIT
        )
        with archive.open(
            "xl/worksheets/sheet1.xml", "w", force_zip64=needs_zip64
        ) as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEETML_NS}"><sheetData>'.encode()
            )
            sheet.write(_build_rows_xml(header, 1))
            for start in range(0, table.num_rows, _ROWS_PER_BATCH):
                sheet.write(
                    _build_rows_xml(
                        table.slice(start, _ROWS_PER_BATCH).columns, start + 2
                    )
                )
            sheet.write(b"</sheetData></worksheet>")
    return buffer.getvalue()


def add_continuation_columns(table: pa.Table) -> pa.Table:
    """Split strings over the cell length limit across adjacent columns named ``<name> (continued 2)`` and so on."""
    names = []
    columns = []
    existing_names = {name.strip().lower() for name in table.column_names}
    for name, values in zip(table.column_names, table.columns):
        split_columns = _split_oversized_column(values)
        available_names = (
            candidate
            for number in count(2)
            if (candidate := f"{name} (continued {number})").strip().lower()
            not in existing_names
        )
        names += [name, *islice(available_names, len(split_columns) - 1)]
        columns += split_columns
        if len(names) > MAX_COLUMNS:
            raise ValueError(
                f"column {name!r} does not fit into the {MAX_COLUMNS} columns of a sheet"
            )
    return pa.table(columns, names)


def _split_oversized_column(values: pa.ChunkedArray) -> list[pa.ChunkedArray]:
    """Split a column into one or more whose strings fit the cell length limit. Most columns are unchanged."""
    segments_by_row = {
        row_index: _split_cell_text(text)
        for row_index, text in _iter_oversized_strings(values)
    }
    if not segments_by_row:
        return [values]
    columns = []
    for segment_index in range(max(map(len, segments_by_row.values()))):
        base_values = (
            pa.chunked_array([pa.nulls(len(values), values.type)])
            if segment_index
            else values
        )
        chunks, offset = [], 0
        for row_index, segments in segments_by_row.items():
            if segment_index < len(segments):
                chunks += [
                    *base_values[offset:row_index].chunks,
                    segments[segment_index : segment_index + 1].cast(values.type),
                ]
                offset = row_index + 1
        columns.append(
            pa.chunked_array([*chunks, *base_values[offset:].chunks], values.type)
        )
    return columns


def _split_cell_text(text: str) -> pa.Array:
    segments, offset = [], 0
    while offset < len(text):
        # A surrogate pair that would be split at the limit moves to the next segment.
        encoded = text[offset : offset + MAX_CELL_LENGTH].encode("utf-16-le")
        segments.append(encoded[: 2 * MAX_CELL_LENGTH].decode("utf-16-le", "ignore"))
        offset += len(segments[-1])
    return pa.array(segments)


def _iter_oversized_strings(values: pa.ChunkedArray) -> Iterator[tuple[int, str]]:
    """Yield ``(index, text)`` for strings that spreadsheet programs would truncate, measured in UTF-16 code units."""
    if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
        may_exceed_limit = pc.greater(
            pc.binary_length(values), MAX_CELL_LENGTH
        ).combine_chunks()
        for index in pc.indices_nonzero(may_exceed_limit).to_pylist():
            if (
                len((text := values[index].as_py()).encode("utf-16-le"))
                > 2 * MAX_CELL_LENGTH
            ):
                yield index, text


def _check_cell_lengths(name: str, values: pa.ChunkedArray) -> None:
    if any(_iter_oversized_strings(values)):
        raise ValueError(
            f"column {name!r} has a text of more than {MAX_CELL_LENGTH} characters, which no workbook "
            'cell can hold; set text_reducer to "first" or write another format'
        )


def _concat_strings(*strings: str | pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*strings, "")


def _build_rows_xml(columns: Sequence[pa.Array], first_row_no: int) -> bytes:
    row_numbers = pa.array(range(first_row_no, first_row_no + len(columns[0]))).cast(
        pa.string()
    )
    cells = (
        _concat_strings(
            f'<c r="{_column_index_to_letters(index)}',
            row_numbers,
            '"',
            _build_cell_xml_suffixes(values),
        ).fill_null("")
        for index, values in enumerate(columns)
    )
    return "".join(
        _concat_strings('<row r="', row_numbers, '">', *cells, "</row>").to_pylist()
    ).encode()


def _build_cell_xml_suffixes(values: pa.Array) -> pa.Array:
    """Return the XML that follows each cell's reference attribute, or null for a null value."""
    data_type, text = values.type, values.cast(pa.string())
    if pa.types.is_boolean(data_type):
        return pc.if_else(values, ' t="b"><v>1</v></c>', ' t="b"><v>0</v></c>')
    if pa.types.is_integer(data_type) or pa.types.is_decimal(data_type):
        return _concat_strings("><v>", text, "</v></c>")
    if pc.any(
        pc.match_substring_regex(text, r"[&<>\x00-\x1f\x{fffe}\x{ffff}]|_x")
    ).as_py():
        text = pa.array(
            [value and _escape_cell_text(value) for value in text.to_pylist()],
            pa.string(),
        )
    inline_xml = _concat_strings(
        ' t="inlineStr"><is><t xml:space="preserve">', text, "</t></is></c>"
    )
    if pa.types.is_floating(data_type):
        return pc.if_else(
            pc.is_finite(values), _concat_strings("><v>", text, "</v></c>"), inline_xml
        )
    return inline_xml


def _escape_cell_text(text: str) -> str:
    return _NEEDS_ESCAPE_RE.sub(lambda match: f"_x{ord(match[0]):04X}_", escape(text))
