"""Helpers for comparing results and for building small inputs."""

from __future__ import annotations

import io
import math
import os
import re
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tieout.sources.lines import tables_to_lines
from tieout.sources.tables import SCHEMAS
from tieout.storage import Folder

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(28,4)": pa.decimal128(28, 4),
}


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def _row_sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    normalized = [
        value.normalize() + 0 if isinstance(value, Decimal) else value for value in row
    ]
    return [repr(value) for value in normalized if not isinstance(value, float)], floats


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, comparing floats with a 1e-9 tolerance and other values exactly."""
    actual_counts = Counter(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual)
    )
    expected_counts = Counter(map(tuple, expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_row_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_row_sort_key)
    assert len(extra) == len(missing), f"unexpected {extra[:3]}, missing {missing[:3]}"
    for left, right in zip(extra, missing):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls. Decimals and timestamps may be strings."""
    fields = re.findall(r"(`[^`]+`|\w+) (\w+(?:\(\d+,\d+\))?)", schema)

    def coerce_value(row: Sequence, index: int, dtype: str) -> object:
        value = row[index] if index < len(row) else None
        if value is not None and dtype.startswith("decimal"):
            return Decimal(str(value))
        is_timestamp_string = dtype == "timestamp_ntz" and isinstance(value, str)
        return datetime.fromisoformat(value) if is_timestamp_string else value

    rows = list(rows)
    return pa.table(
        {
            name.strip("`"): pa.array(
                [coerce_value(row, index, dtype) for row in rows], _ARROW_TYPES[dtype]
            )
            for index, (name, dtype) in enumerate(fields)
        }
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_export_files_df(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    rows = [(path, "2025-02-01", content) for path, content in files.items()]
    return make_df(spark, SCHEMAS["export_files"], rows)


def make_system_a_lines(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return tables_to_lines({"a": make_df(spark, SCHEMAS["export_a"], rows)})


@contextmanager
def stopping(after_commit: bool = False) -> Iterator[None]:
    """Inject a failure at a stored table's next batch commit and assert that the block raises it."""
    original_touch = Folder.touch

    def fail_on_commit(folder: Folder, name: str) -> None:
        is_commit = name.startswith("_batches/")
        if after_commit or not is_commit:
            original_touch(folder, name)
        if is_commit:
            raise InterruptedError("stopped by the test")

    with patch.object(Folder, "touch", fail_on_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def write_tables(folder: Path, parts: int = 1, **tables: Sequence[Sequence]) -> str:
    """Write each table's rows round-robin across ``parts`` Parquet files. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True)
        for part in range(parts):
            rows = tables.get(name, [])[part::parts]
            pq.write_table(
                make_arrow_table(schema, rows), path / f"part-{part}.parquet"
            )
    return str(folder)


def write_file_tree(root: Path, files: Mapping[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_workbook_from_xml(
    sheet_data: str, strings: str = "", date1904: bool = False
) -> bytes:
    """Build a workbook from raw XML. Its first tab is sheet2.xml; sheet1.xml holds dummy data.

    Styles 1 to 3 are a built-in date format, a custom month format and a custom currency format.
    """

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        relationships = "".join(
            f'<Relationship Id="rId{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, 1)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{relationships}</Relationships>'

    dummy_sheet_data = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>Decoy</t></is></c></row>'
    )
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f"""<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">
            <workbookPr date1904="{date1904:d}"/><sheets>
            <sheet name="Data" sheetId="2" r:id="rId2"/><sheet name="About" sheetId="1" r:id="rId1"/>
            </sheets></workbook>""",
        "xl/styles.xml": f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
            <numFmt numFmtId="164" formatCode="mmm\\ yyyy"/>
            <numFmt numFmtId="165" formatCode="0.00 &quot;USD&quot;;[Red]-0.00"/></numFmts>
            <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="0"/>
            <xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings}</sst>',
        **{
            f"xl/worksheets/sheet{sheet_no}.xml": (
                f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
            )
            for sheet_no, rows in ((1, dummy_sheet_data), (2, sheet_data))
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def workbook(*rows: Sequence[object]) -> bytes:
    """Build a workbook from the given rows, storing text as inline strings."""

    def build_cell_xml(cell_ref: str, value: object) -> str:
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def build_row_xml(row_no: int, row: Sequence[object]) -> str:
        cells = (
            build_cell_xml(f"{chr(ord('A') + index)}{row_no}", value)
            for index, value in enumerate(row)
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return make_workbook_from_xml(
        "".join(build_row_xml(row_no, row) for row_no, row in enumerate(rows, 1))
    )
