"""Decode workbooks, CSV and TSV files whose schemas vary from file to file.

Python only parses a file into string cells and reports whether it is readable. Files are decoded in
parallel into a DataFrame of *sheets*, and all further processing uses native Spark expressions. That
DataFrame has one row per block of lines, and at least one row per file, with these columns:

- the file table's non-content columns, and a zero-based ``block_no``;
- ``reason`` and ``error``: why the file is unreadable, or null. An unreadable file has no lines;
- ``raw_headers`` and ``headers``: row 1 verbatim, and normalized with blanks as null;
- ``line_count``: the total number of lines in the file;
- ``lines``: the ``row_no`` and ``cells`` of each line in the block.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tieout.config import SystemConfig
from tieout.functions.text import is_filled, normalize_header
from tieout.operators.joins import estimate_size_bytes
from tieout.operators.standardize import (
    ROLE_CELLS,
    group_by_parsing_rules,
    parse_role_cells,
    union_by_name,
)
from tieout.sources.decoding import (
    DECODED_SCHEMA,
    NULL_TOKENS,
    DecodeOptions,
    decode_files,
)
from tieout.sources.export_tree import select_exports
from tieout.sources.folders import CONTENT_COLUMNS
from tieout.storage import materialize, repartition_for_parallelism

_ORIGIN_COLUMNS = ("source_system", "file_path", "practitioner")
_SMALL_TASK_BYTES = 32 << 20


def read_sheets(
    files: DataFrame,
    wanted: Collection[str] | None = None,
    null_tokens: Collection[str] = NULL_TOKENS,
    exact_headers: bool = False,
) -> DataFrame:
    """Decode every file in a file table. Corrupt files never fail the job.

    Args:
        wanted: Normalized headers of the columns to read, since Spark cannot prune columns inside
            Python. Other cells are returned as null. An empty collection leaves ``lines`` empty.
        null_tokens: Cell values to treat as null. All-null rows are dropped.
        exact_headers: Allow headers that collide after normalization, since the raw headers will be used.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if "file_bytes" not in files.columns:
        files = repartition_for_parallelism(files, "file_path")
    elif estimate_size_bytes(files) < parallelism * _SMALL_TASK_BYTES:
        # Spark would scan input this small in a task or two, but decoding is CPU-heavy, so use every core.
        files = files.repartition(parallelism, "file_path")
    passthrough_fields = [
        field for field in files.schema if field.name not in CONTENT_COLUMNS
    ]
    schema = StructType([*passthrough_fields, *from_arrow_schema(DECODED_SCHEMA)])
    options = DecodeOptions(wanted, null_tokens, exact_headers)
    return files.mapInArrow(partial(decode_files, options=options), schema)


def read_exports(files: DataFrame, systems: Sequence[SystemConfig]) -> DataFrame:
    """Decode the given systems' exports in a file table, reading only their mapped columns."""
    wanted = {header for system in systems for header in system.source_headers}
    return read_sheets(
        select_exports(files, [system.name for system in systems]), wanted
    )


def store_sheets(sheets: DataFrame) -> DataFrame:
    """Materialize decoded exports partitioned by system, so downstream steps can prune partitions."""
    return materialize(sheets, "sheets", partition_by="source_system")


def file_records(sheets: DataFrame) -> DataFrame:
    """Return one row per file, including unreadable files."""
    return sheets.where(F.col("block_no") == 0).drop("block_no", "lines")


def readable_files(sheets: DataFrame) -> DataFrame:
    """Return one row per readable file."""
    return file_records(sheets).where(F.isnull("reason"))


def cells_by_header(
    sheets: DataFrame,
    headers: Sequence[str | Column],
    keep: Sequence[str],
    exact: bool = False,
) -> tuple[DataFrame, list[Column]]:
    """Return one row per line, with ``row_no`` and the ``keep`` columns, plus a cell expression per header.

    Each header is looked up once per block, in the normalized headers or, if ``exact``, the raw
    ones. Its cell is null for files that lack the header.
    """
    header_col = "raw_headers" if exact else "headers"
    positions = {
        f"_place{i}": F.array_position(header_col, h).cast("int")
        for i, h in enumerate(headers)
    }
    indexed_sheets = sheets.select(
        *keep, "lines", *(position.alias(name) for name, position in positions.items())
    )
    lines = indexed_sheets.select(*keep, *positions, F.inline("lines"))
    return lines, [F.get("cells", F.col(name) - 1) for name in positions]


def sheets_to_source_rows(sheets: DataFrame, system: SystemConfig) -> DataFrame:
    """Convert the lines of one system's files to source rows, aligning columns by header."""
    system_sheets = sheets.where(F.col("source_system") == system.name)
    lines, cells = cells_by_header(
        system_sheets, system.source_headers, _ORIGIN_COLUMNS
    )
    aliased_cells = (
        cell.alias(header) for cell, header in zip(cells, system.source_headers)
    )
    return lines.select(
        *_ORIGIN_COLUMNS, "row_no", F.struct(*aliased_cells).alias("cells")
    )


def sheets_to_lines(sheets: DataFrame, systems: Iterable[SystemConfig]) -> DataFrame:
    """Standardize several systems' lines to one schema, in one pass per group with the same parsing rules."""
    return union_by_name(
        parse_role_cells(_select_role_cells(sheets, group), group)
        for group in group_by_parsing_rules(systems)
    )


def _select_role_cells(sheets: DataFrame, systems: Sequence[SystemConfig]) -> DataFrame:
    system_names = [system.name for system in systems]
    system_col = F.col("source_system")
    role_headers = [
        lookup_by_system(
            {s.name: F.lit(normalize_header(s.roles.get(role)) or "") for s in systems}
        )
        for role in ROLE_CELLS
    ]
    filters = [
        (s.name, normalize_header(header))
        for s in systems
        for header in s.filter_conditions
    ]
    lines, cells = cells_by_header(
        sheets.where(system_col.isin(system_names)),
        [*role_headers, *(header for _, header in filters)],
        _ORIGIN_COLUMNS,
    )
    for (name, _), cell in zip(filters, cells[len(role_headers) :]):
        lines = lines.where((system_col != name) | is_filled(cell))
    return lines.select(
        *_ORIGIN_COLUMNS,
        "row_no",
        *(c.alias(n) for c, n in zip(cells, ROLE_CELLS.values())),
    )


def lookup_by_system(values_by_system: Mapping[str, Column]) -> Column:
    """Look up the value for each row's ``source_system``."""
    map_args = (
        arg for name, value in values_by_system.items() for arg in (F.lit(name), value)
    )
    return F.try_element_at(F.create_map(*map_args), "source_system")


def explode_sheet_cells(
    sheets: DataFrame, keep: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Return one row per non-null data cell, with its row number, column number and header."""
    lines = sheets.select(*keep, "headers", F.inline("lines"))
    cells = lines.select(
        *keep, "headers", "row_no", F.posexplode("cells").alias("at", "cell_text")
    )
    return cells.where(F.isnotnull("cell_text")).select(
        *keep,
        "row_no",
        (F.col("at") + 1).alias("column_no"),
        F.get("headers", "at").alias("header"),
        "cell_text",
    )
