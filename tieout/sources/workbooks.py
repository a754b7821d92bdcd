"""Read workbooks with known headers: ledgers, and the summaries and reports written by jobs.

An invalid export is only rejected, but an invalid workbook here fails the job, because an incomplete
ledger would hide reconciliation differences.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tieout.config import LedgerConfig
from tieout.functions.amounts import MEASURES, parse_amount, prefix_measures
from tieout.functions.text import is_filled, normalize_header
from tieout.sources.export_tree import is_lock_file, path_segment
from tieout.sources.folders import read_files, read_tree
from tieout.sources.sheets import cells_by_header, file_records, read_sheets
from tieout.storage import materialize
from tieout.xlsx import CONTINUATION_SUFFIX_PATTERN, MAX_COLUMNS


class LedgerError(ValueError):
    """Raised when a ledger workbook is corrupt or lacks a required header."""


def _validation_error(required_headers: Sequence[str]) -> Column:
    """Return a file's validation error prefixed with its path, or null if the file is valid."""
    missing_headers = F.array_except(F.lit(list(required_headers)), "raw_headers")
    header_error = F.when(
        F.size(missing_headers) > 0,
        F.concat(F.lit("no header "), F.array_join(missing_headers, ", ")),
    )
    return F.concat("file_path", F.lit(": "), F.coalesce("error", header_error))


def ledger_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the file table of the spreadsheets at ``path``, excluding lock files and resource forks."""
    is_spreadsheet = path_segment(0).rlike(r"(?is)^(?!\._).*\.(xlsx|xls|csv|tsv)\z")
    files = read_tree(spark, path).filter(is_spreadsheet & ~is_lock_file())
    if files.isEmpty():
        raise LedgerError(f"{path} holds no ledger")
    return files


def read_ledger(
    files: DataFrame,
    config: LedgerConfig = LedgerConfig(),
    measures: Sequence[str] = MEASURES,
    keep_others: bool = False,
) -> DataFrame:
    """Read the entries of all ledger workbooks in a file table, with ``file_path`` and ``row_no``.

    Headers must match exactly, in any order. An invalid file raises ``LedgerError`` with its path
    before any entry is used.

    Args:
        keep_others: Also return columns that are not in the config, as strings named after their headers.
    """
    column_mapping = {**config.columns, **config.optional_columns}
    wanted = None if keep_others else set(map(normalize_header, column_mapping))
    sheets = materialize(read_sheets(files, wanted, exact_headers=True), "ledger")
    if (
        error := file_records(sheets)
        .agg(F.min(_validation_error(config.columns)))
        .first()[0]
    ):
        raise LedgerError(error)
    if keep_others:
        column_mapping = _map_extra_headers(sheets, column_mapping)

    entries, cells = cells_by_header(
        sheets, list(column_mapping), ["file_path"], exact=True
    )
    amount_cols = prefix_measures("ledger", measures)
    typed_cols = (
        (parse_amount(cell, config.amount_type) if name in amount_cols else cell).alias(
            name
        )
        for cell, name in zip(cells, column_mapping.values())
    )
    return entries.select("file_path", "row_no", *typed_cols)


def _map_extra_headers(
    sheets: DataFrame, column_mapping: Mapping[str, str]
) -> dict[str, str]:
    """Extend the mapping with each unmapped header, appending ``_`` until its column name is unique."""
    all_headers = file_records(sheets).select(F.explode("raw_headers").alias("header"))
    headers = (
        all_headers.filter(is_filled(F.col("header")))
        .distinct()
        .orderBy("header")
        .take(MAX_COLUMNS + 1)
    )
    if len(headers) > MAX_COLUMNS:
        raise LedgerError(
            "the ledger workbooks have more different headers than one sheet can hold"
        )
    column_mapping = dict(column_mapping)
    used_names = {
        name.lower()
        for name in ("file_path", "row_no", "source_system", *column_mapping.values())
    }
    for (header,) in headers:
        if header not in column_mapping:
            name = header
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            column_mapping[header] = name
    return column_mapping


def read_workbooks(
    spark: SparkSession, path: str, schema: StructType, with_places: bool = True
) -> DataFrame:
    """Read the output of ``write_workbooks``, optionally with ``workbook_no`` and ``row_no``.

    Types come from ``schema`` and no string is treated as null, so names like ``007`` and ``NA``
    are preserved. Long strings split across continuation columns are reassembled.
    """
    # An interrupted write leaves any files it has not yet renamed in numbered partition folders.
    workbook_no = F.regexp_extract(
        "file_path", r"(?<=^workbook=)\d+|\d{5,}(?=\.xlsx\z)", 0
    ).try_cast("int")
    files = read_files(spark, path).select(
        "file_path", "file_bytes", workbook_no.alias("workbook_no")
    )
    workbook_files = files.filter(F.isnotnull("workbook_no") & ~is_lock_file())
    sheets = read_sheets(workbook_files, null_tokens=(), exact_headers=True)
    error = _validation_error(schema.names)
    validated_lines = F.when(error.isNull(), F.col("lines")).otherwise(
        F.raise_error(error)
    )
    index_cols = {
        field.name: f"_rest{i}"
        for i, field in enumerate(schema)
        if isinstance(field.dataType, StringType)
    }
    index_exprs = {
        index_col: _continuation_indices(name, schema.names)
        for name, index_col in index_cols.items()
    }
    validated_sheets = sheets.withColumns({"lines": validated_lines, **index_exprs})
    rows, cells = cells_by_header(
        validated_sheets, schema.names, ["workbook_no", *index_exprs], exact=True
    )
    cells = [
        _concat_continuations(cell, index_cols[name]) if name in index_cols else cell
        for cell, name in zip(cells, schema.names)
    ]
    typed_cols = (
        cell.cast(field.dataType).alias(field.name)
        for cell, field in zip(cells, schema)
    )
    return rows.select(*(["workbook_no", "row_no"] if with_places else []), *typed_cols)


def _continuation_indices(name: str, field_names: Sequence[str]) -> Column:
    """Return the zero-based indices of the continuation columns for ``name``, excluding any in ``field_names``."""

    def index_if_continuation(header: Column, index: Column) -> Column:
        return F.when(
            (F.regexp_replace(header, CONTINUATION_SUFFIX_PATTERN, "") == name)
            & ~header.isin(*field_names),
            index,
        )

    return F.array_compact(F.transform("raw_headers", index_if_continuation))


def _concat_continuations(cell: Column, index_col: str) -> Column:
    return F.concat(
        cell,
        F.array_join(F.transform(index_col, lambda index: F.get("cells", index)), ""),
    )
