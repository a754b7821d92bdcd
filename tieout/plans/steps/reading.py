"""Pipeline steps that discover export files and parse them into lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.amounts import MEASURES
from tieout.operators.file_audits import found_headers, missing_columns
from tieout.operators.standardize import map_columns
from tieout.plans.exports.files import read_stored_exports
from tieout.profiles import FILE_SYSTEMS, SYSTEMS
from tieout.sources import export_tree
from tieout.sources.sheets import (
    file_records,
    read_exports,
    read_sheets,
    readable_files,
    sheets_to_lines,
    sheets_to_source_rows,
)
from tieout.sources.tables import read_table
from tieout.sources.workbooks import read_ledger


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def _read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sheets(read_stored_exports(spark, data_dir), wanted=())


def _lines(exports: DataFrame) -> DataFrame:
    systems = list(FILE_SYSTEMS.values())
    return sheets_to_lines(read_exports(exports, systems), systems).select(
        "file_path", "row_no", "date_cell", "line_date", *MEASURES, "db_practice_name"
    )


@ready_made
def scan_source_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files directly under a practitioner folder of a known system."""
    files = export_tree.with_folder_columns(_files(spark, data_dir).drop("file_bytes"))
    return files.filter(
        export_tree.is_in_practitioner_folder() & F.col("source_system").isin(*SYSTEMS)
    )


@ready_made
def skip_lock_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source files, excluding the lock files that editors create for open workbooks."""
    return scan_source_tree(spark, data_dir).filter(~export_tree.is_lock_file())


@ready_made
def filter_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the non-lock source files to those with a supported export extension."""
    return skip_lock_files(spark, data_dir).filter(export_tree.has_export_suffix())


@ready_made
def add_folder_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file with its folder name, which for an export is the practitioner."""
    return _files(spark, data_dir).select(
        "file_path", export_tree.path_segment(1).alias("folder_name")
    )


@ready_made
def add_parent_folder(
    spark: SparkSession, data_dir: str, levels_up: int = 2
) -> DataFrame:
    """List each file with its folder's parent, which for an export is the source system."""
    parent = export_tree.path_segment(levels_up).alias("parent_folder")
    return _files(spark, data_dir).select("file_path", parent)


@ready_made
def reject_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each export with its line count and, if the entire file is rejected, the reason."""
    files = file_records(_read_headers(spark, data_dir))
    return files.select("file_path", F.col("line_count").alias("lines"), "reason")


@ready_made
def audit_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw header row of each readable export as a ``|``-delimited string."""
    files = readable_files(_read_headers(spark, data_dir))
    return files.select(
        "file_path", F.array_join("raw_headers", "|", "").alias("raw_headers")
    )


@ready_made
def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw header with its normalized form and file count."""
    headers = found_headers(_read_headers(spark, data_dir), FILE_SYSTEMS.values())
    return headers.groupBy("raw_header", "header").agg(F.count("*").alias("files"))


@ready_made
def audit_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each mapped header missing from any export, with counts of affected files and lines."""
    missing = missing_columns(_read_headers(spark, data_dir), FILE_SYSTEMS.values())
    return missing.groupBy("source_system", "expected_header").agg(
        F.count("*").alias("files"), F.sum("lines").alias("lines")
    )


@ready_made
def scan_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all Excel exports as typed lines."""
    return _lines(read_stored_exports(spark, data_dir, ".xlsx"))


@ready_made
def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV and TSV exports as typed lines."""
    return _lines(read_stored_exports(spark, data_dir, ".csv", ".tsv"))


@ready_made
def union_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all of system a's exports by header name, filling missing columns with nulls."""
    system = FILE_SYSTEMS["a"]
    source_rows = sheets_to_source_rows(
        read_exports(_files(spark, data_dir), [system]), system
    )
    return map_columns(source_rows, system).withColumnRenamed(
        system.period_column(), "date_cell"
    )


@ready_made
def scan_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries of all ledger workbooks in the schema used for reconciliation."""
    return read_ledger(read_table(spark, data_dir, "ledger_files")).drop(
        "file_path", "row_no"
    )
