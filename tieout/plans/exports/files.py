"""File-level export jobs: manifest, content extraction, rejected files and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.comparison import any_of
from tieout.operators.file_audits import rejections
from tieout.operators.joins import join_skewed
from tieout.profiles import SYSTEMS
from tieout.sinks.tables import publish
from tieout.sources.export_tree import (
    is_in_practitioner_folder,
    path_segment,
    select_exports,
    verdict,
)
from tieout.sources.sheets import read_sheets, explode_sheet_cells
from tieout.sources.tables import read_table
from tieout.sources.workbooks import read_ledger
from tieout.storage import materialize


def read_stored_exports(
    spark: SparkSession, data_dir: str, *suffixes: str
) -> DataFrame:
    """Read the exports from the stored file table, optionally filtering by file suffix."""
    exports = select_exports(read_table(spark, data_dir, "export_files"), SYSTEMS)
    return (
        exports.filter(any_of(map(F.col("file_path").endswith, suffixes)))
        if suffixes
        else exports
    )


@ready_made
def source_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the export tree, with its folders and whether it is read or why it is skipped."""
    has_valid_path = is_in_practitioner_folder()
    return read_table(spark, data_dir, "export_files").select(
        "file_path",
        F.when(has_valid_path, path_segment(2)).alias("source_system"),
        F.when(has_valid_path, path_segment(1)).alias("practitioner"),
        path_segment(0).alias("file_name"),
        F.length("file_bytes").cast("bigint").alias("size_bytes"),
        verdict(SYSTEMS).alias("verdict"),
    )


@ready_made
def read_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-empty cells below the header in the first sheet of each readable workbook export."""
    return explode_sheet_cells(
        read_sheets(read_stored_exports(spark, data_dir, ".xlsx"))
    )


@ready_made
def read_delimited_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the non-empty fields below the header of each readable CSV and TSV export."""
    return explode_sheet_cells(
        read_sheets(read_stored_exports(spark, data_dir, ".csv", ".tsv"))
    )


@ready_made
def rejected_files(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write a table of unreadable exports and their rejection reasons."""
    sheets = read_sheets(read_stored_exports(spark, data_dir), wanted=())
    return publish(rejections(sheets), "rejected-files", destination)


@ready_made
def read_ledger_workbooks(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the entries of all ledger workbooks as one typed table. An invalid workbook fails the job."""
    entries = read_ledger(read_table(spark, data_dir, "ledger_files"))
    lineage_cols = entries.columns[:2]
    entry_cols = entries.columns[2:]
    ledger = F.substring_index("file_path", "/", 1).alias("ledger")
    return publish(
        entries.select(*lineage_cols, ledger, *entry_cols),
        "ledger-entries",
        destination,
    )


@ready_made
def identical_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find double-counted exports that are byte-identical to an earlier export in any folder.

    Files are compared by SHA-256, so their content is read once and never shuffled.
    """
    exports = read_stored_exports(spark, data_dir).select(
        F.unhex(F.sha2("file_bytes", 256)).alias("digest"),
        "modified_at",
        "file_path",
        F.length("file_bytes").cast("bigint").alias("size_bytes"),
    )
    digests = materialize(exports.filter(F.col("size_bytes") > 0), "file-digests")
    earliest_path = F.min(F.struct("modified_at", "file_path"))["file_path"]
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.count("*").alias("count"), earliest_path.alias("original_path"))
        .filter(F.col("count") > 1)
    )
    group_members = join_skewed(
        duplicate_groups, digests, ["digest"], sizes=duplicate_groups
    )
    folder, original_folder = (
        F.substring_index(p, "/", 2) for p in ("file_path", "original_path")
    )
    return group_members.filter(F.col("file_path") != F.col("original_path")).select(
        "file_path",
        "original_path",
        "size_bytes",
        F.col("count").alias("group_size"),
        (folder == original_folder).alias("same_folder"),
    )
