"""Identify exports in the file table of a ``<system>/<practitioner>/<file>`` directory tree."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Export file suffixes (case-sensitive) and the prefix of editor lock files.
EXPORT_SUFFIXES = (".xlsx", ".xls", ".csv", ".tsv")
LOCK_PREFIX = "~$"

EXPORT = "export"


def path_segment(levels_up: int) -> Column:
    """Return a segment of ``file_path``: 0 is the file name, 1 its parent, 2 its grandparent; null past the root."""
    return F.try_element_at(F.split("file_path", "/"), F.lit(-1 - levels_up))


def is_in_practitioner_folder() -> Column:
    return F.size(F.split("file_path", "/")) == 3


def is_lock_file() -> Column:
    return path_segment(0).startswith(LOCK_PREFIX)


def has_export_suffix() -> Column:
    return F.regexp_extract("file_path", r"\.[^.]*\z", 0).isin(*EXPORT_SUFFIXES)


def verdict(systems: Iterable[str]) -> Column:
    """Return ``export`` if a job over these systems reads the file, otherwise the first reason to skip it."""
    return (
        F.when(~is_in_practitioner_folder(), "wrong_depth")
        .when(~path_segment(2).isin(*systems), "unknown_system")
        .when(is_lock_file(), "lock_file")
        .when(~has_export_suffix(), "other_suffix")
        .otherwise(EXPORT)
    )


def with_folder_columns(files: DataFrame) -> DataFrame:
    """Add ``source_system`` and ``practitioner``, the names of the two folders above each file."""
    return files.withColumns(
        {"source_system": path_segment(2), "practitioner": path_segment(1)}
    )


def select_exports(files: DataFrame, systems: Iterable[str]) -> DataFrame:
    """Filter a file table to the given systems' exports and add the folder columns."""
    return with_folder_columns(files.filter(verdict(systems) == EXPORT))


def filter_modified_before(files: DataFrame, cutoff: str) -> DataFrame:
    """Keep the files last modified before ``cutoff``, such as ``2025-04-01``."""
    return files.filter(F.col("modified_at") < F.lit(cutoff).cast("timestamp_ntz"))
