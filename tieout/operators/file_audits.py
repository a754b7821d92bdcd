"""File-level audits: rejected files, and the headers found in or missing from readable files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.config import SystemConfig
from tieout.functions.text import normalize_header
from tieout.sources.sheets import lookup_by_system, file_records, readable_files

REJECTION_SCHEMA = "file_path string, source_system string, practitioner string, reason string, error string"


def role_of_header(systems: Iterable[SystemConfig]) -> Column:
    """Look up the role of the normalized ``header`` in the row's ``source_system``; null if unmapped."""
    roles_by_system = {
        system.name: F.map_from_arrays(
            F.lit([normalize_header(header) for header in system.roles.values()]),
            F.lit(list(system.roles)),
        )
        for system in systems
    }
    return F.try_element_at(lookup_by_system(roles_by_system), "header")


def rejections(sheets: DataFrame) -> DataFrame:
    """Return one row per unreadable export, with the rejection reason and error."""
    rejected_df = file_records(sheets).filter(F.isnotnull("reason"))
    return rejected_df.select(
        "file_path", "source_system", "practitioner", "reason", "error"
    )


def found_headers(sheets: DataFrame, systems: Iterable[SystemConfig]) -> DataFrame:
    """Return the raw text, normalized text and role of each non-blank header in each readable export."""
    headers_df = readable_files(sheets).select(
        "*", F.posexplode("headers").alias("at", "header")
    )
    return headers_df.filter(F.isnotnull("header")).select(
        "file_path",
        (F.col("at") + 1).alias("column_no"),
        "source_system",
        F.get("raw_headers", "at").alias("raw_header"),
        "header",
        role_of_header(systems).alias("role"),
    )


def missing_columns(sheets: DataFrame, systems: Iterable[SystemConfig]) -> DataFrame:
    """Return one row per mapped header missing from a readable export, with the affected line count."""
    expected_headers = {
        system.name: F.lit(
            [[role, h, normalize_header(h)] for role, h in system.roles.items()]
        )
        for system in systems
    }
    mapped_df = readable_files(sheets).withColumn(
        "mapped", F.explode(lookup_by_system(expected_headers))
    )
    role, header, normalized_header = (F.col("mapped")[index] for index in range(3))
    return mapped_df.filter(F.array_position("headers", normalized_header) == 0).select(
        "file_path",
        role.alias("role"),
        "source_system",
        "practitioner",
        header.alias("expected_header"),
        F.col("line_count").alias("lines"),
    )
