"""Read lines from sheets that were already loaded as rows, with one table per source system."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout.config import SystemConfig
from tieout.operators.standardize import to_source_rows, to_lines
from tieout.profiles import LOADED_SYSTEMS, SYSTEMS
from tieout.sources.tables import read_table

LINE_KEY = ("source_system", "file_id", "row_no")


def export_table(system: str) -> str:
    """Return the name of the table that holds a system's loaded sheets."""
    return f"export_{system}"


def tables_to_lines(
    tables: Mapping[str, DataFrame],
    keep: Sequence[str] = (),
    configs: Mapping[str, SystemConfig] = LOADED_SYSTEMS,
) -> DataFrame:
    """Standardize batch or streaming tables, keyed by system, into lines with ``received_at`` and ``keep`` columns."""
    system_tables = [(configs[name], table) for name, table in tables.items()]
    return to_lines(
        [
            (system, to_source_rows(table, system, ["received_at", *keep]))
            for system, table in system_tables
        ]
    )


def read_lines(
    spark: SparkSession,
    data_dir: str,
    systems: Iterable[str] = SYSTEMS,
    keep: Sequence[str] = (),
    configs: Mapping[str, SystemConfig] = LOADED_SYSTEMS,
) -> DataFrame:
    """Read the given systems' stored tables as standardized lines."""
    tables = {name: read_table(spark, data_dir, export_table(name)) for name in systems}
    return tables_to_lines(tables, keep, configs)
