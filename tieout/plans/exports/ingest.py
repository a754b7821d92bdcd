"""Incrementally ingest export files into an append-only table of lines, loading each file once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.catalog import ready_made
from tieout.config import SystemConfig
from tieout.functions.amounts import AMOUNT_TYPE
from tieout.operators.file_audits import REJECTION_SCHEMA, rejections
from tieout.profiles import FILE_SYSTEMS
from tieout.sinks.incremental import BatchLog
from tieout.sources.decoding import NOT_ACCESSIBLE
from tieout.sources.export_tree import filter_modified_before, select_exports
from tieout.sources.sheets import (
    file_records,
    read_exports,
    sheets_to_lines,
    store_sheets,
)
from tieout.sources.tables import read_table
from tieout.storage import materialize, new_folder, scratch

_SCHEMAS = {
    "lines": f"""file_path string, row_no int, source_system string, practitioner string,
        line_date date, charges {AMOUNT_TYPE}, payments {AMOUNT_TYPE}, adjustments {AMOUNT_TYPE},
        db_practice_name string, run_no int""",
    "handled": "file_path string, modified_at timestamp_ntz, line_count bigint, run_no int",
    "quarantine": f"{REJECTION_SCHEMA}, run_no int",
}


class LineStore:
    """Storage for ingested lines, processed file records and quarantined file records.

    Each run commits to all three tables atomically. An interrupted run commits nothing, so the
    next run picks up the same files. Inaccessible files are retried until they can be read.
    """

    def __init__(self, spark: SparkSession, path: str, systems: Sequence[SystemConfig]):
        self._log = BatchLog(spark, path)
        self._systems = systems

    def lines(self) -> DataFrame:
        return self._read("lines")

    def handled_files(self) -> DataFrame:
        return self._read("handled")

    def quarantine(self) -> DataFrame:
        """Return the files whose latest ingestion attempt failed."""
        failures = self._read("quarantine")
        attempts = failures.unionByName(self.handled_files(), allowMissingColumns=True)
        latest_attempts = attempts.groupBy("file_path").agg(
            F.max("run_no").alias("run_no")
        )
        return failures.join(
            latest_attempts, ["file_path", "run_no"], "left_semi"
        ).select(*failures.columns)

    def _read(self, table_name: str) -> DataFrame:
        return self._log.read(table_name, _SCHEMAS[table_name])

    def ingest(self, files: DataFrame, run_no: int | None = None) -> int:
        """Ingest the unprocessed exports in a file table and return how many there were.

        Args:
            run_no: Run number written to each row. Defaults to the number of committed runs plus one.
        """
        with scratch(self._log.spark):
            return self._load_new(files, run_no or len(self._log.batches) + 1)

    def _load_new(self, files: DataFrame, run_no: int) -> int:
        exports = select_exports(files, [system.name for system in self._systems])
        processed_files = self.handled_files().select("file_path", "run_no")
        listing = exports.select("file_path", "modified_at").join(
            processed_files, "file_path", "left"
        )
        listing = materialize(listing, "listing")
        is_new = F.isnull("run_no")
        min_new_mtime = F.min(F.when(is_new, F.col("modified_at")))
        max_processed_mtime = F.max(F.when(~is_new, F.col("modified_at")))
        new_file_count, lower_bound, has_late_files = listing.agg(
            F.count_if(is_new),
            min_new_mtime.cast("string"),
            max_processed_mtime >= min_new_mtime,
        ).first()
        if not new_file_count:
            return 0

        # Predicate pushdown lets the scan skip older files. File contents only need to go
        # through a join if a file arrived out of order.
        new_files = files.filter(
            F.col("modified_at") >= F.lit(lower_bound).cast("timestamp_ntz")
        )
        if has_late_files:
            new_files = new_files.join(
                materialize(listing.filter(is_new), "new-files"),
                "file_path",
                "left_semi",
            )
        sheets = store_sheets(read_exports(new_files, self._systems))
        tables = {
            "lines": sheets_to_lines(sheets, self._systems),
            "handled": file_records(sheets).filter(
                ~F.col("reason").eqNullSafe(NOT_ACCESSIBLE)
            ),
            "quarantine": rejections(sheets),
        }
        batch = {
            name: df.withColumn("run_no", F.lit(run_no)).to(
                StructType.fromDDL(_SCHEMAS[name])
            )
            for name, df in tables.items()
        }
        self._log.commit(f"run-{run_no}", batch)
        return new_file_count


@ready_made
def ingest_new_files(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    earlier_runs: Sequence[str] = ("2025-01-01", "2025-07-01"),
) -> DataFrame:
    """Ingest exports up to each cutoff in ``earlier_runs``, then the rest, and return the stored lines."""
    path = destination or new_folder(spark, "lines")
    store = LineStore(spark, path, list(FILE_SYSTEMS.values()))
    files = read_table(spark, data_dir, "export_files")
    for run_no, snapshot in enumerate(
        [*(filter_modified_before(files, cutoff) for cutoff in earlier_runs), files], 1
    ):
        store.ingest(snapshot, run_no)
    return store.lines()
