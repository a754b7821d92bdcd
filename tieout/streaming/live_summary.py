"""Streaming monthly summary, updated incrementally as export files arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.config import SystemConfig
from tieout.functions.amounts import MEASURES, sum_measures
from tieout.operators.file_audits import REJECTION_SCHEMA, rejections
from tieout.operators.summarize import aggregate_by_period
from tieout.plans.totals.batches import SUMMARY_SCHEMA, add_to_table, open_monthly_table
from tieout.profiles import FILE_SYSTEMS
from tieout.sinks.incremental import BatchLog, KeyedTable
from tieout.sources.decoding import NOT_ACCESSIBLE
from tieout.sources.export_tree import select_exports
from tieout.sources.folders import WATCHED_ROOT, read_tree
from tieout.sources.sheets import read_exports, readable_files, sheets_to_lines
from tieout.storage import cached, materialize, scratch
from tieout.streaming.replay import replay
from tieout.streaming.runner import AVAILABLE_NOW, StreamingJob, Trigger, for_each_batch

_ARRIVAL_SCHEMA = "file_path string"


def open_quarantine(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the quarantine table of exports that the job in ``folder`` could not read."""
    return KeyedTable(spark, f"{folder}/quarantine", REJECTION_SCHEMA, ["file_path"])


def start_file_summary(
    files: DataFrame,
    folder: str,
    systems: Sequence[SystemConfig] = tuple(FILE_SYSTEMS.values()),
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingJob:
    """Start a job that aggregates exports from a streaming file table or ``watch_files`` into monthly totals.

    There is no maximum file age. Non-export files are skipped, and unreadable exports are quarantined.
    Watched files that were inaccessible are retried on every trigger.
    """
    spark = files.sparkSession
    summary_table = open_monthly_table(
        spark, f"{folder}/summary", f"{SUMMARY_SCHEMA}, files bigint"
    )
    quarantine_table = open_quarantine(spark, folder)
    arrival_log = BatchLog(spark, f"{folder}/arrivals")
    # Each file belongs to exactly one batch, so distinct file counts are additive across batches.
    count_exprs = [
        F.count("*").alias("lines"),
        F.count_distinct("file_path").alias("files"),
    ]
    merge_exprs = [F.sum(name).alias(name) for name in (*MEASURES, "lines", "files")]

    def ingest_files(
        batch_df: DataFrame, batch_label: str, retried_files: DataFrame | None = None
    ) -> None:
        with cached(read_exports(batch_df, systems)) as sheets:
            quarantine_updates = rejections(sheets)
            if retried_files is not None:
                recovered_files = retried_files.join(
                    readable_files(sheets), "file_path", "left_semi"
                )
                quarantine_updates = quarantine_updates.unionByName(
                    recovered_files, allowMissingColumns=True
                )
            quarantine_table.replace(
                batch_label, quarantine_updates, removed=F.isnull("reason")
            )
            lines = sheets_to_lines(sheets, systems)
            if retried_files is not None:
                # After a restart, the quarantine may hold an earlier attempt's result, which determines what is retried.
                lines = lines.join(get_inaccessible_files(), "file_path", "left_anti")
            with cached(
                aggregate_by_period(lines, aggregates=[*sum_measures(), *count_exprs])
            ) as batch_totals:
                add_to_table(summary_table, batch_label, batch_totals, merge_exprs)

    def get_inaccessible_files() -> DataFrame:
        return (
            quarantine_table.read()
            .filter(F.col("reason") == NOT_ACCESSIBLE)
            .select("file_path")
        )

    def poll_watched_folder(trigger_df: DataFrame, batch_label: str) -> None:
        """Ingest pending exports, committing the file list first so a retried batch gets the same files."""
        with scratch(spark):
            export_files = select_exports(
                read_tree(spark, trigger_df.collect()[0][0]),
                [system.name for system in systems],
            )
            if not arrival_log.has(batch_label):
                processed_files = arrival_log.read("files", _ARRIVAL_SCHEMA).join(
                    get_inaccessible_files(), "file_path", "left_anti"
                )
                new_files = materialize(
                    export_files.select("file_path").join(
                        processed_files, "file_path", "left_anti"
                    ),
                    "new-files",
                )
                if new_files.isEmpty():
                    return
                arrival_log.commit(batch_label, {"files": new_files})
            pending_files = arrival_log.read(
                "files", _ARRIVAL_SCHEMA, arrival_log.batches[-1:]
            )
            ingest_files(
                export_files.join(pending_files, "file_path", "left_semi"),
                batch_label,
                get_inaccessible_files(),
            )

    process_batch = (
        poll_watched_folder if WATCHED_ROOT in files.columns else ingest_files
    )
    return StreamingJob(
        [for_each_batch(files, process_batch, folder, trigger)], summary_table
    )


@ready_made
def stream_export_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the stored export files as a stream and return the monthly summary."""

    def start_job(streams, job_folder):
        return start_file_summary(streams["export_files"], job_folder)

    return replay(spark, data_dir, ["export_files"], start_job, folder)
