"""Streaming reconciliation reports, updated incrementally as lines and ledger corrections arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.config import validate_threshold
from tieout.functions.amounts import (
    AMOUNT_TYPE,
    DIFFERENCE_TYPE,
    MEASURES,
    TOTAL,
    columns_ddl,
    coalesce_zero,
    prefix_measures,
)
from tieout.functions.comparison import is_exact, match_status, within_tolerance
from tieout.functions.dates import format_period
from tieout.functions.keys import concat_key
from tieout.operators.joins import fits_broadcast, find_skewed_keys
from tieout.operators.line_audits import undated_lines
from tieout.operators.reconcile import compare_to_ledger, with_differences
from tieout.operators.standardize import position_columns, union_by_name
from tieout.operators.summarize import BY_SYSTEM, drop_null_keys, aggregate_by_period
from tieout.plans.ledger.corrections import change_record
from tieout.plans.reconciliation.reports import read_entries
from tieout.plans.totals.batches import (
    SUMMARY_KEYS,
    SUMMARY_SCHEMA,
    add_to_table,
    open_monthly_table,
)
from tieout.profiles import SYSTEMS, THRESHOLD
from tieout.sinks.incremental import (
    KeyedTable,
    hash_partition_id,
    collect_partition_ids,
)
from tieout.sinks.tables import write_table
from tieout.sources.lines import export_table
from tieout.storage import cached, run_concurrently, materialize
from tieout.streaming.replay import replay, replay_lines, streams_to_lines
from tieout.streaming.runner import (
    AVAILABLE_NOW,
    StreamingJob,
    Trigger,
    for_each_batch,
    start_upsert_query,
)


def start_tolerance_report(
    lines: DataFrame,
    folder: str,
    ledger: DataFrame,
    threshold: float,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingJob:
    """Start a job that maintains the tolerance report for streaming lines against a static ledger.

    Each micro-batch is read once and merged into the stored totals, then the report rows for the
    affected totals are upserted. At startup the ledger is materialized, partitioned by month, and checked
    for skewed keys, so a batch reads only the partitions for its own months. Undated lines are appended
    to the ``undated_lines`` table under ``folder``.
    """
    validate_threshold(threshold)
    spark = lines.sparkSession
    schema = f"""{columns_ddl(SUMMARY_KEYS, "string")}, {columns_ddl(MEASURES, TOTAL)}, matchkey string,
        {columns_ddl(prefix_measures("diff"), DIFFERENCE_TYPE)}, match_status string"""
    report_table = open_monthly_table(spark, f"{folder}/report", schema)
    summary_table = open_monthly_table(
        spark, f"{folder}/totals", SUMMARY_SCHEMA, unique_keys=True
    )
    ledger_by_month = ledger.select(
        "matchkey", *prefix_measures("ledger"), _month_partition_id("matchkey")
    )
    ledger_by_month = materialize(
        ledger_by_month.hint("rebalance", "_part"), "ledger-by-month", "_part"
    )
    skewed_keys = (
        None
        if fits_broadcast(ledger_by_month)
        else find_skewed_keys(
            drop_null_keys(ledger_by_month, ["matchkey"]), ["matchkey"]
        )
    )
    merge_exprs = [F.sum(name).alias(name) for name in (*MEASURES, "lines")]

    def build_report_rows(totals: DataFrame, batch_totals: DataFrame) -> DataFrame:
        """Build report rows, taking months and keys from the cached ``batch_totals`` to scan ``totals`` only once."""
        entries = ledger_by_month.filter(
            F.col("_part").isin(
                collect_partition_ids(batch_totals, hash_partition_id("period"))
            )
        )
        # For a small batch, filter the ledger with a broadcast semi join to avoid shuffling it.
        batch_keys = batch_totals.select(concat_key().alias("matchkey"))
        entries = (
            entries.join(batch_keys, "matchkey", "left_semi")
            if fits_broadcast(batch_keys)
            else entries
        )
        compared = compare_to_ledger(totals, entries, sizes=skewed_keys)
        return compared.withColumn(
            "match_status", match_status(within_tolerance(threshold))
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df), cached(aggregate_by_period(batch_df)) as batch_totals:
            write_audit = partial(
                write_table,
                undated_lines(batch_df),
                f"{folder}/undated_lines/batch={batch_label}",
            )
            run_concurrently(
                spark,
                [
                    write_audit,
                    partial(
                        add_to_table,
                        summary_table,
                        batch_label,
                        batch_totals,
                        merge_exprs,
                    ),
                ],
            )
            # Read back the totals this batch just updated. Drop null keys, which an upsert could never replace.
            totals = drop_null_keys(summary_table.read_batch(batch_label), SUMMARY_KEYS)
            report_table.replace(batch_label, build_report_rows(totals, batch_totals))

    projected_lines = lines.select(
        *BY_SYSTEM, *position_columns(lines), "date_cell", "line_date", *MEASURES
    )
    return StreamingJob(
        [for_each_batch(projected_lines, process_batch, folder, trigger)], report_table
    )


def _month_partition_id(key_column: str) -> Column:
    """Return the partition ID for a key's month suffix, which is the same as for its matching totals."""
    return hash_partition_id(F.substring_index(key_column, "_", -1))


@ready_made
def stream_reconcile_tolerance(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replay the stored lines as a stream and return the tolerance report."""
    start_job = partial(
        start_tolerance_report,
        ledger=read_entries(spark, data_dir),
        threshold=threshold,
    )
    return replay_lines(spark, data_dir, SYSTEMS, start_job, folder)


def start_correction_check(
    lines: DataFrame, changes: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingJob:
    """Start a job that reconciles each key's running total with its latest ledger correction.

    The two streams are unioned into one aggregation with one state row per key, because a stream-stream
    join would keep every line in state. A key is removed when it has no lines and its latest change is a delete.
    """
    amounts = lines.filter(F.isnotnull("line_date")).select(
        concat_key(period=format_period("line_date")).alias("concat_key"),
        *(coalesce_zero(measure).alias(measure) for measure in MEASURES),
    )
    change_records = changes.select(
        F.col("matchkey").alias("concat_key"), change_record().alias("change")
    )
    totals_by_key = (
        union_by_name([amounts, change_records])
        .groupBy("concat_key")
        .agg(
            *(F.sum(measure).alias(measure) for measure in MEASURES),
            F.max("change").alias("change"),
        )
    )
    active_change = F.when(~F.col("change.is_delete"), F.col("change"))
    totals_with_ledger = totals_by_key.withColumns(
        {
            name: active_change[name]
            for name in ["change_id", *prefix_measures("ledger")]
        }
    )
    no_lines = F.isnull("charges")
    no_ledger_entry = F.isnull("change_id")
    unmatched_status = F.when(no_lines, "Ledger_only").when(
        no_ledger_entry, "Source_only"
    )
    reconciled = with_differences(totals_with_ledger).withColumn(
        "match_status", unmatched_status.otherwise(match_status(is_exact()))
    )

    schema = f"""concat_key string, {columns_ddl(MEASURES, TOTAL)}, change_id bigint,
        {columns_ddl(prefix_measures("ledger"), AMOUNT_TYPE)}, match_status string"""
    status_table = KeyedTable(
        lines.sparkSession, f"{folder}/statuses", schema, ["concat_key"]
    )
    query = start_upsert_query(
        reconciled, status_table, folder, trigger, removed=no_lines & no_ledger_entry
    )
    return StreamingJob([query], status_table)


@ready_made
def stream_reconcile_two_feeds(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the stored corrections and lines as streams and return their reconciliation."""

    def start_job(streams, job_folder):
        lines = streams_to_lines(streams, SYSTEMS)
        return start_correction_check(lines, streams["ledger_changes"], job_folder)

    return replay(
        spark,
        data_dir,
        [*map(export_table, SYSTEMS), "ledger_changes"],
        start_job,
        folder,
    )
