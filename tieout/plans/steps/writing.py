"""Job outputs for the loaded tables, each written to storage and read back."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tieout.catalog import ready_made
from tieout.config import EXACT, MONTH, POSTING_DATE, TOLERANCE, JobConfig
from tieout.functions.amounts import (
    AMOUNT_TYPE,
    DIFFERENCE_TYPE,
    MEASURES,
    TOTAL,
    columns_ddl,
    prefix_measures,
)
from tieout.operators.reconcile import build_exact_report
from tieout.plans.exports.jobs import (
    EXACT_REPORT_SCHEMA,
    SUMMARY_SCHEMA,
    conform_to_schema,
)
from tieout.plans.job import JobResult, run_job_on_tables
from tieout.plans.reconciliation.reports import read_entries
from tieout.plans.steps.mapping import CONFIGURED_SUMS, aggregate_configured
from tieout.profiles import LOADED_D_AS_DELIVERED, LOADED_SYSTEMS, THRESHOLD
from tieout.sinks.tables import publish, write_table
from tieout.sources.lines import export_table
from tieout.sources.tables import read_table
from tieout.storage import new_folder

TABLES_JOB = JobConfig(
    systems=(
        CONFIGURED_SUMS,
        LOADED_SYSTEMS["b"],
        LOADED_SYSTEMS["c"],
        LOADED_D_AS_DELIVERED,
    )
)


def _run(
    spark: SparkSession, data_dir: str, output_dir: str | None, **overrides
) -> JobResult:
    config = replace(
        TABLES_JOB, output_directory=output_dir or new_folder(spark, "job"), **overrides
    )
    tables = {
        s.name: read_table(spark, data_dir, export_table(s.name))
        for s in config.systems
    }
    return run_job_on_tables(spark, config, tables, read_entries(spark, data_dir))


@ready_made
def write_staged_summary(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write system a's summary to a staging table."""
    return publish(aggregate_configured(spark, data_dir), "staged-summary", destination)


@ready_made
def scan_staged_summary(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Stage system a's summary as CSV, read it back and build the exact-match report from it."""
    path = destination or f"{new_folder(spark, 'staged-summary')}/summary.csv"
    staged_df = write_table(aggregate_configured(spark, data_dir), path)
    return build_exact_report(staged_df, read_entries(spark, data_dir))


@ready_made
def standardize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and return the summaries of systems a to d, each built from its own config."""
    systems = (CONFIGURED_SUMS, *(LOADED_SYSTEMS[name] for name in "bcd"))
    return conform_to_schema(
        spark,
        SUMMARY_SCHEMA,
        *_run(spark, data_dir, output_dir, systems=systems).totals.values(),
    )


@ready_made
def write_combined_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the summaries as one table, with separate columns for ``Date Post``, ``Month`` and system d's amounts."""
    combined_df = _run(
        spark, data_dir, output_dir, combined_summary_path="combined"
    ).combined_summary
    if combined_df is not None:
        combined_df = combined_df.withColumnsRenamed(
            {POSTING_DATE: "date_post", MONTH: "month"}
        )
    schema = f"""{columns_ddl(["source_system", "practitioner", "date_post", "month"], "string")},
        {columns_ddl([*MEASURES, *LOADED_D_AS_DELIVERED.amount_columns], TOTAL)}, db_practice_name string"""
    return conform_to_schema(spark, schema, combined_df)


@ready_made
def union_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the exact-match reports of the reconcilable systems, which excludes system d."""
    result = _run(
        spark, data_dir, output_dir, reconcile=EXACT, combined_output_path="report"
    )
    return conform_to_schema(spark, EXACT_REPORT_SCHEMA, result.report)


@ready_made
def write_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tolerance report for the reconcilable systems as a workbook."""
    result = _run(
        spark,
        data_dir,
        output_dir,
        reconcile=TOLERANCE,
        percentage_threshold=THRESHOLD,
        combined_output_path="report.xlsx",
    )
    schema = f"""concat_key string, {columns_ddl(MEASURES, TOTAL)}, {columns_ddl(prefix_measures("ledger"), AMOUNT_TYPE)},
        memo string, {columns_ddl(prefix_measures("diff"), DIFFERENCE_TYPE)}, match_status string, comment string"""
    return conform_to_schema(spark, schema, result.report)
