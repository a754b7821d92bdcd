"""End-to-end jobs over the export files. Each calls ``run_job`` with a different config."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.catalog import ready_made
from tieout.config import EXACT, POSTING_DATE, TOLERANCE, JobConfig
from tieout.functions.amounts import (
    AMOUNT_TYPE,
    DIFFERENCE_TYPE,
    MEASURES,
    TOTAL,
    columns_ddl,
    prefix_measures,
)
from tieout.functions.comparison import any_of
from tieout.functions.dates import ISO_MONTH, NAMED_MONTH
from tieout.operators.standardize import union_by_name
from tieout.plans.job import JobResult, run_job
from tieout.profiles import (
    A_BY_MONTH,
    A_BY_POSTING_DATE,
    D_AS_DELIVERED,
    FILE_SYSTEMS,
    SUM_MEASURES,
    THRESHOLD,
)
from tieout.sources.export_tree import filter_modified_before
from tieout.sources.tables import read_table
from tieout.storage import materialize, new_folder

# Periods are formatted as January_2025, except for system c, which keeps its source month text.
_NAMED_MONTH_SYSTEMS = (
    replace(A_BY_POSTING_DATE, date_format=NAMED_MONTH),
    replace(FILE_SYSTEMS["b"], date_format=NAMED_MONTH),
    replace(FILE_SYSTEMS["c"], date_format=None),
)
_D_NAMED_MONTHS = replace(D_AS_DELIVERED, date_format=NAMED_MONTH)

STANDARDIZE_JOB = JobConfig(
    systems=(
        *_NAMED_MONTH_SYSTEMS,
        replace(_D_NAMED_MONTHS, columns=FILE_SYSTEMS["d"].columns),
    ),
    audit_folder="audit",
)
DETAIL_JOB = JobConfig(
    systems=[replace(system, default_sum=False) for system in _NAMED_MONTH_SYSTEMS],
    audit_folder="audit",
)
EXACT_JOB = JobConfig(
    systems=(*_NAMED_MONTH_SYSTEMS, _D_NAMED_MONTHS),
    reconcile=EXACT,
    combined_output_path="report.parquet",
    audit_folder="audit",
)

# Periods are formatted as 2025-01, and system a uses its accounting month as the date.
COMBINED_SUMMARY_JOB = JobConfig(
    systems=(A_BY_MONTH, FILE_SYSTEMS["b"], FILE_SYSTEMS["c"], D_AS_DELIVERED),
    combined_summary_path="combined_summary.parquet",
    audit_folder="audit",
)
TOLERANCE_JOB = replace(
    COMBINED_SUMMARY_JOB,
    reconcile=TOLERANCE,
    percentage_threshold=THRESHOLD,
    combined_output_path="report.parquet",
)

# A system with custom column names, defined in the same structure as a JSON config.
ADDED_SYSTEM_JOB = JobConfig.from_dict(
    {
        "systems": {
            "e": {
                "columns": {
                    "PostingDate": POSTING_DATE,
                    "Charges": "Billed",
                    "Amount1": "Paid",
                    "Amount": "Written Off",
                    "PracticeName": "Practice Name",
                },
                "add_columns": {"Practitioner Name": "folder_name"},
                "date_format": ISO_MONTH,
                "aggregate_functions": {
                    "Billed": "sum",
                    "Paid": "sum",
                    "Written Off": "sum",
                },
                "measure_columns": dict(
                    zip(MEASURES, ("Billed", "Paid", "Written Off"))
                ),
                "staging_folder": "staging/e",
                "output_filename": "summary.parquet",
            }
        },
        "reconcile": TOLERANCE,
        "percentage_threshold": THRESHOLD,
        "require_measures": False,
        "combined_output_path": "reports/system_e.parquet",
        "audit_folder": "audit",
    }
)

# System f is configured but has no exports yet.
STATUS_JOB = JobConfig(
    systems=(
        A_BY_POSTING_DATE,
        FILE_SYSTEMS["b"],
        FILE_SYSTEMS["c"],
        D_AS_DELIVERED,
        replace(FILE_SYSTEMS["e"], aggregate_functions=SUM_MEASURES),
        replace(FILE_SYSTEMS["b"], name="f", staging_folder="staging/f"),
    ),
    count_dated_lines=True,
    audit_folder="audit",
)
ALL_SYSTEMS_JOB = JobConfig(
    systems=[
        replace(system, aggregate_functions=SUM_MEASURES)
        for system in FILE_SYSTEMS.values()
    ],
    audit_folder="audit",
)

_KEYS_DDL = "source_system string, practitioner string, period string"
_TOTALS_DDL = columns_ddl(MEASURES, TOTAL)
_LEDGER_AMOUNTS_DDL = columns_ddl(prefix_measures("ledger"), AMOUNT_TYPE)
_DIFFERENCES_DDL = columns_ddl(prefix_measures("diff"), DIFFERENCE_TYPE)

SUMMARY_SCHEMA = f"{_KEYS_DDL}, {_TOTALS_DDL}, db_practice_name string"
EXACT_REPORT_SCHEMA = f"""source_system string, concat_key string, charges {TOTAL}, payments {TOTAL},
    ledger_charges {AMOUNT_TYPE}, ledger_payments {AMOUNT_TYPE},
    adjustments {TOTAL}, ledger_adjustments {AMOUNT_TYPE}, {_DIFFERENCES_DDL}, match_status string"""


def _run_export_job(
    spark: SparkSession,
    data_dir: str,
    job_config: JobConfig,
    output_dir: str | None,
    ledger: str | None = None,
) -> JobResult:
    """Run a job over the stored export files and the ledger workbooks in the folder ``ledger``."""
    config = replace(
        job_config, output_directory=output_dir or new_folder(spark, "job")
    )
    workbooks = None
    if ledger:
        workbooks = read_table(spark, data_dir, "ledger_files")
        workbooks = workbooks.filter(F.col("file_path").startswith(f"{ledger}/"))
    return run_job(
        spark, config, read_table(spark, data_dir, "export_files"), workbooks
    )


def conform_to_schema(
    spark: SparkSession, schema: str, *outputs: DataFrame | None
) -> DataFrame:
    """Union a run's available outputs and cast them to ``schema``, filling missing columns with nulls."""
    dfs = [output for output in outputs if output is not None]
    combined = union_by_name(dfs) if dfs else spark.range(0)
    existing_cols = set(combined.columns)
    return combined.select(
        *(
            (F.col(f.name) if f.name in existing_cols else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in StructType.fromDDL(schema)
        )
    )


@ready_made
def standardize_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage a summary by practitioner and month for each of systems a to d, and return their union."""
    result = _run_export_job(spark, data_dir, STANDARDIZE_JOB, output_dir)
    return conform_to_schema(spark, SUMMARY_SCHEMA, *result.totals.values()).filter(
        F.isnotnull("period")
    )


@ready_made
def standardize_exports_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage system a aggregated by its configured reducers, and systems b and c at line level."""
    return conform_to_schema(
        spark,
        SUMMARY_SCHEMA,
        *_run_export_job(spark, data_dir, DETAIL_JOB, output_dir).totals.values(),
    )


@ready_made
def reconcile_exports_exact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the summaries, reconcile them exactly against the named-month ledger, and write the report."""
    return conform_to_schema(
        spark,
        EXACT_REPORT_SCHEMA,
        _run_export_job(spark, data_dir, EXACT_JOB, output_dir, "named").report,
    )


@ready_made
def reconcile_exports_tolerance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and combine the summaries, and flag totals that differ from the ledger by over 25 percent."""
    schema = f"""{_KEYS_DDL}, {_TOTALS_DDL}, concat_key string, matchkey string, {_LEDGER_AMOUNTS_DDL}, memo string,
        {_DIFFERENCES_DDL}, {columns_ddl(prefix_measures("pct"), "double")}, match_status string, comment string"""
    return conform_to_schema(
        spark,
        schema,
        _run_export_job(spark, data_dir, TOLERANCE_JOB, output_dir, "iso").report,
    )


@ready_made
def combined_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the summaries of systems a to d as one table, preserving system d's amount column names."""
    combined = _run_export_job(
        spark, data_dir, COMBINED_SUMMARY_JOB, output_dir
    ).combined_summary
    if combined is not None:
        combined = combined.withColumnRenamed("Month", "period").filter(
            F.isnotnull("period")
        )
    system_d_amounts_ddl = columns_ddl(D_AS_DELIVERED.amount_columns, TOTAL)
    return conform_to_schema(
        spark, f"{SUMMARY_SCHEMA}, {system_d_amounts_ddl}", combined
    )


@ready_made
def reconcile_added_system(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Onboard system e through configuration alone and reconcile it with a 25 percent tolerance."""
    schema = f"""practitioner string, period string, {_TOTALS_DDL}, matchkey string, {_LEDGER_AMOUNTS_DDL},
        {_DIFFERENCES_DDL}, match_status string"""
    return conform_to_schema(
        spark,
        schema,
        _run_export_job(spark, data_dir, ADDED_SYSTEM_JOB, output_dir, "iso").report,
    )


@ready_made
def system_run_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run six configured systems and report what was read for each and whether it can be reconciled."""
    return _run_export_job(spark, data_dir, STATUS_JOB, output_dir).audits["status"]


@ready_made
def rerun_after_late_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: str = "2025-04-01",
) -> DataFrame:
    """Run as of ``first_run``, rerun over all files, and label each total as added, restated or same."""
    config = replace(
        ALL_SYSTEMS_JOB, output_directory=output_dir or new_folder(spark, "job")
    )
    files = read_table(spark, data_dir, "export_files")

    def stage_totals(input_files: DataFrame) -> DataFrame:
        result = run_job(spark, config, input_files)
        return conform_to_schema(
            spark, f"{_KEYS_DDL}, {_TOTALS_DDL}", *result.totals.values()
        )

    join_keys = ["source_system", "practitioner", "period"]
    # Materialize the first run's summaries before the second run overwrites them.
    previous_totals = materialize(
        stage_totals(filter_modified_before(files, first_run)), "earlier-totals"
    )
    joined = stage_totals(files).join(
        previous_totals.toDF(*join_keys, *prefix_measures("earlier")), join_keys, "left"
    )
    is_restated = any_of(
        F.col(measure) != F.col(f"earlier_{measure}") for measure in MEASURES
    )
    change_type = F.when(F.isnull("earlier_charges"), "added").when(
        is_restated, "restated"
    )
    return joined.withColumn("change", change_type.otherwise("same"))
