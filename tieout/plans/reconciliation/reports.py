"""Reconciliation reports: exact, tolerance, strict, cross-system and year-to-date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.amounts import (
    DIFFERENCE_TYPE,
    MEASURES,
    TOTAL,
    coalesce_zero,
    prefix_measures,
)
from tieout.functions.comparison import (
    MISMATCH,
    all_of,
    any_of,
    booking_status,
    is_exact,
    match_status,
)
from tieout.functions.keys import concat_key
from tieout.operators.reconcile import (
    compare_to_ledger,
    build_exact_report,
    build_tolerance_report,
)
from tieout.operators.summarize import BY_PRACTITIONER, BY_SYSTEM, aggregate_by_period
from tieout.profiles import THRESHOLD
from tieout.sources.lines import read_lines
from tieout.sources.tables import read_table


def read_totals(
    spark: SparkSession, data_dir: str, group_cols: Sequence[str] = BY_SYSTEM
) -> DataFrame:
    """Return the monthly totals of all loaded lines: ``group_cols``, ``period`` and the measures."""
    return aggregate_by_period(read_lines(spark, data_dir), group_cols).select(
        *group_cols, "period", *MEASURES
    )


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger entries that the loaded lines are reconciled against."""
    return read_table(spark, data_dir, "ledger_entries")


@ready_made
def reconcile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each monthly total that has a ledger entry matches it exactly."""
    totals = read_totals(spark, data_dir)
    ledger = read_entries(spark, data_dir)
    return build_exact_report(totals, ledger, keep=["source_system"])


@ready_made
def reconcile_tolerance(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Reconcile every monthly total, flagging differences over ``threshold`` percent as ``Mismatch``."""
    return build_tolerance_report(
        read_totals(spark, data_dir), read_entries(spark, data_dir), threshold
    )


@ready_made
def reconcile_strict(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Build the strict tolerance report. ``false_match`` says why the default rule would accept a mismatch."""
    totals = read_totals(spark, data_dir)
    ledger = read_entries(spark, data_dir)
    report = build_tolerance_report(totals, ledger, threshold, strict=True)
    passes_default_rule = all_of(
        F.isnull(f"pct_{m}") | (F.col(m) < 0) | (F.col(f"pct_{m}") <= threshold)
        for m in MEASURES
    )
    reason = (
        F.when(F.isnull("matchkey"), "no_entry")
        .when(any_of(map(F.isnull, prefix_measures("pct"))), "null_amount")
        .otherwise("negative_total")
    )
    false_match = F.when(
        (F.col("match_status") == MISMATCH) & passes_default_rule, reason
    )
    return report.withColumn("false_match", false_match).drop(
        "concat_key", "memo", "comment"
    )


@ready_made
def reconcile_across_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile months billed through multiple systems as one total, since match keys omit the system."""
    combined = (
        read_totals(spark, data_dir)
        .groupBy("practitioner", "period")
        .agg(
            F.array_join(F.sort_array(F.collect_list("source_system")), ",").alias(
                "systems"
            ),
            *(F.sum(measure).cast(TOTAL).alias(measure) for measure in MEASURES),
            F.count("*").alias("count"),
        )
    )
    multi_system = combined.filter(F.col("count") > 1).drop("count")
    report = compare_to_ledger(multi_system, read_entries(spark, data_dir))
    status = booking_status(is_exact()).alias("match_status")
    return report.select(
        *multi_system.columns,
        *prefix_measures("ledger"),
        *prefix_measures("diff"),
        status,
    )


@ready_made
def reconcile_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date differences so that timing differences within a year cancel out."""
    ledger_by_key = read_entries(spark, data_dir).groupBy("matchkey")
    ledger_by_key = ledger_by_key.agg(
        *(F.sum(name).alias(name) for name in prefix_measures("ledger"))
    )
    totals = read_totals(spark, data_dir, BY_PRACTITIONER)
    monthly_diffs = totals.join(
        ledger_by_key, concat_key() == F.col("matchkey"), "left"
    ).select(
        "practitioner",
        "period",
        *(
            (F.col(m) - coalesce_zero(f"ledger_{m}")).alias(f"diff_{m}")
            for m in MEASURES
        ),
    )
    ytd_window = Window.partitionBy(
        "practitioner", F.substring_index("period", "-", 1)
    ).orderBy("period")
    ytd_cols = {
        f"ytd_{name}": F.sum(name).over(ytd_window).cast(DIFFERENCE_TYPE)
        for name in prefix_measures("diff")
    }
    is_reconciled = all_of(F.col(name) == 0 for name in ytd_cols)
    return monthly_diffs.withColumns(ytd_cols).withColumn(
        "match_status", match_status(is_reconciled)
    )
