"""Pipeline steps that turn monthly totals into report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.amounts import MEASURES, prefix_measures
from tieout.functions.dates import NAMED_MONTH
from tieout.functions.keys import concat_key
from tieout.operators.ordering import add_window_columns
from tieout.operators.reconcile import (
    build_exact_report,
    join_ledger,
    with_differences,
    with_percentages,
)
from tieout.operators.summarize import BY_SYSTEM, aggregate_by_period
from tieout.plans.reconciliation.reports import (
    read_entries,
    read_totals,
    reconcile_exact,
    reconcile_tolerance,
)
from tieout.profiles import SYSTEMS
from tieout.sources.lines import read_lines

_ROW_KEY = ("source_system", "concat_key")


@ready_made
def build_match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger join key for each total."""
    return read_totals(spark, data_dir).select(
        *BY_SYSTEM, "period", concat_key().alias("concat_key")
    )


@ready_made
def join_ledger_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join totals to ledger entries, dropping unmatched rows on both sides."""
    return join_ledger(
        read_totals(spark, data_dir), read_entries(spark, data_dir), "inner"
    )


@ready_made
def join_ledger_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join totals to ledger entries, with null ledger columns for unmatched totals."""
    return join_ledger(
        read_totals(spark, data_dir), read_entries(spark, data_dir), "left"
    )


@ready_made
def measure_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total minus ledger amount for each measure of each report row."""
    return with_differences(join_ledger_left(spark, data_dir)).select(
        *_ROW_KEY, *prefix_measures("diff")
    )


@ready_made
def percent_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each difference as a percentage of its total."""
    differences = with_percentages(with_differences(join_ledger_left(spark, data_dir)))
    return differences.select(
        *_ROW_KEY, *prefix_measures("diff"), *prefix_measures("pct")
    )


@ready_made
def status_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact match status with the differences that determine it."""
    return reconcile_exact(spark, data_dir).select(
        *_ROW_KEY, *prefix_measures("diff"), "match_status"
    )


@ready_made
def status_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tolerance match status with the percentages that determine it."""
    return reconcile_tolerance(spark, data_dir).select(
        *_ROW_KEY, *prefix_measures("pct"), "match_status"
    )


@ready_made
def project_exact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eleven columns of the exact report workbook."""
    return build_exact_report(
        read_totals(spark, data_dir), read_entries(spark, data_dir)
    )


@ready_made
def add_comment_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tolerance report row's status and an empty comment column for reviewers."""
    return reconcile_tolerance(spark, data_dir).select(
        *_ROW_KEY, "match_status", "comment"
    )


@ready_made
def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each total its workbook ``position``, ordered by system, practitioner and period.

    Periods sort as strings, so with named months ``April_2025`` comes before ``January_2024``.
    """
    totals = aggregate_by_period(read_lines(spark, data_dir), date_format=NAMED_MONTH)
    with_sort_key = totals.withColumn(
        "place", F.array_position(F.lit(list(SYSTEMS)), F.col("source_system"))
    )
    numbered = add_window_columns(
        with_sort_key, [], ["place", "practitioner", "period"], {"position": F.lit(1)}
    )
    return numbered.select("position", *BY_SYSTEM, "period", *MEASURES)
