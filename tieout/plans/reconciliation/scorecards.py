"""Reconciliation summary metrics: coverage, match rates, threshold sweeps and top discrepancies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.config import validate_threshold
from tieout.functions.amounts import (
    DIFFERENCE_TYPE,
    MEASURES,
    TOTAL,
    coalesce_zero,
    unpivot_measures,
    prefix_measures,
    total,
)
from tieout.functions.comparison import (
    all_of,
    measure_within_tolerance,
    is_exact,
    within_tolerance,
)
from tieout.functions.dates import month_index
from tieout.functions.keys import concat_key, parse_match_key
from tieout.operators.reconcile import compare_to_ledger
from tieout.operators.standardize import union_by_name
from tieout.plans.reconciliation.reports import read_entries, read_totals
from tieout.profiles import THRESHOLD


def _compared(spark: SparkSession, data_dir: str, how: str = "left") -> DataFrame:
    return compare_to_ledger(
        read_totals(spark, data_dir), read_entries(spark, data_dir), how
    )


@ready_made
def ledger_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each key as source-only, ledger-only or both. Other reports omit ledger-only keys."""
    totals = read_totals(spark, data_dir).select(
        concat_key().alias("concat_key"), "charges"
    )
    entries = (
        read_entries(spark, data_dir)
        .filter(F.isnotnull("matchkey"))
        .select(
            F.col("matchkey").alias("concat_key"),
            coalesce_zero("ledger_charges").alias("ledger_charges"),
        )
    )
    system_count = F.count("charges")
    entry_count = F.count("ledger_charges")
    coverage = (
        F.when(entry_count == 0, "source_only")
        .when(system_count == 0, "ledger_only")
        .otherwise("both")
    )
    return (
        union_by_name([totals, entries])
        .groupBy("concat_key")
        .agg(
            system_count.alias("systems"),
            entry_count.alias("entries"),
            coverage.alias("coverage"),
            F.sum("charges").cast(TOTAL).alias("charges"),
            F.sum("ledger_charges").alias("ledger_charges"),
        )
    )


@ready_made
def ledger_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a reconciliation bridge from exported to booked amounts per month and measure.

    ``exported`` - ``not_booked`` + ``repeated_keys`` + ``differences`` + ``not_exported`` equals
    ``booked``. ``repeated_keys`` and ``differences`` are booked minus exported for keys with
    multiple entries and one entry, respectively. Keys with no month get the period ``unknown``.
    """
    totals = read_totals(spark, data_dir).withColumn("matchkey", concat_key())
    entries = read_entries(spark, data_dir).withColumn("is_entry", F.lit(True))
    key_totals = (
        union_by_name([totals, entries])
        .groupBy("matchkey")
        .agg(
            F.max("period").alias("period"),
            F.count("is_entry").alias("entries"),
            *(
                total(name).cast(TOTAL).alias(name)
                for name in (*MEASURES, *prefix_measures("ledger"))
            ),
        )
    )
    month = F.coalesce(
        "period", parse_match_key(F.col("matchkey"))["period"], F.lit("unknown")
    )
    by_measure = unpivot_measures(
        lambda m: {"exported": F.col(m), "booked": F.col(f"ledger_{m}")}
    )
    exported = F.col("exported")
    booked = F.col("booked")
    entry_count = F.col("entries")
    has_lines = F.isnotnull("period")
    bridge_cols = {
        "exported": exported,
        "not_booked": F.when(entry_count == 0, exported),
        "repeated_keys": F.when(has_lines & (entry_count > 1), booked - exported),
        "differences": F.when(has_lines & (entry_count == 1), booked - exported),
        "not_exported": F.when(~has_lines, booked),
        "booked": booked,
    }
    return (
        key_totals.select("matchkey", "period", "entries", by_measure)
        .groupBy(month.alias("period"), "measure")
        .agg(
            *(
                total(amount).cast(DIFFERENCE_TYPE).alias(name)
                for name, amount in bridge_cols.items()
            )
        )
    )


@ready_made
def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (0, 1, 5, 10, 25, 50, 100),
) -> DataFrame:
    """Count matches per system at each candidate threshold, under the default and strict rules."""
    for threshold in thresholds:
        validate_threshold(threshold)
    threshold_col = F.col("threshold")
    return (
        _compared(spark, data_dir)
        .withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .groupBy("source_system", "threshold")
        .agg(
            F.count("*").alias("report_rows"),
            F.count_if(within_tolerance(threshold_col)).alias("matches"),
            F.count_if(
                all_of(measure_within_tolerance(m, threshold_col) for m in MEASURES)
            ).alias("strict_matches"),
        )
    )


@ready_made
def match_rate_rollup(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute match rates by system and month, labeling subtotals and the grand total ``ALL``."""
    validate_threshold(threshold)
    row_count = F.count("*")
    match_count = F.count_if(within_tolerance(threshold))
    return (
        _compared(spark, data_dir)
        .cube("source_system", "period")
        .agg(
            row_count.alias("report_rows"),
            F.count_if(F.isnull("matchkey")).alias("no_entry"),
            F.count_if(is_exact()).alias("exact_matches"),
            match_count.alias("matches"),
            (match_count / row_count).alias("match_rate"),
            total(F.abs("diff_charges")).cast(DIFFERENCE_TYPE).alias("charges_gap"),
        )
        .fillna("ALL", ["source_system", "period"])
    )


@ready_made
def top_discrepancies(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the largest absolute differences in each month for review.

    Spark applies the rank limit within each task first, so a full month is never shuffled to one task.
    """
    abs_diff = sum(coalesce_zero(F.abs(name)) for name in prefix_measures("diff"))
    discrepancies = (
        _compared(spark, data_dir, "inner")
        .groupBy("period", "source_system", "practitioner")
        .agg(F.max(abs_diff).cast(DIFFERENCE_TYPE).alias("gap"))
    )
    rank_window = Window.partitionBy("period").orderBy(
        F.desc("gap"), "source_system", "practitioner"
    )
    return (
        discrepancies.filter(F.col("gap") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("period", "place", "source_system", "practitioner", "gap")
    )


@ready_made
def mismatch_streaks(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Find runs of two or more consecutive months in which a practitioner was out of tolerance."""
    validate_threshold(threshold)
    mismatches = _compared(spark, data_dir, "inner").filter(
        ~within_tolerance(threshold)
    )
    # Gaps and islands: month index minus row number is constant across consecutive months.
    row_num = F.row_number().over(Window.partitionBy("practitioner").orderBy("period"))
    streaks = (
        mismatches.select("practitioner", "period")
        .distinct()
        .withColumn("streak", month_index(F.to_date("period")) - row_num)
        .groupBy("practitioner", "streak")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count("*").cast("int").alias("months"),
        )
    )
    return streaks.filter(F.col("months") > 1).drop("streak")
