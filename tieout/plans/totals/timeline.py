"""Time-series analyses: running totals, balances, gaps, outliers and restatements.

All window functions run on pre-aggregated totals, so a window partition has at most one row per day or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.amounts import (
    DIFFERENCE_TYPE,
    MEASURES,
    TOTAL,
    SCALE_FACTOR,
    sum_measures,
)
from tieout.functions.dates import clean_month_text, format_period, month_index
from tieout.operators.dating import parse_date_column
from tieout.operators.summarize import BY_PRACTITIONER, BY_SYSTEM, aggregate_by_period
from tieout.plans.totals.summaries import DAY
from tieout.profiles import DAILY_SYSTEMS, MONTHLY_SYSTEMS
from tieout.sources.lines import read_lines

# Scale factor and outlier threshold for the modified z-score (Iglewicz and Hoaglin, 1993).
_SCORE_SCALE = 0.6745
_SCORE_LIMIT = 3.5


@ready_made
def month_to_date_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each practitioner's month-to-date totals for every day that has lines."""
    daily_df = aggregate_by_period(
        read_lines(spark, data_dir, DAILY_SYSTEMS), date_format=DAY
    )
    month_window = Window.partitionBy(
        *BY_SYSTEM, F.trunc("period_start", "month")
    ).orderBy("period_start")
    return daily_df.select(
        *BY_SYSTEM,
        F.col("period_start").alias("line_date"),
        "lines",
        *(F.sum(m).over(month_window).cast(TOTAL).alias(f"mtd_{m}") for m in MEASURES),
    )


@ready_made
def receivable_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each practitioner's receivable balance forward by month: charges less payments and adjustments."""
    totals_df = aggregate_by_period(read_lines(spark, data_dir), BY_PRACTITIONER)
    net_change = F.col("charges") - F.col("payments") - F.col("adjustments")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy("practitioner").orderBy("period_start")
    )
    return totals_df.withColumn(
        "closing", closing_balance.cast(DIFFERENCE_TYPE)
    ).select(
        "practitioner",
        "period",
        (F.col("closing") - net_change).cast(DIFFERENCE_TYPE).alias("opening"),
        *MEASURES,
        "closing",
    )


@ready_made
def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of one or more months with no lines between each practitioner's active months."""
    active_months_df = aggregate_by_period(
        read_lines(spark, data_dir), BY_PRACTITIONER, aggregates=[]
    )
    practitioner_window = Window.partitionBy("practitioner").orderBy("period_start")
    gaps_df = active_months_df.withColumn(
        "resumed", F.lead("period_start").over(practitioner_window)
    ).select(
        "practitioner",
        format_period(F.add_months("period_start", 1)).alias("first_missing"),
        format_period(F.add_months("resumed", -1)).alias("last_missing"),
        (month_index("resumed") - month_index("period_start") - 1).alias("months"),
    )
    return gaps_df.filter(F.col("months") > 0)


@ready_made
def unusual_months(
    spark: SparkSession, data_dir: str, least_months: int = 6
) -> DataFrame:
    """Find outlier months whose charges are far from the practitioner's median, e.g. after a duplicate export.

    Scores use the median absolute deviation (MAD), so outliers do not mask each other.
    """
    window = Window.partitionBy(*BY_SYSTEM)
    deviation = F.col("level") - F.col("median")
    scored_df = (
        aggregate_by_period(read_lines(spark, data_dir))
        .withColumn("level", (F.col("charges") * SCALE_FACTOR).cast("double"))
        .withColumns(
            {"median": F.median("level").over(window), "n": F.count("*").over(window)}
        )
        .withColumn("mad", F.median(F.abs(deviation)).over(window))
        .withColumn("score", F.try_divide(_SCORE_SCALE * deviation, "mad"))
    )
    return scored_df.filter(
        (F.col("n") >= least_months) & (F.abs("score") > _SCORE_LIMIT)
    ).select(
        *BY_SYSTEM,
        "period",
        "charges",
        (F.col("median") / SCALE_FACTOR).alias("median_charges"),
        (F.col("mad") / SCALE_FACTOR).alias("mad"),
        "score",
    )


@ready_made
def posting_month_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum system a's amounts for lines whose accounting month differs from their posting month."""
    lines_df = read_lines(spark, data_dir, ["a"], keep=["month_text"])
    months_df = parse_date_column(
        lines_df, "booked_on", clean_month_text(F.col("month_text"))
    ).withColumns(
        {
            "posted": F.trunc("line_date", "month"),
            "accounting": F.trunc("booked_on", "month"),
        }
    )
    shifted_df = months_df.filter(F.col("posted") != F.col("accounting"))
    period_cols = (
        format_period(month).alias(f"{month}_period")
        for month in ("posted", "accounting")
    )
    return (
        shifted_df.groupBy("practitioner", "posted", "accounting")
        .agg(*period_cols, F.count("*").alias("lines"), *sum_measures())
        .drop("posted", "accounting")
    )


@ready_made
def latest_export_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly systems' totals from each month's latest export, which supersedes earlier ones."""
    file_totals_df = aggregate_by_period(
        read_lines(spark, data_dir, MONTHLY_SYSTEMS),
        by=[*BY_SYSTEM, "file_id"],
        aggregates=[F.max("received_at").alias("received_at"), *sum_measures()],
    )
    latest_export = F.max(F.struct("received_at", "file_id", *MEASURES))
    return file_totals_df.groupBy(*BY_SYSTEM, "period").agg(
        *(latest_export[name].alias(name) for name in ("file_id", *MEASURES)),
        (F.count("*") - 1).alias("superseded_files"),
        (F.sum("charges").cast(TOTAL) - latest_export["charges"])
        .cast(TOTAL)
        .alias("superseded_charges"),
    )
