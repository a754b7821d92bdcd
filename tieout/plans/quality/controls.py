"""Audit controls: control totals, footer checks and monetary unit sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.amounts import (
    MEASURES,
    TOTAL,
    amount_failed,
    sum_measures,
    coalesce_zero,
    unpivot_measures,
    prefix_measures,
    total,
)
from tieout.functions.comparison import all_of
from tieout.functions.dates import format_period
from tieout.functions.text import is_footer
from tieout.operators.joins import join_skewed
from tieout.operators.ordering import add_window_columns, row_bucket
from tieout.operators.summarize import aggregate_by_period
from tieout.sources.lines import LINE_KEY, read_lines
from tieout.storage import materialize


class ControlTotalError(ValueError):
    """Raised when a summary does not equal the sum of its dated source lines."""


def validate_control_totals(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """Break down the input amounts into kept and dropped totals per system and measure.

    Raises ``ControlTotalError`` if the kept amount differs from the sum of ``summary``.
    """
    is_undated = F.isnull("line_date")
    subtotals = lines.groupBy("source_system", is_undated.alias("undated")).agg(
        F.count("*").alias("lines"),
        *sum_measures(),
        *(F.count(m).alias(f"read_{m}") for m in MEASURES),
        *(F.count_if(amount_failed(m)).alias(f"failed_{m}") for m in MEASURES),
    )
    by_measure = unpivot_measures(
        lambda m: {
            "amount": F.col(m),
            "read": F.col(f"read_{m}"),
            "failed": F.col(f"failed_{m}"),
        }
    )
    is_dropped = F.col("undated")
    line_count = F.col("lines")
    amount = F.col("amount")
    controls = (
        subtotals.select("source_system", "undated", "lines", by_measure)
        .groupBy("source_system", "measure")
        .agg(
            F.sum(line_count).alias("lines"),
            total(F.when(is_dropped, line_count)).alias("dropped_lines"),
            F.sum(line_count - F.col("read") - F.col("failed")).alias("blank_cells"),
            F.sum("failed").alias("failed_cells"),
            F.sum(amount).cast(TOTAL).alias("input_amount"),
            total(F.when(~is_dropped, amount)).cast(TOTAL).alias("kept_amount"),
            total(F.when(is_dropped, amount)).cast(TOTAL).alias("dropped_amount"),
        )
    )
    system_totals = summary.groupBy("source_system").agg(*sum_measures())
    summarized = system_totals.select(
        "source_system", unpivot_measures(lambda m: {"summarized": F.col(m)})
    )
    comparison = materialize(
        controls.join(summarized, ["source_system", "measure"], "full"), "controls"
    )
    if mismatch := comparison.filter(
        coalesce_zero("kept_amount") != coalesce_zero("summarized")
    ).first():
        raise ControlTotalError(
            f"system {mismatch.source_system} kept {mismatch.measure} of {mismatch.kept_amount}, "
            f"but its summary holds {mismatch.summarized}"
        )
    return comparison.drop("summarized")


@ready_made
def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that the input amounts equal the monthly totals plus the dropped amounts."""
    lines = read_lines(spark, data_dir)
    return validate_control_totals(lines, aggregate_by_period(lines))


@ready_made
def footer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ``Total`` footer with the sum of its file's dated lines to detect truncation or misparsing."""
    file_key = ["source_system", "file_id"]
    footer_cols = (F.col(m).alias(f"footer_{m}") for m in MEASURES)
    is_footer_row = F.isnull("line_date") & is_footer(F.col("date_cell"))
    footer = F.when(
        is_footer_row, F.struct("row_no", "practitioner", *footer_cols)
    ).alias("footer")
    # Aggregate in a single pass: one row per footer and one for the remaining lines of each file.
    grouped = read_lines(spark, data_dir).groupBy(*file_key, footer)
    grouped = materialize(
        grouped.agg(*sum_measures(F.isnotnull("line_date"))), "file-totals"
    )
    line_totals = grouped.filter(F.isnull("footer")).select(*file_key, *MEASURES)
    footers = grouped.filter(F.isnotnull("footer")).select(*file_key, "footer.*")
    comparison = join_skewed(line_totals, footers, file_key, keep="many").withColumns(
        {measure: coalesce_zero(measure) for measure in MEASURES}
    )
    totals_match = all_of(F.coalesce(f"footer_{m}", m) == F.col(m) for m in MEASURES)
    return comparison.select(
        *LINE_KEY,
        "practitioner",
        *prefix_measures("footer"),
        *MEASURES,
        totals_match.alias("agrees"),
    )


def monetary_unit_sample(lines: DataFrame, interval: int, start: int) -> DataFrame:
    """Sample the lines containing the ``start``-th monetary unit and every ``interval``-th after it.

    Dated lines are ordered by ``file_id`` and ``row_no`` and weighted by absolute charges. The
    running total is first computed per row bucket, and then per line only within the buckets
    that contain a sampling point.
    """
    if not 0 < start <= interval:
        raise ValueError("the first sampling point must lie within the first interval")

    def count_sampling_points(range_end: Column) -> Column:
        bounds = (
            bound + (interval - start)
            for bound in (range_end, range_end - F.col("size"))
        )
        upper, lower = (
            F.call_function("div", bound, F.lit(interval)) for bound in bounds
        )
        return upper - lower

    bucket_key = ["file_id", "stretch"]
    charged_lines = lines.filter(
        F.isnotnull("line_date") & (F.col("charges") != 0)
    ).withColumns({"stretch": row_bucket("row_no"), "size": F.abs("charges")})
    bucket_totals = charged_lines.groupBy(*bucket_key).agg(F.sum("size").alias("size"))
    running_total = F.col("through").cast(TOTAL)
    sampled_buckets = (
        add_window_columns(
            bucket_totals, [], bucket_key, sums={"through": F.col("size")}
        )
        .filter(count_sampling_points(running_total) > 0)
        .select(*bucket_key, (running_total - F.col("size")).alias("before"))
    )
    running_in_bucket = (
        F.sum("size")
        .over(Window.partitionBy(*bucket_key).orderBy("row_no"))
        .cast(TOTAL)
    )
    return (
        charged_lines.join(sampled_buckets, bucket_key)
        .withColumn("running_amount", (F.col("before") + running_in_bucket).cast(TOTAL))
        .withColumn("hits", count_sampling_points(F.col("running_amount")))
        .filter(F.col("hits") > 0)
        .withColumn("period", format_period("line_date"))
        .select(
            "file_id",
            "row_no",
            "practitioner",
            "period",
            "charges",
            "running_amount",
            "hits",
        )
    )


@ready_made
def audit_sample_lines(
    spark: SparkSession, data_dir: str, interval: int = 25_000, start: int = 12_500
) -> DataFrame:
    """Return a deterministic sample of system a's lines, weighted by absolute charges."""
    return monetary_unit_sample(read_lines(spark, data_dir, ["a"]), interval, start)
