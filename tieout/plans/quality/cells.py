"""Audits of unparseable cells in the loaded lines and the amounts they affect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.amounts import parse_accounting_amount, total
from tieout.functions.dates import NAMED_MONTH, format_period
from tieout.operators.line_audits import failed_cells, undated_lines
from tieout.profiles import TEXT_AMOUNT_SYSTEMS
from tieout.sinks.tables import publish
from tieout.sources.lines import read_lines


@ready_made
def date_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw date per system with its parsed value and line and file counts."""
    lines = read_lines(spark, data_dir).filter(F.isnotnull("date_cell"))
    return lines.groupBy(
        "source_system", "date_cell", F.col("line_date").alias("parsed_date")
    ).agg(
        format_period("line_date").alias("iso_period"),
        format_period("line_date", NAMED_MONTH).alias("named_period"),
        F.count("*").alias("lines"),
        F.count_distinct("file_id").alias("files"),
    )


@ready_made
def dropped_lines(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the lines excluded from the totals for having no valid date, with their amounts."""
    return publish(
        undated_lines(read_lines(spark, data_dir)), "dropped-lines", destination
    )


@ready_made
def failed_amounts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the non-numeric amount cells, such as ``$1,200``, that are excluded from the totals."""
    failed = failed_cells(read_lines(spark, data_dir, TEXT_AMOUNT_SYSTEMS))
    return publish(failed, "failed-amounts", destination)


@ready_made
def recoverable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount each total would gain if its failed cells were parsed in accounting format.

    Totals are not modified. A ledger difference of exactly this amount is explained by those cells.
    """
    failed = failed_cells(read_lines(spark, data_dir, TEXT_AMOUNT_SYSTEMS))
    return (
        failed.filter(F.isnotnull("period"))
        .withColumn("amount", parse_accounting_amount(F.col("cell_text")))
        .groupBy("source_system", "practitioner", "period", "measure")
        .agg(
            F.count("*").alias("failed_cells"),
            F.count("amount").alias("recovered_cells"),
            total("amount").alias("recovered_amount"),
        )
    )
