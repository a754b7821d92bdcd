"""Audit export headers for column mappings, missing columns, unmapped columns and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.amounts import TOTAL, parse_amount, total
from tieout.functions.dates import clean_month_text, parse_date
from tieout.functions.text import is_filled
from tieout.operators.file_audits import found_headers, missing_columns, role_of_header
from tieout.operators.ordering import add_window_columns
from tieout.plans.exports.files import read_stored_exports
from tieout.profiles import FILE_SYSTEMS
from tieout.sources.sheets import read_sheets, readable_files
from tieout.storage import materialize


@ready_made
def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw and normalized headers of every readable export, with their mapped roles."""
    sheets = read_sheets(read_stored_exports(spark, data_dir), wanted=())
    return found_headers(sheets, FILE_SYSTEMS.values())


@ready_made
def missing_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mapped columns missing from each readable export, with the number of affected lines."""
    sheets = read_sheets(read_stored_exports(spark, data_dir), wanted=())
    return missing_columns(sheets, FILE_SYSTEMS.values())


@ready_made
def unmapped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile unmapped columns to detect monetary amounts under unrecognized headers."""
    unmapped = (
        read_sheets(read_stored_exports(spark, data_dir))
        .select("*", F.posexplode("headers").alias("at", "header"))
        .filter(F.isnotnull("header") & role_of_header(FILE_SYSTEMS.values()).isNull())
    )
    cells = unmapped.select(
        "*", F.posexplode_outer("lines").alias("line_at", "line")
    ).withColumn("cell", F.get("line.cells", "at"))
    cell = F.col("cell")
    parsed_cells = cells.withColumns(
        {"date": parse_date(clean_month_text(cell)), "amount": parse_amount(cell)}
    )
    is_file_start = (F.col("block_no") == 0) & (F.coalesce("line_at", F.lit(0)) == 0)
    practitioner_stats = parsed_cells.groupBy(
        "source_system", "header", "practitioner"
    ).agg(
        F.count_if(is_file_start).alias("files"),
        F.count_if(is_filled(cell)).alias("filled_cells"),
        F.count("date").alias("date_cells"),
        F.count("amount").alias("amount_cells"),
        F.sum("amount").alias("amount_sum"),
    )
    return practitioner_stats.groupBy("source_system", "header").agg(
        F.sum("files").alias("files"),
        F.count("*").alias("practitioners"),
        *(
            F.sum(name).alias(name)
            for name in ("filled_cells", "date_cells", "amount_cells")
        ),
        total("amount_sum").cast(TOTAL).alias("amount_sum"),
    )


@ready_made
def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headers added, removed or reordered since the previous export in the same folder."""
    partition_cols = ["source_system", "practitioner"]
    order_cols = ["modified_at", "file_path"]
    files = readable_files(read_sheets(read_stored_exports(spark, data_dir), wanted=()))
    layouts = materialize(
        files.select(
            *partition_cols, *order_cols, F.array_compact("headers").alias("layout")
        ),
        "layouts",
    )
    with_previous = add_window_columns(
        layouts,
        partition_cols,
        order_cols,
        previous={"last": F.struct("file_path", "layout")},
    )
    current = F.col("layout")
    previous = F.col("last.layout")
    return with_previous.filter(current != previous).select(
        "file_path",
        *partition_cols,
        F.col("last.file_path").alias("previous_path"),
        F.array_join(F.sort_array(F.array_except(current, previous)), "|").alias(
            "added"
        ),
        F.array_join(F.sort_array(F.array_except(previous, current)), "|").alias(
            "removed"
        ),
        (
            F.array_intersect(current, previous) != F.array_intersect(previous, current)
        ).alias("reordered"),
    )
