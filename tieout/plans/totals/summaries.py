"""Standardize the loaded lines to a common schema and summarize them under different configs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.config import MONTH, SystemConfig
from tieout.functions.amounts import MEASURES, TOTAL
from tieout.functions.dates import NAMED_MONTH, format_period
from tieout.functions.keys import concat_key
from tieout.operators.standardize import (
    apply_filters,
    label_period,
    map_columns,
    to_source_rows,
    standardize,
)
from tieout.operators.summarize import BY_SYSTEM, aggregate_by_period, summarize
from tieout.profiles import DAILY_SYSTEMS, LOADED_D_AS_DELIVERED, LOADED_SYSTEMS
from tieout.sinks.tables import publish
from tieout.sources.lines import export_table, read_lines
from tieout.sources.tables import read_table

DAY = "%Y-%m-%d"

BASIC_REDUCERS = replace(
    LOADED_SYSTEMS["a"],
    aggregate_functions={
        "charges": "size count nunique sum min max mean first last any all".split()
    },
)
DISTRIBUTION_REDUCERS = replace(
    LOADED_SYSTEMS["a"],
    aggregate_functions={"payments": "count median var std sem skew prod".split()},
)


def read_source_rows(
    spark: SparkSession, data_dir: str, system: SystemConfig
) -> DataFrame:
    """Read the source rows from a system's table of loaded sheets."""
    return to_source_rows(
        read_table(spark, data_dir, export_table(system.name)), system
    )


def summarize_table(
    spark: SparkSession, data_dir: str, system: SystemConfig
) -> DataFrame:
    """Summarize a system's table according to its config and rename the period column to ``period``."""
    period_col = system.period_column()
    standardized_df = standardize(read_source_rows(spark, data_dir, system), system)
    return summarize(standardized_df, system, period_col).withColumnRenamed(
        period_col, "period"
    )


@ready_made
def standardize_lines(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    configs: Mapping[str, SystemConfig] = LOADED_SYSTEMS,
) -> DataFrame:
    """Write all five systems' lines, with typed columns and a join key, to one table partitioned by system."""
    lines_df = read_lines(spark, data_dir, list(configs), configs=configs)
    standardized_df = lines_df.withColumn("period", format_period("line_date")).select(
        "source_system",
        "file_id",
        "row_no",
        "practitioner",
        "line_date",
        "period",
        *MEASURES,
        "db_practice_name",
        concat_key().alias("concat_key"),
    )
    return publish(
        standardized_df, "standardized-lines", destination, partition_by="source_system"
    )


@ready_made
def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum charges, payments and adjustments and count lines per system, practitioner and month."""
    return aggregate_by_period(read_lines(spark, data_dir)).drop("period_start")


@ready_made
def default_sum_summary(
    spark: SparkSession, data_dir: str, system: SystemConfig = LOADED_SYSTEMS["b"]
) -> DataFrame:
    """Summarize a system with no configured aggregate functions: sum the amounts and concatenate the names."""
    return summarize_table(spark, data_dir, system)


@ready_made
def reducers_basic(
    spark: SparkSession, data_dir: str, system: SystemConfig = BASIC_REDUCERS
) -> DataFrame:
    """Compute counts, sum, min, max, mean, first, last, any and all of system a's charges by month."""
    return summarize_table(spark, data_dir, system)


@ready_made
def reducers_distribution(
    spark: SparkSession, data_dir: str, system: SystemConfig = DISTRIBUTION_REDUCERS
) -> DataFrame:
    """Compute median, variance, stddev, standard error, skewness and product of system a's payments by month."""
    return summarize_table(spark, data_dir, system).withColumnRenamed(
        "payments_count", "n"
    )


@ready_made
def totals_by_period_grain(
    spark: SparkSession,
    data_dir: str,
    date_formats: Sequence[str] = (DAY, NAMED_MONTH, "%Y"),
) -> DataFrame:
    """Aggregate the daily systems at the grain defined by each date format.

    Lines are pre-aggregated by day and repartitioned by system and practitioner, so every grain rolls up
    without another shuffle. A task receives one row per day for each group, regardless of its line count.
    """
    period_structs = [
        F.struct(
            F.lit(fmt).alias("date_format"),
            format_period("period_start", fmt).alias("period"),
        )
        for fmt in dict.fromkeys(date_formats)
    ]
    daily_df = aggregate_by_period(
        read_lines(spark, data_dir, DAILY_SYSTEMS), date_format=DAY
    )
    return (
        daily_df.repartition(*BY_SYSTEM)
        .select(*BY_SYSTEM, *MEASURES, "lines", F.inline(F.array(*period_structs)))
        .groupBy("date_format", *BY_SYSTEM, "period")
        .agg(
            *(F.sum(m).cast(TOTAL).alias(m) for m in MEASURES),
            F.sum("lines").alias("lines"),
        )
    )


@ready_made
def filter_not_empty(
    spark: SparkSession, data_dir: str, system: SystemConfig = LOADED_D_AS_DELIVERED
) -> DataFrame:
    """Return the lines of system d that pass its not-empty filter, which removes the subtotal rows."""
    mapped_df = map_columns(
        apply_filters(read_source_rows(spark, data_dir, system), system), system
    )
    labelled_df = label_period(
        mapped_df.withColumn("date_cell", F.col(MONTH)), system, MONTH
    )
    return labelled_df.withColumnRenamed(MONTH, "period").select(
        "file_id",
        "row_no",
        "practitioner",
        "date_cell",
        "period",
        *system.amount_columns,
    )
