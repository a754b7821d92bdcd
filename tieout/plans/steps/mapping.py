"""Pipeline steps that map a system's source columns, parse its dates and aggregate its lines."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.config import SystemConfig
from tieout.functions import dates
from tieout.functions.dates import NAMED_MONTH
from tieout.operators import summarize
from tieout.operators.standardize import map_columns, standardize, union_by_name
from tieout.plans.totals.summaries import read_source_rows, summarize_table
from tieout.profiles import (
    LOADED_D_AS_DELIVERED,
    LOADED_SYSTEMS,
    MONTHLY_SYSTEMS,
    SUM_MEASURES,
)
from tieout.sources.lines import LINE_KEY, read_lines

CONFIGURED_SUMS = replace(LOADED_SYSTEMS["a"], aggregate_functions=SUM_MEASURES)
NAMED_REDUCERS = replace(
    LOADED_SYSTEMS["e"],
    aggregate_functions={
        "charges": "mean",
        "payments": "quantile",
        "adjustments": "max",
        "db_practice_name": "last",
    },
)


def _with_source_system(df: DataFrame, system: SystemConfig) -> DataFrame:
    return df.select(F.lit(system.name).alias("source_system"), "*")


@ready_made
def select_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select system a's mapped columns in mapping order, keeping their source names."""
    system = LOADED_SYSTEMS["a"]
    cells = read_source_rows(spark, data_dir, system).select(
        "file_id", "row_no", "cells.*"
    )
    return cells.toDF("file_id", "row_no", *system.columns)


@ready_made
def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename system a's mapped columns to their output names, using the folder as the practitioner."""
    system = LOADED_SYSTEMS["a"]
    mapped = map_columns(read_source_rows(spark, data_dir, system), system)
    return mapped.withColumnRenamed(system.period_column(), "date_cell")


@ready_made
def clean_month_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month cells of the monthly reports, before and after replacing ``_`` with ``-``."""
    cleaned = dates.clean_month_text(F.col("date_cell")).alias("cleaned")
    return read_lines(spark, data_dir, MONTHLY_SYSTEMS).select(
        *LINE_KEY, "date_cell", cleaned
    )


@ready_made
def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw date cell and parsed date."""
    return read_lines(spark, data_dir).select(*LINE_KEY, "date_cell", "line_date")


@ready_made
def format_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each line's period in both ledger formats: ISO and named month."""
    return read_lines(spark, data_dir).select(
        *LINE_KEY,
        dates.format_period("line_date").alias("iso_period"),
        dates.format_period("line_date", NAMED_MONTH).alias("named_period"),
    )


@ready_made
def resolve_period_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's period and the column it comes from, ``Date Post`` or ``Month``."""

    def read_periods(system: SystemConfig) -> DataFrame:
        period_col = system.period_column()
        df = _with_source_system(
            standardize(read_source_rows(spark, data_dir, system), system), system
        )
        return df.select(
            *LINE_KEY,
            F.lit(period_col).alias("period_column"),
            df[period_col].alias("period"),
        )

    return union_by_name(map(read_periods, LOADED_SYSTEMS.values()))


@ready_made
def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return system a's standardized lines with non-null grouping keys (practitioner and period)."""
    system = LOADED_SYSTEMS["a"]
    standardized = standardize(read_source_rows(spark, data_dir, system), system)
    renamed = standardized.withColumnRenamed(system.period_column(), "period")
    return summarize.drop_null_keys(renamed, ["practitioner", "period"])


@ready_made
def aggregate_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate system a with the configured sums, dropping the unlisted name column."""
    return summarize_table(spark, data_dir, CONFIGURED_SUMS)


@ready_made
def aggregate_default_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum every column of system c per raw month value, the default with no aggregations or date format."""
    return summarize_table(
        spark, data_dir, replace(LOADED_SYSTEMS["c"], date_format=None)
    )


@ready_made
def aggregate_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass through system e's lines, even undated ones, as it has no aggregations or ``Month`` column."""
    return summarize_table(spark, data_dir, LOADED_SYSTEMS["e"])


@ready_made
def aggregate_named_reducers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate system e with a different aggregate function for each column."""
    return summarize_table(spark, data_dir, NAMED_REDUCERS)


@ready_made
def union_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the summaries of systems a to d by column name, filling missing columns with nulls."""
    systems = (
        CONFIGURED_SUMS,
        LOADED_SYSTEMS["b"],
        LOADED_SYSTEMS["c"],
        LOADED_D_AS_DELIVERED,
    )
    return union_by_name(
        _with_source_system(summarize_table(spark, data_dir, system), system)
        for system in systems
    )
