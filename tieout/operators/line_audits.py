"""Audits of lines and cells that are excluded from totals and would otherwise be silently dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.config import SystemConfig
from tieout.functions.amounts import MEASURES, amount_failed, unpivot_measures
from tieout.functions.comparison import any_of
from tieout.functions.dates import format_period
from tieout.functions.text import column, is_filled, is_footer
from tieout.operators.standardize import (
    cell_text,
    label_period,
    map_columns,
    passes_filters,
    position_columns,
)


def _missing_date_reason(cell: Column) -> Column:
    return (
        F.when(~is_filled(cell), "blank_date")
        .when(is_footer(cell), "footer")
        .otherwise("bad_date")
    )


def undated_lines(lines_df: DataFrame) -> DataFrame:
    """Return lines without a date, with their amounts and the reason the date is missing."""
    date_cell = F.col("date_cell")
    return lines_df.filter(F.isnull("line_date")).select(
        "source_system",
        *position_columns(lines_df),
        "practitioner",
        date_cell,
        _missing_date_reason(date_cell).alias("reason"),
        *MEASURES,
    )


def failed_cells(lines_df: DataFrame) -> DataFrame:
    """Return one row per line and measure whose non-blank cell failed to parse as an amount."""
    cells = unpivot_measures(
        lambda m: {"cell_text": F.col(f"{m}_cell"), "failed": amount_failed(m)}
    )
    failed_df = (
        lines_df.filter(any_of(map(amount_failed, MEASURES)))
        .select("*", cells)
        .filter("failed")
    )
    return failed_df.select(
        "source_system",
        *position_columns(lines_df),
        "measure",
        "practitioner",
        format_period("line_date").alias("period"),
        "cell_text",
    )


def _standardize_with_source(
    rows: DataFrame, system: SystemConfig, period: str | None
) -> DataFrame:
    """Standardize source rows without filtering, keeping raw text by output name in ``_source``."""
    raw_values = F.struct(
        *(cell_text(header).alias(name) for header, name in system.mapping.items())
    )
    source = F.struct(
        "source_system",
        raw_values.alias("texts"),
        passes_filters(system).alias("passes"),
    )
    return label_period(
        map_columns(rows, system, source.alias("_source")), system, period
    )


def left_out_rows(
    rows: DataFrame, system: SystemConfig, period: str | None
) -> DataFrame:
    """Return exactly the source rows excluded from the system's summary, with the reason.

    Args:
        period: The period column actually present in the exports, if any.
    """
    period_col = period or system.period_column()
    practitioner = column(system.entity_column)
    date_cell = (
        F.col("_source.texts")[period_col] if period_col else F.lit(None).cast("string")
    )
    reason = F.when(~F.col("_source.passes"), "filtered")
    if system.is_grouped(period):
        reason = reason.when(
            column(period_col).isNull(), _missing_date_reason(date_cell)
        ).when(practitioner.isNull(), "no_practitioner")

    def get_amount_column(measure: str) -> Column:
        name = system.measure_column(measure)
        return (
            column(name)
            if name in system.amount_columns
            else F.lit(None).cast(system.amount_type)
        ).alias(measure)

    audit_df = _standardize_with_source(rows, system, period_col).select(
        "_source.source_system",
        *position_columns(rows),
        practitioner.alias("practitioner"),
        date_cell.alias("date_cell"),
        reason.alias("reason"),
        *map(get_amount_column, MEASURES),
    )
    return audit_df.filter(F.isnotnull("reason"))


def unreadable_amounts(
    rows: DataFrame, system: SystemConfig, period: str | None
) -> DataFrame:
    """Return non-blank cells that parsed to null, across all mapped columns not declared as text."""
    period_col = period or system.period_column()
    measure_by_column = {
        system.measure_column(measure): measure for measure in MEASURES
    }

    def build_failure_struct(name: str) -> Column:
        text = F.col("_source.texts")[name]
        parse_failed = (
            is_filled(text)
            & column(name).isNull()
            & F.lit(name in system.amount_columns)
        )
        return F.when(
            parse_failed,
            F.struct(
                F.lit(measure_by_column.get(name, name)).alias("measure"),
                text.alias("cell_text"),
            ),
        )

    failures = F.inline(
        F.array_compact(F.array(*map(build_failure_struct, system.columns.values())))
    )
    return (
        _standardize_with_source(rows, system, period_col)
        .filter("_source.passes")
        .select(
            "_source.source_system",
            *position_columns(rows),
            column(system.entity_column).alias("practitioner"),
            (column(period_col) if period_col else F.lit(None).cast("string")).alias(
                "period"
            ),
            failures,
        )
    )
