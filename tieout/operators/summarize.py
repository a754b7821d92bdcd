"""Aggregate rows by practitioner and period.

Every reducer uses map-side partial aggregation or partitions by value, so no single task
processes an entire group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tieout.config import SystemConfig
from tieout.functions.amounts import sum_measures, total
from tieout.functions.comparison import all_of
from tieout.functions.dates import ISO_MONTH, format_period, period_start
from tieout.functions.reducers import (
    AGGREGATES,
    MEDIAN_REDUCERS,
    ORDERED_AGGREGATES,
    Reduction,
)
from tieout.functions.text import column
from tieout.operators.ordering import add_window_columns, row_bucket
from tieout.operators.standardize import position_columns

BY_SYSTEM = ("source_system", "practitioner")
BY_PRACTITIONER = ("practitioner",)


def aggregate_by_period(
    lines: DataFrame,
    by: Sequence[str] = BY_SYSTEM,
    date_format: str = ISO_MONTH,
    aggregates: Sequence[Column] | None = None,
) -> DataFrame:
    """Aggregate dated lines by the ``by`` columns and ``period``, the formatted ``line_date``.

    If periods are contiguous date ranges, ``period_start`` holds the first day of each. The default
    aggregates are the sum of each measure and a row count named ``lines``.
    """
    if aggregates is None:
        aggregates = [*sum_measures(), F.count("*").alias("lines")]
    dated_lines = lines.filter(F.isnotnull("line_date"))
    start_date = period_start(F.col("line_date"), date_format)
    if start_date is None:
        label = format_period("line_date", date_format)
        return dated_lines.groupBy(*by, label.alias("period")).agg(*aggregates)
    label = format_period(start_date, date_format)
    return dated_lines.groupBy(*by, start_date.alias("period_start")).agg(
        label.alias("period"), *aggregates
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null grouping key, such as footers and subtotals, which have no period."""
    return df.filter(all_of(column(key).isNotNull() for key in keys))


def summarize(
    standardized: DataFrame, system: SystemConfig, period: str | None
) -> DataFrame:
    """Build the summary defined by a system's config.

    Configured reducers are applied per practitioner and period, and other columns are dropped.
    Without reducers, every column is summed if the system's period is ``Month``; otherwise the
    rows are left ungrouped.

    Args:
        period: The period column present in the exports, if any.
    """
    keys = [system.entity_column, period or system.period_column()]
    if not system.is_grouped(period):
        return standardized.select(*map(column, system.output_columns))
    reductions = system.reductions or [
        Reduction(
            name, "sum" if name in system.amount_columns else system.text_reducer, name
        )
        for name in system.output_columns
        if name not in keys
    ]
    return reduce_groups(standardized, keys, reductions, position_columns(standardized))


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    reductions: Sequence[Reduction],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply named reducers to each group with non-null keys.

    ``first``, ``last`` and string ``sum`` (concatenation) are ordered by ``order_by``, whose last
    column must be a row number.
    """
    df = drop_null_keys(df, keys)
    is_string = {
        field.name: isinstance(field.dataType, StringType) for field in df.schema
    }
    medians = [r for r in reductions if r.reducer in MEDIAN_REDUCERS]
    sums = [r for r in reductions if r.reducer == "sum"]
    if not any(is_string[r.source] for r in sums):
        sums = []
    simple_reductions = [r for r in reductions if r not in medians and r not in sums]
    if not order_by and (
        sums or any(r.reducer in ORDERED_AGGREGATES for r in simple_reductions)
    ):
        raise ValueError(
            "first, last and the sum of text need columns that order the rows"
        )

    agg_dfs = [_sum_with_text(df, keys, sums, order_by, is_string)] if sums else []
    if simple_reductions or not sums:
        agg_dfs.append(_aggregate(df, keys, simple_reductions, order_by))
    agg_dfs += [exact_median(df, keys, r.source, r.output) for r in medians]
    summary = agg_dfs[0]
    for agg_df in agg_dfs[1:]:
        summary = summary.join(agg_df, list(keys), "left")
    return summary.select(*map(column, [*keys, *(r.output for r in reductions)]))


def _aggregate(
    df: DataFrame,
    keys: Sequence[str],
    reductions: Sequence[Reduction],
    order_by: Sequence[str],
) -> DataFrame:
    aggregates = [F.count("*").alias("_rows")]
    for source, reducer, output in reductions:
        if reducer in ORDERED_AGGREGATES:
            agg_expr = ORDERED_AGGREGATES[reducer](
                column(source), _position(df, order_by)
            )
        else:
            agg_expr = AGGREGATES[reducer](column(source))
        aggregates.append(agg_expr.alias(output))
    return df.groupBy(*map(column, keys)).agg(*aggregates)


def _position(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Build a single sort key. A file id and row number are packed into one decimal, because
    a struct forces Spark to use sort aggregation instead of hash aggregation."""
    order_cols = [column(name) for name in order_by]
    if [dtype for _, dtype in df.select(*order_cols).dtypes] == ["bigint", "int"]:
        return order_cols[0].cast("decimal(19,0)") * 2**32 + order_cols[1]
    return F.struct(*order_cols)


def _sum_with_text(
    df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[Reduction],
    order_by: Sequence[str],
    is_string: dict[str, bool],
) -> DataFrame:
    """Sum numbers and concatenate strings per row bucket, then per group, to avoid collecting whole groups."""

    def sum_or_concat(
        reduction: Reduction, col_name: str, order_cols: Sequence[Column]
    ) -> Column:
        value = column(col_name)
        if not is_string[reduction.source]:
            return total(value).alias(reduction.output)
        sortable_value = F.when(
            value.isNotNull(), F.struct(*order_cols, value.alias("_text"))
        )
        sorted_values = F.sort_array(F.collect_list(sortable_value))["_text"]
        return F.when(F.size(sorted_values) > 0, F.array_join(sorted_values, "")).alias(
            reduction.output
        )

    group_cols = [column(key) for key in keys]
    *file_cols, row_no = map(column, order_by)
    partial_sums = df.groupBy(
        *group_cols, *file_cols, row_bucket(row_no).alias("_at")
    ).agg(*(sum_or_concat(r, r.source, [row_no]) for r in sums))
    group_sums = partial_sums.groupBy(*group_cols).agg(
        *(sum_or_concat(r, r.output, [*file_cols, F.col("_at")]) for r in sums)
    )
    return group_sums.withColumns(
        {
            r.output: column(r.output).cast(partial_sums.schema[r.output].dataType)
            for r in sums
        }
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group, omitting groups with only null values.

    Spark's ``median`` holds all of a group's distinct values in one task's memory. This instead
    counts the values, ranks them across tasks, and averages the middle one or two.
    """
    group_cols = [column(key) for key in keys]
    value_counts = (
        df.filter(column(input_col).isNotNull())
        .groupBy(*group_cols, column(input_col).alias("_value"))
        .agg(F.count("*").alias("_count"))
    )
    ranked = add_window_columns(
        value_counts,
        keys,
        ["_value"],
        sums={"_through": F.col("_count")},
        totals={"_size": F.col("_count")},
    )
    preceding_count = F.col("_through") - F.col("_count")
    cumulative_count = F.col("_through")
    middle_values = ranked.filter(
        F.col("_size").between(2 * preceding_count, 2 * cumulative_count)
    )
    return middle_values.groupBy(*group_cols).agg(
        F.avg("_value").cast("double").alias(output_col)
    )
