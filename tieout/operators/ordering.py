"""Running sums and lag/lead values over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tieout.functions.amounts import coalesce_zero
from tieout.functions.text import column
from tieout.storage import materialize


def row_bucket(row_no: Column | str) -> Column:
    """Assign a file's rows to buckets of 65,536, so each fits in one task regardless of file size."""
    return F.shiftright(row_no, 16)


def add_global_index(
    df: DataFrame, order_by: Sequence[Column], index_col: str
) -> DataFrame:
    """Add a zero-based global row index in ascending order, nulls first, shuffling the rows once.

    Each sorted partition is indexed locally, and the offsets, one row per partition, are broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "_slice": F.spark_partition_id(),
        index_col: F.monotonically_increasing_id(),
    }
    partitioned_df = materialize(sorted_df.withColumns(id_cols), "sorted-slices")
    stats_df = partitioned_df.groupBy("_slice").agg(
        F.count("*").alias("count"), F.max(index_col).alias("last")
    )
    running_count = F.sum("count").over(
        Window.partitionBy(F.isnull("_slice")).orderBy("_slice")
    )
    offsets_df = stats_df.select(
        "_slice", (running_count - 1 - F.col("last")).alias("_offset")
    )
    joined_df = partitioned_df.join(F.broadcast(offsets_df), "_slice")
    return joined_df.withColumn(index_col, F.col(index_col) + F.col("_offset")).drop(
        "_slice", "_offset"
    )


def add_window_columns(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add window function columns without shuffling each entire group to a single task.

    Rows are split into range partitions of roughly equal size, regardless of group boundaries.
    The window runs within each partition, and carry-over values from the group's other partitions
    are joined in. Only the first and last group of a partition can cross its boundaries, so that
    join broadcasts at most two rows per partition.

    Args:
        partition_by: Grouping columns. If empty, the whole table is one group.
        order_by: Sort columns, ascending with nulls first. Tied rows stay in the same partition.
        sums: Output column to the value for a running sum; ``lit(1)`` gives row numbers.
        totals: Output column to the value to sum over the whole group.
        previous: Output column to the value to lag by one row; null on a group's first row.
        following: Output column to the value to lead by one row; null on a group's last row.
    """
    sums, totals, previous, following = (
        exprs or {} for exprs in (sums, totals, previous, following)
    )
    group_cols = [column(name) for name in partition_by]
    order_cols = [column(name) for name in order_by]
    # Range boundaries are sampled, so both uses below must read the same materialized partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "sorted-slices",
    )
    # Wrapping the keys in a struct makes the join null-safe. The first field only prevents an empty struct.
    partitioned_df = partitioned_df.withColumn(
        "_group", F.struct(F.isnotnull("_slice"), *group_cols)
    )

    sort_key = F.struct(*order_cols)
    partial_aggs_df = partitioned_df.groupBy("_group", "_slice").agg(
        *(F.sum(value).alias(name) for name, value in {**sums, **totals}.items()),
        *(F.max_by(value, sort_key).alias(name) for name, value in previous.items()),
        *(F.min_by(value, sort_key).alias(name) for name, value in following.items()),
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_struct = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(
            F.sum(name).over(_unbounded_window(group_window)).alias(name)
            for name in totals
        ),
        *(F.lag(name).over(group_window).alias(name) for name in previous),
        *(F.lead(name).over(group_window).alias(name) for name in following),
    )
    spans_partitions = F.coalesce(
        F.lag("_slice").over(group_window), F.lead("_slice").over(group_window)
    ).isNotNull()
    carry_df = (
        partial_aggs_df.select(
            "_group",
            "_slice",
            carry_struct.alias("_carried"),
            spans_partitions.alias("_is_cut"),
        )
        .filter("_is_cut")
        .drop("_is_cut")
    )

    local_window = Window.partitionBy("_group", "_slice").orderBy(*order_cols)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carry = F.col("_carried")
    output_cols = {
        **{
            n: coalesce_zero(F.sum(v).over(running_window)) + coalesce_zero(carry[n])
            for n, v in sums.items()
        },
        **{
            n: F.coalesce(carry[n], F.sum(v).over(_unbounded_window(local_window)))
            for n, v in totals.items()
        },
        **{
            n: _resolve_neighbour_value(F.lag(F.array(v)).over(local_window), carry[n])
            for n, v in previous.items()
        },
        **{
            n: _resolve_neighbour_value(F.lead(F.array(v)).over(local_window), carry[n])
            for n, v in following.items()
        },
    }
    # Repartition by ID so each range partition gets its own task. Hashing would give some tasks several.
    return (
        partitioned_df.repartitionById(len(partitioned_df.inputFiles()) or 1, "_slice")
        .join(F.broadcast(carry_df), ["_group", "_slice"], "left")
        .withColumns(output_cols)
        .drop("_group", "_slice", "_carried")
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _resolve_neighbour_value(wrapped_value: Column, carry_value: Column) -> Column:
    """Return the lag/lead value, falling back to ``carry_value`` at a partition boundary.

    The value is wrapped in an array to distinguish a null value from a missing row.
    """
    return F.when(wrapped_value.isNull(), carry_value).otherwise(wrapped_value[0])
