"""A persisted monthly summary that is updated incrementally, one batch at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.amounts import MEASURES, TOTAL
from tieout.operators.summarize import BY_SYSTEM, aggregate_by_period
from tieout.sinks.incremental import KeyedTable, hash_partition_id
from tieout.sources.lines import read_lines
from tieout.storage import materialize, new_folder

SUMMARY_KEYS = (*BY_SYSTEM, "period")
SUMMARY_SCHEMA = f"""source_system string, practitioner string, period string,
    charges {TOTAL}, payments {TOTAL}, adjustments {TOTAL}, lines bigint"""


def add_to_table(
    table: KeyedTable, label: str, totals: DataFrame, combine: Sequence[Column]
) -> None:
    """Aggregate a batch's totals with the existing rows for its keys and upsert them. Idempotent per label."""
    if not table.has(label):
        existing_df = table.read(only=totals)
        combined_df = totals.select(*existing_df.columns).union(existing_df)
        table.replace(label, combined_df.groupBy(*table.keys).agg(*combine))


def open_monthly_table(
    spark: SparkSession, path: str, schema: str, unique_keys: bool = False
) -> KeyedTable:
    """Open a table keyed by system, practitioner and period, hash-partitioned by period for partition pruning."""
    return KeyedTable(
        spark,
        path,
        schema,
        SUMMARY_KEYS,
        part=hash_partition_id("period"),
        unique_keys=unique_keys,
    )


def open_summary(spark: SparkSession, path: str) -> KeyedTable:
    """Open the summary table at ``path``. The table is empty if nothing has been written yet."""
    return open_monthly_table(
        spark, path, f"{SUMMARY_SCHEMA}, first_batch int, last_batch int"
    )


def merge_batch(summary_table: KeyedTable, batch_id: int, totals: DataFrame) -> None:
    """Merge a batch's ``aggregate_by_period`` output, which may cover any months, into the summary.

    Earlier batches are not reprocessed, and replaying an already merged batch is a no-op.
    """
    batch_df = totals.withColumns(
        {"first_batch": F.lit(batch_id), "last_batch": F.lit(batch_id)}
    )
    agg_exprs = [
        *(F.sum(name).alias(name) for name in (*MEASURES, "lines")),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    ]
    add_to_table(summary_table, f"batch-{batch_id}", batch_df, agg_exprs)


@ready_made
def merge_summary_batches(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Merge the lines into the summary table, one batch per year received, oldest first, and return the result."""
    summary_table = open_summary(spark, destination or new_folder(spark, "summary"))
    lines_df = read_lines(spark, data_dir).withColumn("batch", F.year("received_at"))
    totals_df = materialize(
        aggregate_by_period(lines_df, ["batch", *BY_SYSTEM]), "batches", "batch"
    )
    years = sorted(row.batch for row in totals_df.select("batch").distinct().collect())
    # Replay the last batch to simulate a restart. The second merge must be a no-op.
    for year in years + years[-1:]:
        merge_batch(summary_table, year, totals_df.filter(F.col("batch") == year))
    return summary_table.read()
