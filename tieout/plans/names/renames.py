"""Resolve renamed and merged folders to each practitioner's current name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.amounts import MEASURES, TOTAL, prefix_measures, total
from tieout.functions.comparison import booking_status, is_exact
from tieout.operators.joins import join_skewed
from tieout.operators.reconcile import compare_to_ledger
from tieout.operators.summarize import BY_PRACTITIONER, aggregate_by_period
from tieout.plans.reconciliation.reports import read_entries
from tieout.sources.lines import read_lines
from tieout.sources.tables import read_table
from tieout.storage import IterationCheckpointer


def resolve_current_names(renames: DataFrame) -> DataFrame:
    """Return each renamed ``old_name`` with its ``current_name``, ``hops`` and ``last_renamed_at``.

    A path starts at a name's latest rename and continues only while rename timestamps strictly
    increase, which prevents cycles. Each iteration joins every unresolved path to the path that
    starts at its endpoint (pointer jumping). Path lengths double, so a chain of n renames takes
    O(log n) iterations.
    """
    latest = F.max(F.struct("renamed_at", "rename_id", "new_name"))
    grouped_renames = renames.filter(F.col("old_name") != F.col("new_name")).groupBy(
        "old_name"
    )
    checkpointer = IterationCheckpointer(renames.sparkSession, "renames")
    paths = checkpointer.store(
        grouped_renames.agg(
            latest["new_name"].alias("current_name"),
            F.lit(1).alias("hops"),
            latest["renamed_at"].alias("last_renamed_at"),
            latest["renamed_at"].alias("first_renamed_at"),
            F.lit(True).alias("is_open"),
        )
    )
    while not paths.filter("is_open").isEmpty():
        paths = checkpointer.store(
            _extend_rename_paths(paths).union(paths.filter(~F.col("is_open")))
        )
    return paths.drop("first_renamed_at", "is_open")


def _extend_rename_paths(paths: DataFrame) -> DataFrame:
    successors = paths.select(
        F.col("old_name").alias("current_name"), F.struct("*").alias("onward")
    )
    joined = join_skewed(
        successors, paths.filter("is_open"), ["current_name"], keep="many"
    )
    next_path = F.when(
        F.col("onward.first_renamed_at") > F.col("last_renamed_at"), F.col("onward")
    )
    return joined.select(
        "old_name",
        F.coalesce(next_path["current_name"], "current_name").alias("current_name"),
        (F.col("hops") + F.coalesce(next_path["hops"], F.lit(0))).alias("hops"),
        F.coalesce(next_path["last_renamed_at"], "last_renamed_at").alias(
            "last_renamed_at"
        ),
        "first_renamed_at",
        F.coalesce(next_path["is_open"], F.lit(False)).alias("is_open"),
    )


@ready_made
def resolve_folder_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current name of each renamed or merged folder."""
    return resolve_current_names(read_table(spark, data_dir, "folder_renames"))


@ready_made
def reconcile_renamed_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact reconciliation on current names, so months exported under old names still match."""
    name_mapping = resolve_folder_renames(spark, data_dir).withColumnRenamed(
        "old_name", "practitioner"
    )
    is_renamed = F.col("current_name") != F.col("practitioner")
    totals = (
        aggregate_by_period(read_lines(spark, data_dir), BY_PRACTITIONER)
        .join(name_mapping, "practitioner", "left")
        .groupBy(
            F.coalesce("current_name", "practitioner").alias("practitioner"), "period"
        )
        .agg(
            *(F.sum(measure).cast(TOTAL).alias(measure) for measure in MEASURES),
            total(F.when(is_renamed, F.col("lines"))).alias("renamed_lines"),
        )
    )
    status = booking_status(is_exact()).alias("match_status")
    report = compare_to_ledger(totals, read_entries(spark, data_dir))
    return report.select(*totals.columns, *prefix_measures("ledger"), status)
