"""Detect overlapping exports from system a and compute deduplicated totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.amounts import MEASURES, TOTAL, prefix_measures, total
from tieout.functions.comparison import booking_status, is_exact
from tieout.functions.signatures import (
    DIGEST_COLUMNS,
    POSTING_COLUMNS,
    SIGNATURE_COLUMNS,
    digest,
    has_signature,
)
from tieout.operators.graph import aggregate_by_component
from tieout.operators.joins import join_skewed
from tieout.operators.pairs import (
    DuplicateFileGroups,
    fingerprint,
    merge_equivalent_keys,
    self_join_on_key,
)
from tieout.operators.reconcile import compare_to_ledger
from tieout.operators.summarize import BY_PRACTITIONER, aggregate_by_period
from tieout.plans.reconciliation.reports import read_entries
from tieout.sources.lines import read_lines
from tieout.sources.tables import read_table
from tieout.storage import materialize, scratch


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read system a's lines, including the columns that identify a posting."""
    return read_lines(spark, data_dir, ["a"], keep=POSTING_COLUMNS)


def count_shared_signatures(lines: DataFrame) -> DataFrame:
    """Count the ``lines`` per file for each signature that appears in multiple files.

    ``first_file_id`` is the lowest id among the files containing the signature.
    """
    hashed_lines = lines.filter(has_signature()).select(
        *digest(SIGNATURE_COLUMNS), "file_id", "charges"
    )
    signature_stats = hashed_lines.groupBy(*DIGEST_COLUMNS).agg(
        F.min("file_id").alias("first_file_id"),
        F.max("file_id").alias("last_file_id"),
        F.count("*").alias("count"),
    )
    shared_signatures = signature_stats.filter(
        F.col("first_file_id") < F.col("last_file_id")
    ).drop("last_file_id")
    shared_signatures = materialize(shared_signatures, "shared-signatures")
    shared_lines = join_skewed(
        shared_signatures, hashed_lines, DIGEST_COLUMNS, sizes=shared_signatures
    )
    return shared_lines.groupBy(
        *DIGEST_COLUMNS, "first_file_id", "file_id", "charges"
    ).agg(F.count("*").alias("lines"))


def _find_overlapping_pairs(lines: DataFrame) -> DataFrame:
    signature_counts = materialize(
        count_shared_signatures(lines).drop("first_file_id"), "holdings"
    )

    def aggregate_overlap(
        num_copies: Column, num_signatures: Column
    ) -> tuple[Column, Column]:
        charges = total(num_copies.cast("decimal(19,0)") * F.col("charges")).cast(TOTAL)
        return F.sum(num_copies * num_signatures).alias("shared_lines"), charges.alias(
            "shared_charges"
        )

    file_fingerprint = fingerprint(*DIGEST_COLUMNS, "lines").alias("fingerprint")
    duplicate_groups = DuplicateFileGroups(
        signature_counts.groupBy("file_id").agg(
            file_fingerprint, *aggregate_overlap(F.col("lines"), F.lit(1))
        )
    )
    intra_group_pairs = duplicate_groups.stand_ins.filter(F.col("count") > 1).select(
        "file_id",
        F.col("file_id").alias("other_file_id"),
        "shared_lines",
        "shared_charges",
    )
    deduped_counts = materialize(
        join_skewed(
            duplicate_groups.stand_ins.select("file_id"), signature_counts, ["file_id"]
        ),
        "holdings",
    )
    inter_group_pairs = (
        self_join_on_key(
            merge_equivalent_keys(
                deduped_counts, DIGEST_COLUMNS, alike=["lines"], add_up=["charges"]
            ),
            DIGEST_COLUMNS,
        )
        .groupBy("file_id", "other_file_id")
        .agg(*aggregate_overlap(F.least("lines", "other_lines"), F.col("weight")))
    )
    return duplicate_groups.expand(intra_group_pairs.union(inter_group_pairs))


@ready_made
def overlapping_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping file pairs, with their shared line count and double-counted charges."""
    with scratch(spark) as persist_result:
        return persist_result(
            _find_overlapping_pairs(read_postings(spark, data_dir)),
            "overlapping-exports",
        )


@ready_made
def export_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files into connected components by shared lines, so they can be cleaned up together."""
    edges = count_shared_signatures(read_postings(spark, data_dir)).select(
        "file_id", "first_file_id"
    )
    files = read_table(spark, data_dir, "export_a").select("file_id").distinct()
    return aggregate_by_component(files, "file_id", edges).select(
        "file_id",
        F.col("component").alias("group_id"),
        F.col("count").alias("group_size"),
    )


def compute_deduplicated_totals(lines: DataFrame) -> DataFrame:
    """Compute monthly totals, capping each signature at its maximum count in any single file.

    This removes re-exported lines while preserving legitimate repeats within a file.
    """
    # Lines without a signature share a null file key, so none of them are removed.
    file_key = F.when(has_signature(), F.col("file_id"))
    signature_counts = (
        lines.filter(F.isnotnull("line_date"))
        .groupBy(*SIGNATURE_COLUMNS, file_key)
        .count()
        .groupBy(*SIGNATURE_COLUMNS)
        .agg(F.max("count").alias("kept"), F.sum("count").alias("sent"))
    )
    deduped_count = F.col("kept").cast("decimal(19,0)")
    aggregates = [
        F.sum("kept").alias("kept_lines"),
        F.sum(F.col("sent") - F.col("kept")).alias("removed_lines"),
        *(
            total(deduped_count * F.col(measure)).cast(TOTAL).alias(measure)
            for measure in MEASURES
        ),
    ]
    return aggregate_by_period(
        signature_counts, BY_PRACTITIONER, aggregates=aggregates
    ).drop("period_start")


@ready_made
def reconcile_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact reconciliation for system a after deduplicating re-exported lines."""
    totals = compute_deduplicated_totals(read_postings(spark, data_dir))
    status = booking_status(is_exact()).alias("match_status")
    report = compare_to_ledger(totals, read_entries(spark, data_dir))
    return report.select(*totals.columns, *prefix_measures("diff"), status)
