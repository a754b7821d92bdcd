"""Detect revised or misfiled exports by content similarity across all practitioner folders."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.signatures import (
    CONTENT_COLUMNS,
    DIGEST_COLUMNS,
    digest,
    has_signature,
)
from tieout.operators.joins import join_skewed
from tieout.operators.pairs import (
    DuplicateFileGroups,
    fingerprint,
    merge_equivalent_keys,
    filter_duplicate_keys,
    self_join_on_key,
)
from tieout.plans.copies.overlaps import read_postings
from tieout.sources.tables import read_table
from tieout.storage import materialize, scratch

_HASHES_PER_BAND = 4
# False negative rate (no shared band) for a pair exactly at the threshold. It drops quickly above that.
_MISS_RATE = 1e-4


def _minhash_bands(threshold: float) -> Column:
    """Aggregate a set into MinHash bands (Broder 1997). Similar sets very likely share a band."""
    collision_prob = min(threshold**_HASHES_PER_BAND, 1 - _MISS_RATE)
    num_bands = math.ceil(math.log(_MISS_RATE) / math.log1p(-collision_prob))

    def build_band_sql(band_index: int) -> str:
        seeds = range(
            band_index * _HASHES_PER_BAND, (band_index + 1) * _HASHES_PER_BAND
        )
        return f"xxhash64({', '.join(f'min(xxhash64({seed}, {DIGEST_COLUMNS[0]}))' for seed in seeds)})"

    return F.expr(f"array({', '.join(map(build_band_sql, range(num_bands)))})")


def find_similar_files(
    lines: DataFrame, file_owners: DataFrame, threshold: float = 0.8, min_lines: int = 5
) -> DataFrame:
    """Find file pairs whose distinct lines have a Jaccard ``similarity`` of at least ``threshold``.

    MinHash LSH generates candidate pairs, which are verified against their lines, so the reported
    similarity is exact. Files with identical line sets are never missed.

    Args:
        file_owners: The ``practitioner`` of each ``file_id``.
        min_lines: Minimum distinct lines per file. Smaller files are too likely to match by chance.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    line_digests = (
        lines.filter(has_signature())
        .select("file_id", *digest(CONTENT_COLUMNS))
        .distinct()
    )
    line_digests = materialize(line_digests, "contents")
    sketches = line_digests.groupBy("file_id").agg(
        F.count("*").alias("size"),
        fingerprint(*DIGEST_COLUMNS).alias("fingerprint"),
        _minhash_bands(threshold).alias("bands"),
    )
    duplicate_groups = DuplicateFileGroups(
        sketches.filter(F.col("size") >= min_lines).join(file_owners, "file_id")
    )

    inter_group_pairs = _find_similar_pairs(
        duplicate_groups.stand_ins, line_digests, threshold
    )
    intra_group_pairs = duplicate_groups.stand_ins.filter(F.col("count") > 1).select(
        "file_id", "file_id", F.lit(1.0)
    )
    same_practitioner = (F.col("practitioner") == F.col("other_practitioner")).alias(
        "same_practitioner"
    )
    return duplicate_groups.expand(
        inter_group_pairs.union(intra_group_pairs), carry=["practitioner"]
    ).select(*inter_group_pairs.columns, same_practitioner)


def _find_similar_pairs(
    files: DataFrame, line_digests: DataFrame, threshold: float
) -> DataFrame:
    """Find similar pairs among files that are already deduplicated by line set.

    Lines common to nearly all files cause more band collisions between dissimilar files as the data
    grows. A file can only reach the threshold if at least that fraction of its lines appears in other
    files, so the rest are pruned before the self-join. Bands and lines shared by the same set of
    files are processed once.
    """
    size = F.col("size")
    other_size = F.col("other_size")
    file_bands = files.select("file_id", "size", F.explode("bands").alias("band"))
    candidate_files = materialize(
        filter_duplicate_keys(file_bands, ["band"])
        .select("file_id", "size")
        .distinct(),
        "suspects",
    )
    sizes = candidate_files.withColumnRenamed("size", "count")
    candidate_lines = materialize(
        join_skewed(candidate_files, line_digests, ["file_id"], sizes=sizes), "contents"
    )
    shared_lines = merge_equivalent_keys(candidate_lines, DIGEST_COLUMNS)
    shared_count = F.sum("weight")
    overlap_ratios = shared_lines.groupBy("file_id", "size").agg(
        (shared_count / size).alias("share")
    )
    eligible_files = overlap_ratios.filter(F.col("share") >= threshold)
    eligible_bands = materialize(
        file_bands.join(eligible_files, "file_id", "left_semi"), "bands"
    )
    candidate_pairs = (
        self_join_on_key(merge_equivalent_keys(eligible_bands, ["band"]), ["band"])
        .filter(F.least(size, other_size) / F.greatest(size, other_size) >= threshold)
        .select("file_id", "other_file_id")
        .distinct()
    )
    other_lines = shared_lines.drop("weight").withColumnsRenamed(
        {"file_id": "other_file_id", "size": "other_size"}
    )
    intersection = join_skewed(candidate_pairs, shared_lines, ["file_id"]).join(
        other_lines, ["other_file_id", *DIGEST_COLUMNS]
    )
    return (
        intersection.groupBy("file_id", "other_file_id", size, other_size)
        .agg((shared_count / (size + other_size - shared_count)).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
        .drop("size", "other_size")
    )


@ready_made
def near_duplicate_exports(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicate file pairs in system a and flag those in the same practitioner folder."""
    file_owners = read_table(spark, data_dir, "export_a").groupBy("file_id")
    file_owners = file_owners.agg(F.min("practitioner").alias("practitioner"))
    with scratch(spark) as persist_result:
        return persist_result(
            find_similar_files(read_postings(spark, data_dir), file_owners, threshold),
            "similar-exports",
        )
