"""Pairwise file comparisons that avoid comparing every duplicate with every other.

Files with identical content are deduplicated to one representative for comparison, and the pairs
are expanded to all files only on output. Both steps split large groups into blocks, so that no
task holds more than a block's share of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import prefix_measures
from tieout.operators.joins import join_skewed
from tieout.storage import materialize, repartition_for_parallelism

BLOCK_FILES = 256


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit aggregate hash that is equal for groups with the same set of distinct rows."""
    return F.struct(*(F.bit_xor(F.xxhash64(F.lit(seed), *cols)) for seed in (1, 2)))


def _block_count() -> Column:
    return F.ceil(F.col("count") / BLOCK_FILES)


def _block_id() -> Column:
    return F.pmod(F.xxhash64("file_id"), _block_count())


def _explode_block_ids() -> Column:
    return F.explode(F.sequence(F.lit(0), _block_count() - 1))


def _add_other_prefix(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return df.toDF(*(name if name in keep else f"other_{name}" for name in df.columns))


def filter_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key occurs more than once, with the row ``count`` for that key."""
    key_counts_df = rows.groupBy(*key).count().filter(F.col("count") > 1)
    return join_skewed(key_counts_df, rows, key, sizes=key_counts_df)


def merge_equivalent_keys(
    file_keys_df: DataFrame,
    key: Sequence[str],
    alike: Sequence[str] = (),
    add_up: Sequence[str] = (),
) -> DataFrame:
    """Merge keys that occur in the same set of files into one, with the key count as its ``weight``.

    Revisions of a file then join once for all their unchanged lines. Keys that occur in only one
    file are dropped.

    Args:
        alike: Columns that must also match within each file for keys to be merged.
        add_up: Columns with one value per key, which are summed over the merged keys.
    """
    keys_df = file_keys_df.groupBy(*key, *add_up).agg(
        fingerprint("file_id", *alike).alias("holders"), F.count("*").alias("count")
    )
    merged_df = (
        keys_df.filter(F.col("count") > 1)
        .groupBy("holders", "count")
        .agg(
            F.min(F.struct(*key)).alias("key"),
            F.count("*").alias("weight"),
            *(F.sum(n).alias(n) for n in add_up),
        )
    )
    merged_df = materialize(
        merged_df.select("key.*", "count", "weight", *add_up), "merged-keys"
    )
    return materialize(
        join_skewed(merged_df, file_keys_df.drop(*add_up), key, sizes=merged_df).drop(
            "count"
        ),
        "holdings",
    )


def self_join_on_key(file_keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join rows from different files on ``key``, with the larger ``file_id``'s columns as ``other_*``.

    ``file_keys_df`` has one row per key and file, and should contain one file per duplicate group.
    """
    shared_df = filter_duplicate_keys(file_keys_df, key)
    left_df = shared_df.select(
        "*", _block_id().alias("_row"), _explode_block_ids().alias("_column")
    )
    right_df = shared_df.select(
        "*", _explode_block_ids().alias("_row"), _block_id().alias("_column")
    )
    join_keys = [*key, "_row", "_column"]
    joined_df = left_df.drop("count").join(
        _add_other_prefix(right_df.drop("count"), join_keys).hint("merge"), join_keys
    )
    return joined_df.filter(F.col("file_id") < F.col("other_file_id")).drop(
        "_row", "_column"
    )


class DuplicateFileGroups:
    """Files grouped by ``fingerprint``, built from a DataFrame with one row per ``file_id``."""

    def __init__(self, files: DataFrame):
        files = materialize(files, "fingerprints")
        groups_df = files.groupBy("fingerprint").agg(
            F.min("file_id").alias("stand_in"), F.count("*").alias("count")
        )
        self._members = materialize(
            join_skewed(groups_df, files, ["fingerprint"], sizes=groups_df).drop(
                "fingerprint"
            ),
            "twins",
        )

    @property
    def stand_ins(self) -> DataFrame:
        """One representative file per group, with the ``count`` of files in that group."""
        return self._members.filter(F.col("file_id") == F.col("stand_in")).drop(
            "stand_in"
        )

    def expand(self, pairs_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Expand each pair of representatives to all pairs of their files, smaller ``file_id`` first.

        A representative paired with itself yields the pairs within its group. Columns in ``carry``
        are added for both files, in no particular order.
        """
        blocks_df = self._members.groupBy("stand_in", _block_id().alias("block")).agg(
            F.collect_list(F.struct("file_id", *carry)).alias("files")
        )
        renamed_df = pairs_df.withColumnsRenamed(
            {"file_id": "stand_in", "other_file_id": "other_stand_in"}
        )
        left_blocks_df = join_skewed(
            blocks_df, materialize(renamed_df, "pairs"), ["stand_in"]
        )
        block_pairs_df = join_skewed(
            _add_other_prefix(blocks_df), left_blocks_df, ["other_stand_in"]
        )
        file_pairs_df = (
            repartition_for_parallelism(
                block_pairs_df, "stand_in", "block", "other_stand_in", "other_block"
            )
            .select("*", F.inline("files"))
            .select(
                "*",
                F.inline("other_files").alias(
                    *prefix_measures("other", ["file_id", *carry])
                ),
            )
        )
        left_id = F.col("file_id")
        right_id = F.col("other_file_id")
        return (
            file_pairs_df.filter(
                (F.col("stand_in") != F.col("other_stand_in")) | (left_id < right_id)
            )
            .withColumns(
                {
                    "file_id": F.least(left_id, right_id),
                    "other_file_id": F.greatest(left_id, right_id),
                }
            )
            .select(*pairs_df.columns, *carry, *prefix_measures("other", carry))
        )
