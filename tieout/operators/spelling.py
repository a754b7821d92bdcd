"""Fuzzy name matching by edit distance, using equi-joins on character-deletion variants.

Sharing a word is not enough to make two names a candidate pair, so the cost scales with the number
of names and their true matches. ``build_one_edit_edges`` and ``match_within_two_edits`` are both
exact, and both take single-column DataFrames of distinct names.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.joins import join_skewed
from tieout.storage import materialize, repartition_for_parallelism

_MAX_EDITS = 2
# The number of deletion variants is quadratic in name length. Names at least this long are matched
# on segments instead, since two edits must leave one of three segments unchanged.
_LONG_NAME_LENGTH = 48
BLOCK_NAMES = 256


def _char_positions(text_col: str, start: Column) -> Column:
    """Explode the character positions from ``start`` through one past the end of the text."""
    return F.explode(F.sequence(start, F.length(text_col) + 1))


def _delete_char_at(text_col: str, position_col: str) -> Column:
    return F.overlay(text_col, F.lit(""), position_col, 1)


def build_one_edit_edges(names_df: DataFrame) -> DataFrame:
    """Return enough edges between names one edit apart to preserve their connected components.

    Names that differ at only one position, which one of them may lack, are all one edit from each
    other, so an edge from each to the smallest is sufficient. The size of such a group is bounded
    by the size of the alphabet.
    """
    positions_df = repartition_for_parallelism(
        names_df.toDF("name"), "name"
    ).withColumn("place", _char_positions("name", F.lit(1)))
    blocking_keys = F.array(
        F.xxhash64("place", _delete_char_at("name", "place")),
        F.xxhash64("place", "name"),
    )
    edges_df = positions_df.select(
        "name", F.explode(F.array_distinct(blocking_keys)).alias("gap")
    ).select("name", F.min("name").over(Window.partitionBy("gap")).alias("other_name"))
    candidates_df = edges_df.filter(F.col("name") != F.col("other_name"))
    return candidates_df.filter(F.levenshtein("name", "other_name", 1) >= 0)


def _deletion_keys(names_df: DataFrame) -> DataFrame:
    """Return each short name's ``id`` with one ``key`` per deletion variant.

    Names within two edits of each other share at least one key.
    """
    return (
        repartition_for_parallelism(
            names_df.filter(F.length("name") < _LONG_NAME_LENGTH + _MAX_EDITS), "id"
        )
        .withColumn("first", _char_positions("name", F.lit(1)))
        .withColumn("rest", _delete_char_at("name", "first"))
        .withColumn("second", _char_positions("rest", F.col("first")))
        .select("id", F.xxhash64(_delete_char_at("rest", "second")).alias("key"))
    )


def _find_short_name_candidates(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    # Force a sort-merge join: the optimizer's estimate ignores the explode, so it could broadcast the keys.
    other_keys_df = _deletion_keys(theirs).toDF("other_id", "key").hint("merge")
    candidates_df = (
        _deletion_keys(ours).join(other_keys_df, "key").drop("key").distinct()
    )
    return candidates_df.join(ours, "id").join(
        theirs.toDF("other_name", "other_id"), "other_id"
    )


def _segment_keys(names_df: DataFrame, max_edits: int) -> DataFrame:
    """Return each long name with one ``key`` per possible segment of a name within ``max_edits``.

    At least one unchanged segment has no more edits than segments before it, and likewise after it
    (Li et al., "Pass-Join", 2011), which bounds how far it can have shifted.
    """
    key_exprs = []
    offsets = range(-max_edits, max_edits + 1)
    for length_diff, segment_idx, shift in product(
        offsets, range(_MAX_EDITS + 1), offsets
    ):
        if (
            abs(shift) <= segment_idx
            and abs(length_diff - shift) <= _MAX_EDITS - segment_idx
        ):
            length = f"(length(name) - ({length_diff}))"
            start, end = (
                f"{length} * {boundary} div {_MAX_EDITS + 1}"
                for boundary in (segment_idx, segment_idx + 1)
            )
            key_exprs.append(
                f"xxhash64({length}, {segment_idx}, substr(name, {start} + {shift + 1}, {end} - {start}))"
            )
    key_array = F.expr(f"array_distinct(array({', '.join(key_exprs)}))")
    return names_df.filter(F.length("name") >= _LONG_NAME_LENGTH).withColumn(
        "key", F.explode(key_array)
    )


def long_candidates(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Return candidate pairs of long names that share a segment, joining hot keys block by block."""
    probes_df = _segment_keys(ours, _MAX_EDITS)
    segments_df = _segment_keys(theirs, 0)
    key_counts_df = materialize(
        probes_df.union(segments_df).groupBy("key").count().filter("count > 1"),
        "segment-sizes",
    )
    num_blocks = F.ceil(F.col("count") / BLOCK_NAMES)

    def assign_blocks(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        block_ids = F.pmod("id", num_blocks).alias(block_col), F.explode(
            F.sequence(F.lit(0), num_blocks - 1)
        ).alias(other_block_col)
        blocked_df = join_skewed(
            key_counts_df, df, ["key"], sizes=key_counts_df
        ).select("key", "name", *block_ids)
        return repartition_for_parallelism(blocked_df, "key", "row", "column")

    right_df = assign_blocks(segments_df, "column", "row").withColumnRenamed(
        "name", "other_name"
    )
    return assign_blocks(probes_df, "row", "column").join(
        right_df.hint("merge"), ["key", "row", "column"]
    )


def match_within_two_edits(names_df: DataFrame, other_names_df: DataFrame) -> DataFrame:
    """Return all ``name`` and ``other_name`` pairs with an edit ``distance`` of at most two code points."""
    input_dfs = [
        df.toDF("name").withColumn("id", F.xxhash64("name"))
        for df in (names_df, other_names_df)
    ]
    short_df, long_df = (
        find_candidates(*input_dfs).select("name", "other_name")
        for find_candidates in (_find_short_name_candidates, long_candidates)
    )
    distances_df = short_df.union(long_df).withColumn(
        "distance", F.levenshtein("name", "other_name", _MAX_EDITS)
    )
    return distances_df.filter(F.col("distance") >= 0).distinct()
