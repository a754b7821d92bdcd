"""Distributed 3SUM: find three lines that sum to a target difference, in groups of any size.

A line's *residue class* is a weighted sum of its amounts modulo a prime, so the classes of three
lines add up to the class of their sum. Two classes therefore determine the third, and each such
combination forms a *tile* that one task searches independently. The prime grows with the group
size to keep tiles small.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import MEASURES, SCALE_FACTOR, prefix_measures
from tieout.functions.comparison import all_of
from tieout.operators.joins import join_skewed
from tieout.storage import materialize, repartition_for_parallelism

CLASS_LINES = 512

# Candidate moduli: 1, and primes just below powers of two. Round amounts would skew 2, 3 and 5.
_PRIMES = (1, 7, 13, 31, 61, 127, 251, 509, 1021, 2039, 4093, 8191, 16381, 32749, 65521)
# Arbitrary odd weights for a linear hash of a line's three amounts: hash(a + b) = hash(a) + hash(b).
_WEIGHTS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64
)
_PAIR_BATCH_SIZE = 1 << 18


def find_matching_triples(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return at least one matching triple, as a ``lines`` array, for each group that has one.

    Each input row must have ``line``, the measures, and its group's ``diff_<measure>`` columns.
    """
    search_udf = F.arrow_udf(_search_tiles, "array<array<int>>")
    matches = build_search_tiles(lines, keys).withColumn(
        "places", F.explode(search_udf("all.units", "all.class", "tile", "wanted"))
    )
    return matches.select(
        *keys, F.transform("places", lambda i: F.get("all", i)["line"]).alias("lines")
    )


def build_search_tiles(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the lines of each ``tile`` into ``all``, pruning lines that cannot reach the target sum."""
    lines = materialize(lines, "unexplained-lines")
    group_stats = lines.groupBy(*keys).agg(
        F.count("*").alias("count"),
        *(
            F.struct(F.min(m).alias("low"), F.max(m).alias("high")).alias(f"range_{m}")
            for m in MEASURES
        ),
    )
    is_feasible = all_of(
        (F.col(f"diff_{m}") - F.col(m)).between(
            2 * F.col(f"range_{m}.low"), 2 * F.col(f"range_{m}.high")
        )
        for m in MEASURES
    )
    prime_candidates = (
        F.when(F.col("count") <= prime * CLASS_LINES, prime) for prime in _PRIMES
    )
    prime = F.col("prime")
    line_class = F.col("class")
    second_class = F.col("second")
    third_class = F.pmod(
        _residue_class(F.col("wanted"), prime) - line_class - second_class, prime
    )
    tiled_lines = (
        join_skewed(group_stats, lines, keys, sizes=group_stats)
        .filter(is_feasible)
        .withColumns(
            {
                "units": _to_integer_units(MEASURES),
                "wanted": _to_integer_units(prefix_measures("diff")),
            }
        )
        .withColumn("prime", F.coalesce(*prime_candidates, F.lit(_PRIMES[-1])))
        .withColumn("class", _residue_class(F.col("units"), prime))
        .withColumn("second", F.explode(F.sequence(F.lit(0), prime - 1)))
        .filter(second_class <= third_class)
        .select(
            *keys,
            "wanted",
            "line",
            "units",
            line_class,
            F.sort_array(F.array(line_class, second_class, third_class)).alias("tile"),
        )
    )
    tiles = repartition_for_parallelism(tiled_lines, *keys, "tile").groupBy(
        *keys, "tile", "wanted"
    )
    return tiles.agg(
        F.sort_array(F.collect_list(F.struct("line", "units", "class"))).alias("all")
    )


def _to_integer_units(col_names: Sequence[str]) -> Column:
    return F.array(
        *((F.col(name) * SCALE_FACTOR).try_cast("bigint") for name in col_names)
    )


def _residue_class(units: Column, prime: Column) -> Column:
    """Return the weighted sum of ``units`` modulo ``prime``.

    None of the primes divides any sum of the weights 1, 2 and 3, so lines with the same amount in
    several measures are still distributed across classes.
    """
    return F.pmod(
        sum(F.pmod(units[i], prime) * (i + 1) for i in range(len(MEASURES))), prime
    )


def _search_tiles(
    units: pa.Array, classes: pa.Array, tiles: pa.Array, wanted: pa.Array
) -> pa.Array:
    """Return a list of at most one matching index triple for each tile."""
    matches = [
        _find_first_triple(*(np.array(value.as_py()) for value in row))
        for row in zip(units, classes, tiles, wanted)
    ]
    return pa.array(matches, pa.list_(pa.list_(pa.int32())))


def _find_first_triple(
    units: np.ndarray, classes: np.ndarray, tile: np.ndarray, wanted: np.ndarray
) -> list:
    hashes = units.view(np.uint64) @ _WEIGHTS
    first_indices, second_indices, third_indices = (
        np.flatnonzero(classes == residue) for residue in tile
    )
    if not len(third_indices):
        return []
    third_indices = third_indices[np.argsort(hashes[third_indices], kind="stable")]
    sorted_hashes = hashes[third_indices]
    for batch in np.array_split(
        first_indices, len(first_indices) * len(second_indices) // _PAIR_BATCH_SIZE + 1
    ):
        complements = (
            wanted.view(np.uint64) @ _WEIGHTS
            - hashes[batch, None]
            - hashes[second_indices]
        )
        for i, j in np.argwhere(
            sorted_hashes.take(sorted_hashes.searchsorted(complements), mode="clip")
            == complements
        ):
            for third_index in third_indices[sorted_hashes == complements[i, j]]:
                triple = sorted(
                    {int(batch[i]), int(second_indices[j]), int(third_index)}
                )
                if len(triple) == 3 and np.array_equal(
                    units[triple].sum(axis=0), wanted
                ):
                    return [triple]
    return []
