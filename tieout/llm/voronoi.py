"""An exact similarity join in the metric space of sets under the Jaccard distance.

Pivots partition a region into Voronoi cells. A set's *primary* cell is that of its nearest pivot. If
it is within the radius of a set in another cell, the triangle inequality puts that cell's pivot at
most twice the radius further from it than its own, so a *replica* (flagged in ``guest``) is added to
the cells within that window. Sets are replicated only to lower-numbered cells, and two replicas are
never compared, so each pair is compared exactly once. Cells are partitioned recursively until they
are small, or too dense for pivots to split, and are then joined in tiles. The sets within half the
radius of a dense region's centroid, its *core*, are all within the radius of each other, and are
linked without being compared.

See Jacox and Samet, "Metric Space Similarity Joins" (2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.shingles import compute_overlap_sizes
from tieout.llm.tiles import compare_blocks, assign_blocks, map_tiles
from tieout.storage import materialize

# Sampled pivots fill about this fraction of a block, so longer sets mean fewer pivots.
_PIVOT_SHARE = 0.25
_MIN_PIVOTS = 8
_TYPICAL_SET = 512
# Cell 0 has a virtual pivot at this distance from every set. It is the primary cell for outliers
# far from all real pivots, which would otherwise fall in every window.
_OUTER_DISTANCE = 0.6
_ROUNDING = 1e-9
_CELL_SCHEMA = (
    "group string, cell int, node long, n_shingles long, guest long, is_core boolean"
)


def similarity_join_by_region(
    members: DataFrame, sets: DataFrame, percent: int, leaf_size: int, block_sets: int
) -> DataFrame:
    """Join similar sets within each region, returning ``node``, a node it is ``connected`` to, and ``n_links``.

    Each tile emits a spanning forest and link counts rather than all matching pairs. Sum ``n_links``
    over a node's rows to get its total.

    Args:
        members: Each ``node`` with its ``n_shingles`` and its initial region as ``group``.
        sets: Each ``node`` with its packed ``shingles`` and ``copies``, the weight of a link to it.
        percent: The minimum Jaccard similarity, as a percentage, for two sets to be linked.
        leaf_size: Regions with more sets than this are partitioned further.
        block_sets: The approximate number of sets per block, fewer if they are long. A task
            compares two blocks at a time.
    """
    share = F.greatest(F.col("n_shingles") / _TYPICAL_SET, F.lit(1)) / block_sets
    # Bit n of ``guest`` marks a replica created at level n. Every level at least halves a region's
    # pair count, so a long has enough bits.
    members = members.select(
        F.col("group").cast("string"),
        "node",
        "n_shingles",
        F.lit(0).cast("long").alias("guest"),
    )
    members = materialize(members, "regions")
    leaves = []
    for level in range(63):
        large_regions = materialize(
            members.groupBy("group").count().filter(F.col("count") > leaf_size),
            "large-regions",
        )
        leaves.append(
            members.join(large_regions, "group", "left_anti").withColumn(
                "is_core", F.lit(False)
            )
        )
        if large_regions.isEmpty():
            break
        cells = _divide(
            members.join(large_regions, "group", "left_semi"),
            sets,
            share,
            1 - percent / 100,
            level,
        )
        pair_counts = (
            cells.groupBy("group", "cell")
            .count()
            .groupBy("group")
            .agg(F.sum(F.pow("count", 2)).alias("pairs"))
        )
        split_regions = pair_counts.join(large_regions, "group").filter(
            2 * F.col("pairs") <= F.pow("count", 2)
        )
        split_regions = materialize(split_regions.select("group"), "divided-regions")
        primary_rows = cells.filter(F.bit_get("guest", F.lit(level)) == 0).drop("cell")
        leaves.append(primary_rows.join(split_regions, "group", "left_anti"))
        if split_regions.isEmpty():
            break
        members = cells.join(split_regions, "group").withColumn(
            "group", F.concat_ws("/", "group", "cell")
        )
        members = materialize(members.drop("cell", "is_core"), "regions")

    members = materialize(reduce(DataFrame.unionByName, leaves), "final-regions")
    blocked = assign_blocks(members, "node", share, F.col("is_core")).join(sets, "node")
    edges = compare_blocks(
        blocked,
        partial(_build_spanning_forest, percent=percent),
        "node long, connected long, n_links long",
    )
    return edges.union(
        _build_core_edges(
            members.filter("is_core").join(sets.select("node", "copies"), "node")
        )
    )


def _build_core_edges(core_members: DataFrame) -> DataFrame:
    totals = core_members.groupBy("group").agg(
        F.min("node").alias("lowest"), F.sum("copies").alias("total")
    )
    return core_members.join(materialize(totals, "cores"), "group").select(
        "node", "lowest", F.expr("total - copies")
    )


def _divide(
    members: DataFrame, sets: DataFrame, share: Column, radius: float, level: int
) -> DataFrame:
    """Partition regions into Voronoi cells, with one row per member and primary or replica ``cell``."""
    sets = sets.select("node", "shingles")
    blocked = materialize(
        assign_blocks(members, "node", share).join(sets, "node"), "region-blocks"
    )
    node_hash = F.xxhash64(F.lit(level), "node")
    pivots = (
        blocked.groupBy(
            "group",
            "blocks",
            F.pmod(
                node_hash, F.greatest(F.ceil(_PIVOT_SHARE / share), F.lit(_MIN_PIVOTS))
            ),
        )
        .agg(
            F.min(node_hash).alias("node"),
            F.min_by("shingles", node_hash).alias("shingles"),
        )
        .select(
            "group",
            "node",
            "shingles",
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("tile"),
        )
    )
    tiled = blocked.withColumnRenamed("block", "tile").withColumn("side", F.lit(-1))
    tiled = tiled.unionByName(
        pivots.withColumn("side", F.lit(1)), allowMissingColumns=True
    )
    assign = partial(_assign_to_cells, radius=radius, level=level)
    return materialize(map_tiles(tiled, assign, _CELL_SCHEMA), "cells")


def _jaccard_distances(left: list, right: list) -> np.ndarray:
    intersections, unions = compute_overlap_sizes(
        [row.shingles for row in left], [row.shingles for row in right]
    )
    return 1 - intersections / unions


def _assign_to_cells(
    members: list, drawn: list, radius: float, level: int
) -> Iterator[tuple]:
    # Nearby pivots would only replicate sets between their cells. Every block of the region gets
    # the same candidate pivots and prunes them identically.
    drawn = sorted(drawn, key=lambda row: row.node)
    pivot_distances = _jaccard_distances(drawn, drawn)
    pivot_indices = []
    for i in range(len(drawn)):
        if np.all(pivot_distances[i, pivot_indices] > _OUTER_DISTANCE):
            pivot_indices.append(i)

    distances = np.insert(
        _jaccard_distances(members, [drawn[i] for i in pivot_indices]),
        0,
        _OUTER_DISTANCE,
        axis=1,
    )
    cells = np.arange(distances.shape[1])
    primary_cells = distances.argmin(axis=1)
    # The distance to the virtual pivot is constant, which halves its window.
    windows = np.where(cells == 0, radius, 2 * radius) + _ROUNDING
    is_assigned = (distances - distances.min(axis=1, keepdims=True) <= windows) & (
        cells <= primary_cells[:, None]
    )
    is_central = _distances_to_centroid(members, drawn) < radius / 2 - _ROUNDING
    for row_index, cell in np.argwhere(is_assigned).tolist():
        row = members[row_index]
        replica_bits = row.guest | int(cell != primary_cells[row_index]) << level
        yield row.group, cell, row.node, row.n_shingles, replica_bits, bool(
            is_central[row_index]
        ) and not row.guest


def _distances_to_centroid(members: list, drawn: list) -> np.ndarray:
    """Return each member's distance to the centroid: the shingles in a majority of the sampled sets."""
    shingles, counts = np.unique(
        np.frombuffer(b"".join(row.shingles for row in drawn), np.uint64),
        return_counts=True,
    )
    intersections, unions = compute_overlap_sizes(
        [row.shingles for row in members], [shingles[2 * counts > len(drawn)].tobytes()]
    )
    return 1 - (intersections / unions)[:, 0]


def _build_spanning_forest(left: list, right: list, percent: int) -> Iterator[tuple]:
    intersections, unions = compute_overlap_sizes(
        [row.shingles for row in left], [row.shingles for row in right]
    )
    shared_replica_bits = np.bitwise_and.outer(
        [row.guest for row in left], [row.guest for row in right]
    )
    linked = (100 * intersections >= percent * unions) & (shared_replica_bits == 0)
    if right is left:
        rows, adjacency = left, linked & ~np.eye(len(left), dtype=bool)
    else:
        rows, adjacency = left + right, np.pad(
            linked, ((0, len(right)), (len(left), 0))
        )
        adjacency |= adjacency.T

    nodes, copies = np.array([(row.node, row.copies) for row in rows]).T
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        component = frontier = np.arange(len(rows)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~component
            component = component | frontier
        unvisited &= ~component
        min_node = int(nodes[component].min())
        for row_index in np.flatnonzero(component):
            yield rows[row_index].node, min_node, int(
                copies[adjacency[row_index]].sum()
            )
