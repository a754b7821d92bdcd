"""Pairwise comparison within groups, split into tiles of bounded size regardless of group size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import map_rows
from tieout.storage import materialize, get_shuffle_partitions

_MIN_BLOCK_SIZE = 4

# Takes the rows of two blocks; both arguments are the same list when a block is compared with itself.
TileComparator = Callable[[list, list], Iterable[tuple]]


def assign_blocks(
    members: DataFrame,
    id_column: str,
    block_fraction: Column,
    is_passive: Column | None = None,
    max_splits: int = _MIN_BLOCK_SIZE,
) -> DataFrame:
    """Add each member's ``block`` and its group's number of ``blocks``. Single-member groups are dropped.

    Args:
        members: Rows with a ``group`` column.
        id_column: The column hashed to assign members to blocks.
        block_fraction: The fraction of a block's capacity that a member uses.
        is_passive: Marks members that need not be compared with each other. Their blocks are
            numbered after the ``active`` ones.
        max_splits: The maximum number of parts a block may be split into to keep all tasks busy.
    """
    is_passive = F.lit(False) if is_passive is None else is_passive
    # A group that would have fewer tiles than there are tasks gets smaller blocks.
    target_blocks = math.sqrt(2 * get_shuffle_partitions(members.sparkSession))
    split_factor = F.greatest(
        F.least(target_blocks / F.sum(block_fraction), F.lit(max_splits)), F.lit(1)
    )
    n_active, n_passive = (
        F.least(
            F.ceil(split_factor * F.sum(F.when(condition, block_fraction))),
            F.count_if(condition),
        )
        for condition in (~is_passive, is_passive)
    )
    sizes = members.groupBy("group").agg(
        F.count("*").alias("count"),
        n_active.alias("active"),
        (n_active + n_passive).alias("blocks"),
    )
    # Joining to a materialized table lets adaptive execution split a skewed group.
    with_sizes = members.join(
        materialize(sizes.filter("count > 1").drop("count"), "group-sizes"), "group"
    )
    id_hash = F.xxhash64(id_column)
    n_active = F.col("active")
    block = F.when(
        is_passive, n_active + F.pmod(id_hash, F.col("blocks") - n_active)
    ).otherwise(F.pmod(id_hash, n_active))
    return with_sizes.withColumn("block", block)


def compare_blocks(
    blocked: DataFrame, compare: TileComparator, schema: str
) -> DataFrame:
    """Call ``compare`` within and between a group's blocks, covering each pair of members exactly once.

    Pairs of passive members are skipped.
    """
    last_block = F.expr("if(block < active, blocks, active) - 1")
    higher_block = F.greatest("block", "other")
    tiled = blocked.filter("active > 0").withColumn(
        "other", F.explode(F.sequence(F.lit(0), last_block))
    )
    tiled = tiled.withColumns(
        {
            "tile": F.shiftright(higher_block * (higher_block + 1), 1)
            + F.least("block", "other"),
            "side": F.signum(F.col("block") - F.col("other")).cast("int"),
        }
    )
    return map_tiles(tiled.drop("block", "blocks", "active", "other"), compare, schema)


def map_tiles(tiled: DataFrame, compare: TileComparator, schema: str) -> DataFrame:
    """Call ``compare`` for each ``group`` and ``tile``. A row's ``side`` is -1 (left), 1 (right) or 0 (both)."""

    def compare_partition(rows: Iterator) -> Iterator[tuple]:
        for _, tile in groupby(rows, attrgetter("group", "tile")):
            tile = list(tile)
            left = [row for row in tile if row.side <= 0]
            right = left if tile[0].side == 0 else [row for row in tile if row.side > 0]
            if left and right:
                yield from compare(left, right)

    # Assign a group's tiles to consecutive partitions. Hash partitioning would spread them unevenly.
    n_partitions = get_shuffle_partitions(tiled.sparkSession)
    partition_id = F.pmod(F.hash("group") + F.col("tile"), F.lit(n_partitions)).cast(
        "int"
    )
    return map_rows(
        tiled.repartitionById(n_partitions, partition_id).sortWithinPartitions(
            "group", "tile"
        ),
        compare_partition,
        schema,
    )
