"""Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus.

The edit distance allowed for a near duplicate grows with line length. Only lines of similar length
can match, so the distinct lines are range-partitioned by length into blocks of bounded size. A task
indexes one block for the edit-distance join in ``segment_join``, then probes the index with lines from
later blocks that are close enough in length. A large corpus is materialized once, compressed, and joined
in *waves* of adjacent blocks, so that only part of its text is held in shuffle files at any time.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import accumulate, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import map_batches, small_batches
from tieout.llm.documents import nest_row, document_key, unnest_row
from tieout.llm.segment_join import EditBound, SegmentIndex
from tieout.operators.joins import estimate_size_bytes
from tieout.storage import (
    run_concurrently,
    materialize,
    scratch,
    get_shuffle_partitions,
)

_BROADCAST_BYTES = 16 << 20
_BLOCK_LINES = 1 << 17
_TYPICAL_LINE_LENGTH = 512
# Per-line overhead in addition to its text, in characters.
_LINE_OVERHEAD = 96
_MIN_BLOCKS = 16
_BUCKETS_PER_DOUBLING = 96
_MAX_BUCKETS_PER_BLOCK = _BUCKETS_PER_DOUBLING // 4
# Maximum replication of the distinct lines in a single shuffle. Above it, they are materialized and joined in waves.
_MAX_SINGLE_PASS_REPLICATION = 1.5
_REPLICATION_PER_WAVE = 0.25
# Overlap waves so that one can start while another's last tasks finish.
_MAX_CONCURRENT_WAVES = 2
# A block with more than this many blocks of probe lines is indexed by several tasks, which split the probe side.
_PROBE_BLOCKS = 8
_NUM_TEXT_SLICES = 3
# Small Parquet pages sorted by length let each wave skip most lines outside its range.
_LINE_WRITE_OPTIONS = {"compression": "zstd", "parquet.page.row.count.limit": "512"}
_LOCATION_TYPE = "struct<doc_id: long, text_hash: long, line_no: int>"
_LOCATION_FIELDS = ("doc_id", "text_hash", "line_no")


def _is_non_blank(line: Column) -> Column:
    """Check for any character other than ASCII whitespace. The first byte usually short-circuits the regex."""
    return (line >= "!") | line.rlike(r"[^ \t-\r]")


def find_repeated_lines(
    docs: DataFrame, bound: EditBound = EditBound(), block_lines: int = _BLOCK_LINES
) -> DataFrame:
    """Return each duplicate line's location as ``place``, the ``earlier`` location it matches, and ``is_exact``.

    A location consists of ``doc_id``, ``text_hash`` and a zero-based ``line_no``, and sorts in that
    order. An exact duplicate points to the line's first occurrence. A first occurrence is a near duplicate
    if any earlier line is within the edit bound, even another duplicate, and points to the earliest match.

    Args:
        block_lines: Size of the blocks in which similar-length lines are joined, in lines of typical length.
    """
    with scratch(docs.sparkSession) as persist_result, small_batches(docs.sparkSession):
        exact_dups, bucket_stats = _find_exact_duplicates(docs, bound)
        near_dups = _find_near_duplicates(
            _get_distinct_lines(docs, exact_dups), bucket_stats, bound, block_lines
        )
        return persist_result(
            exact_dups.unionByName(near_dups.withColumn("is_exact", F.lit(False))),
            "line-repeats",
        )


def _find_exact_duplicates(docs: DataFrame, bound: EditBound) -> tuple[DataFrame, list]:
    """Return the exact duplicates and the ``_collect_bucket_weights`` result for the distinct lines."""
    exploded = docs.select(
        document_key(), F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = exploded.filter(_is_non_blank(F.col("line"))).select(
        F.struct("document.*", "line_no").alias("place"), "line"
    )
    with scratch(docs.sparkSession) as persist_result:
        # Use two hashes, since a single 64-bit hash would have collisions across a hundred billion lines.
        hash_columns = F.xxhash64("line").alias("hash"), F.xxhash64(
            F.lit(1), "line"
        ).alias("check")
        digests = materialize(
            lines.select("place", *hash_columns, F.length("line").alias("length")),
            "line-digests",
        )
        line_stats = digests.groupBy("hash", "check").agg(
            F.min("place").alias("earlier"),
            F.count("*").alias("count"),
            F.min("length").alias("length"),
        )
        line_stats = materialize(line_stats, "distinct-lines")
        dups = (
            digests.drop("length")
            .join(line_stats.filter("count > 1"), ["hash", "check"])
            .filter("earlier < place")
        )
        dups = persist_result(
            dups.select("place", "earlier", F.lit(True).alias("is_exact")),
            "exact-repeats",
        )
        return dups, _collect_bucket_weights(line_stats, bound)


def _get_distinct_lines(docs: DataFrame, exact_dups: DataFrame) -> list[DataFrame]:
    """Return each non-blank ``line`` and its location, excluding exact duplicates, in slices to compute one by one."""
    doc_dups = exact_dups.groupBy(
        F.struct("place.doc_id", "place.text_hash").alias("document")
    )
    doc_dups = materialize(
        doc_dups.agg(F.collect_set("place.line_no").alias("repeated")),
        "repeated-places",
    )
    # A hash join avoids sorting all texts. Broadcast the duplicates if they are small enough, to skip the shuffle too.
    can_broadcast = estimate_size_bytes(doc_dups) <= _BROADCAST_BYTES
    join_hint, n_slices = (
        ("broadcast", 1) if can_broadcast else ("shuffle_hash", _NUM_TEXT_SLICES)
    )
    line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("repeated", F.array())
    )
    line = F.get("lines", F.col("line_no"))

    def get_slice_lines(slice_id: int) -> DataFrame:
        in_slice = (
            F.pmod(F.xxhash64("document"), F.lit(n_slices)) == slice_id
            if n_slices > 1
            else F.lit(True)
        )
        texts = docs.select(document_key(), "text").filter(in_slice)
        texts = texts.join(
            doc_dups.filter(in_slice).hint(join_hint), "document", "left"
        )
        exploded = texts.withColumn("lines", F.split("text", "\n")).withColumn(
            "line_no", F.explode(line_numbers)
        )
        return exploded.filter(_is_non_blank(line)).select(
            "document.*", "line_no", line.alias("line")
        )

    return list(map(get_slice_lines, range(n_slices)))


def _length_bucket(length: Column) -> Column:
    return F.floor(F.log2(length) * _BUCKETS_PER_DOUBLING).cast("int")


def _min_match_bucket(length: Column, bound: EditBound) -> Column:
    """Return the length bucket of a line's shortest possible match."""
    return _length_bucket(length - F.floor(length / (bound.chars_per_edit + 1)))


def _collect_bucket_weights(lines: DataFrame, bound: EditBound) -> list:
    """Collect each length bucket's id, lowest matching bucket and weight. Returns at most a few thousand rows."""
    length = F.col("length")
    buckets = lines.filter(length >= bound.chars_per_edit).groupBy(
        _length_bucket(length)
    )
    return sorted(
        buckets.agg(
            F.min(_min_match_bucket(length, bound)), F.sum(length + _LINE_OVERHEAD)
        ).collect()
    )


def _estimate_block_loads(
    bucket_stats: list, offsets: list[int], block_size: int
) -> np.ndarray:
    """Estimate each block's load: the total weight of its indexed lines and probe lines."""
    buckets, min_buckets, weights = np.array(bucket_stats, np.int64).reshape(-1, 3).T
    edges = np.arange(offsets[-1] // block_size + 1) * block_size
    weight_before = np.interp(
        edges, offsets, np.bincount(buckets + 1, weights, len(offsets)).cumsum()
    )
    return (
        np.append(0, weights.cumsum())[
            np.take(offsets, min_buckets).searchsorted(edges + block_size)
        ]
        - weight_before
    )


def _plan_waves(loads: np.ndarray, max_load: float) -> list[range]:
    """Group consecutive blocks into waves of at most ``max_load``. An oversized block gets its own wave."""
    wave_starts, wave_load = [0], 0
    for block, load in enumerate(loads):
        if wave_load and load and wave_load + load > max_load:
            wave_starts.append(block)
            wave_load = 0
        wave_load += load
    return [range(*endpoints) for endpoints in pairwise([*wave_starts, len(loads)])]


def _find_near_duplicates(
    slices: list[DataFrame], bucket_stats: list, bound: EditBound, block_lines: int
) -> DataFrame:
    spark = slices[0].sparkSession
    length = F.col("length")
    max_block_size = block_lines * _TYPICAL_LINE_LENGTH
    slices = [
        df.withColumn("length", F.length("line")).filter(length >= bound.chars_per_edit)
        for df in slices
    ]
    bucket = _length_bucket(length)
    min_bucket = _min_match_bucket(length, bound)
    weights = {bucket_id: weight for bucket_id, _, weight in bucket_stats}
    total_weight = sum(weights.values())
    block_size = min(max_block_size, total_weight // _MIN_BLOCKS + 1)
    # Pad sparse buckets so that lines of very different lengths do not end up in the same block.
    spans = (
        max(weights.get(i, 0), block_size // _MAX_BUCKETS_PER_BLOCK)
        for i in range(max(weights, default=0) + 1)
    )
    offsets = list(accumulate(spans, initial=0))
    loads = _estimate_block_loads(bucket_stats, offsets, block_size)
    waves = [range(len(loads))]
    if len(slices) > 1 or loads.sum() > _MAX_SINGLE_PASS_REPLICATION * max(
        total_weight, max_block_size
    ):
        waves = _plan_waves(
            loads, max(_REPLICATION_PER_WAVE * total_weight, max_block_size)
        )
        slices = [
            materialize(
                df.sortWithinPartitions(length), "lines", options=_LINE_WRITE_OPTIONS
            )
            for df in slices
        ]

    # Buckets cover contiguous offset ranges sized by weight. Each line is hashed to an offset within its bucket.
    offset = partial(F.get, F.expr(f"array({'L, '.join(map(str, offsets))}L)"))
    home_block = F.floor(
        (
            offset(bucket)
            + F.pmod(F.xxhash64(*_LOCATION_FIELDS), offset(bucket + 1) - offset(bucket))
        )
        / block_size
    )
    lines = reduce(DataFrame.union, slices).withColumns(
        {"home": home_block, "first": F.floor(offset(min_bucket) / block_size)}
    )

    def join_wave(blocks: range) -> DataFrame:
        min_len = math.floor(
            2
            ** (
                (bisect_right(offsets, blocks.start * block_size) - 1)
                / _BUCKETS_PER_DOUBLING
            )
        )
        max_len = math.ceil(
            2
            ** (bisect_left(offsets, blocks.stop * block_size) / _BUCKETS_PER_DOUBLING)
        )
        n_shards = max(
            math.ceil((loads[blocks].max() / block_size - 1) / _PROBE_BLOCKS), 1
        )
        return _join_wave(
            lines.filter(length.between(min_len, max_len + bound.edits(max_len))),
            blocks,
            n_shards,
            bound,
        )

    workers = [
        partial(list, map(join_wave, waves[i::_MAX_CONCURRENT_WAVES]))
        for i in range(_MAX_CONCURRENT_WAVES)
    ]
    matches = reduce(DataFrame.union, chain(*run_concurrently(spark, workers)))
    return matches.groupBy("place").agg(F.min("earlier").alias("earlier"))


def _join_wave(
    lines: DataFrame, blocks: range, shares: int, bound: EditBound
) -> DataFrame:
    """Find the matches in a range of blocks, splitting each block's probe side into ``shares`` shards.

    A line is indexed in every shard of its ``home`` block, and probes one shard of each earlier block
    starting at ``first``.
    """
    first_block = F.greatest("first", F.lit(blocks[0]))
    last_block = F.least("home", F.lit(blocks[-1]))
    is_probe = F.col("block") != F.col("home")
    probe_shard = F.array(F.pmod(F.hash(*_LOCATION_FIELDS), F.lit(shares)))
    all_shards = F.sequence(F.lit(0), F.lit(shares - 1))
    rows = lines.filter(first_block <= last_block).withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    rows = rows.withColumn(
        "share", F.explode(F.when(is_probe, probe_shard).otherwise(all_shards))
    )
    phase = 2 * (
        (F.col("block") - blocks[0]) * shares + F.col("share")
    ) + is_probe.cast("int")
    n_partitions = min(get_shuffle_partitions(lines.sparkSession), len(blocks) * shares)
    rows = (
        rows.select(phase.alias("turn"), *_LOCATION_FIELDS, "line")
        .repartitionById(n_partitions, F.expr("int(turn div 2)"))
        .sortWithinPartitions("turn", *_LOCATION_FIELDS)
        .select(
            "turn",
            F.struct(*_LOCATION_FIELDS).cast(_LOCATION_TYPE).alias("place"),
            "line",
        )
    )
    matches = map_batches(
        rows,
        partial(_join_blocks, bound, shares),
        f"place {_LOCATION_TYPE}, earlier {_LOCATION_TYPE}",
    )
    return materialize(matches, "matches")


def _encode_sort_keys(locations: pa.StructArray) -> np.ndarray:
    """Encode locations as order-preserving byte strings."""
    doc_id, *others = locations.flatten()
    fields = [
        field.to_numpy(zero_copy_only=False)
        for field in (doc_id.is_valid(), doc_id.fill_null(0), *others)
    ]
    return (
        (np.column_stack(fields) ^ np.iinfo(np.int64).min)
        .astype(">i8")
        .view("S32")
        .ravel()
    )


def _split_batches_by_turn(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(
            np.diff(batch["turn"].to_numpy(), prepend=-1, append=-1)
        )
        yield from (batch[start:end] for start, end in pairwise(boundaries.tolist()))


def _join_blocks(
    bound: EditBound, shares: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(place, earlier)`` pairs within the edit bound, including each line's earliest match in this partition.

    ``turn`` numbers the join phases: a block's build side arrives in an even phase and its probe side in
    the next, both sorted by location. Each of a block's ``shares`` shards has one such pair of phases,
    and the block is self-joined only in the first shard.
    """
    build_phase = None
    pair_dtype = np.dtype((np.int64, 2))
    names = ["place", "earlier"]
    for phase, phase_batches in groupby(
        _split_batches_by_turn(batches), lambda batch: batch["turn"][0].as_py()
    ):
        if phase % 2 == 0:
            # Free the previous block's memory before loading this one.
            build_side = index = None
            build_side = pa.Table.from_batches(phase_batches)
            build_phase = phase
            locations = build_side["place"].combine_chunks()
            index = SegmentIndex(build_side["line"], bound)
            sort_keys = _encode_sort_keys(locations)
            if phase % (2 * shares):
                continue
            probe_idx, match_idx = np.fromiter(
                index.first_matches(build_side["line"], np.arange(len(build_side))),
                pair_dtype,
            ).T
            # Exclude self-matches caused by duplicate input rows.
            yield pa.record_batch(
                [locations.take(probe_idx), locations.take(match_idx)], names
            ).filter(sort_keys[probe_idx] != sort_keys[match_idx])
        elif phase - 1 == build_phase:
            for probes in phase_batches:
                limits = sort_keys.searchsorted(_encode_sort_keys(probes["place"]))
                probe_idx, build_idx = np.fromiter(
                    index.first_matches(probes["line"], limits, both_ways=True),
                    pair_dtype,
                ).T
                matched = [probes["place"].take(probe_idx), locations.take(build_idx)]
                probe_is_later = build_idx < limits[probe_idx]
                yield pa.record_batch(matched, names).filter(probe_is_later)
                yield pa.record_batch(matched[::-1], names).filter(~probe_is_later)


def remove_repeated_lines(
    docs: DataFrame, bound: EditBound = EditBound(), block_lines: int = _BLOCK_LINES
) -> DataFrame:
    """Remove the lines found by ``find_repeated_lines`` from ``text``, and add ``n_lines``, ``n_exact`` and ``n_near``.

    Text is split on line feeds, and whole lines are compared by code point. Blank lines are always
    kept and are not counted. Null text stays null, and text with every line removed becomes empty.
    Among identical lines, the one in the document with the smallest id (nulls first) is kept. Rows with
    the same id and text count as one document and get the same result. Existing columns with the
    output names are overwritten. Empty input returns an empty DataFrame.
    """
    with scratch(docs.sparkSession) as persist_result:
        dups = find_repeated_lines(docs, bound, block_lines)
        removals = dups.groupBy(
            F.struct("place.doc_id", "place.text_hash").alias("document")
        ).agg(
            F.collect_set("place.line_no").alias("removed"),
            F.size(
                F.collect_set(F.when(F.col("is_exact"), F.col("place.line_no")))
            ).alias("n_exact"),
        )
        removals = persist_result(removals, "line-removals")

    def coalesce_count(value: Column) -> Column:
        return F.coalesce(value, F.lit(0)).cast("long")

    lines = F.col("lines")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "removed"
    )
    output_columns = {
        "text": F.coalesce(
            F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n"),
            "row.text",
        ),
        "n_lines": coalesce_count(F.size(F.filter(lines, _is_non_blank))),
        "n_exact": coalesce_count(F.col("n_exact")),
        "n_near": coalesce_count(F.size("removed") - F.col("n_exact")),
    }
    joined = nest_row(docs, document_key()).join(removals, "document", "left")
    return unnest_row(
        joined.withColumn("lines", F.split("row.text", "\n")), output_columns
    )
