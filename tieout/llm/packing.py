"""Pack tokenized documents into fixed-length training sequences.

Each document is split into full-length pieces and at most one shorter piece. Packing is planned on
the histogram of piece lengths, whose size is independent of the corpus, using shortest-pack-first
(Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021). The n-th piece of a
given length is then assigned to the plan's n-th slot for that length.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.llm.batches import map_rows
from tieout.llm.documents import nest_row, unnest_row
from tieout.llm.tokens import ID_BYTES, Vocabulary
from tieout.operators.ordering import add_window_columns
from tieout.storage import materialize, scratch

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A layout shared by ``packs`` sequences: ``runs`` of (length, repeats) totalling ``used`` tokens."""

    used: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, repeats: int, packs: int) -> PackingPattern:
        runs = Counter(dict(self.runs))
        runs[length] += repeats
        return PackingPattern(self.used + length * repeats, tuple(runs.items()), packs)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign piece lengths, longest first, to the shortest packs with enough free capacity.

    If no existing pack has room, open new packs and fill each with as many pieces of that length as fit.
    """
    pattern_heap: list[PackingPattern] = []
    empty_pattern = PackingPattern(0, (), 0)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and pattern_heap and pattern_heap[0].used + length <= capacity:
            pattern = heapq.heappop(pattern_heap)
            n_assigned = min(remaining, pattern.packs)
            remaining -= n_assigned
            heapq.heappush(pattern_heap, pattern.extended(length, 1, n_assigned))
            if n_assigned < pattern.packs:
                heapq.heappush(
                    pattern_heap, pattern._replace(packs=pattern.packs - n_assigned)
                )
        n_full_packs, remainder = divmod(remaining, capacity // length)
        if n_full_packs:
            heapq.heappush(
                pattern_heap,
                empty_pattern.extended(length, capacity // length, n_full_packs),
            )
        if remainder:
            heapq.heappush(pattern_heap, empty_pattern.extended(length, remainder, 1))
    return sorted(pattern_heap, reverse=True)


def _build_placement_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern run, with its range of piece ranks and its first sequence and offset."""
    rows, ranks, sequence_id = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = ranks[length]
            ranks[length] += pattern.packs * repeats
            rows.append(
                (length, first_rank, ranks[length], repeats, sequence_id, offset)
            )
            offset += length * repeats
        sequence_id += pattern.packs
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], pa.int64())
            for i, name in enumerate(_PLACEMENT_COLUMNS)
        }
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Each output row has ``doc_id``, the piece's ``start`` offset and ``length``, the document's token
    count ``doc_tokens``, and ``ids`` as little-endian unsigned 32-bit integers. Other columns are
    dropped. Null or empty text yields only ``end_id``, and long text yields multiple pieces. Null
    document ids pass through, duplicate rows yield duplicate pieces, and empty input yields empty output.

    Args:
        tokenizer_file: Tokenizer path, read only on the submitting machine. Defaults to
            ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    vocabulary = Vocabulary(path.read_text(encoding="utf-8"))
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_partition(rows: Iterator) -> Iterator[tuple]:
        encode = vocabulary.encoder()
        for doc_id, text in rows:
            ids = encode(text or "") + end_bytes
            n_tokens = len(ids) // ID_BYTES
            for start in range(0, n_tokens, capacity):
                piece = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                yield doc_id, start, len(piece) // ID_BYTES, n_tokens, piece

    return map_rows(docs.select("doc_id", "text"), tokenize_partition, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based with no gaps.

    Only ``length`` is required; a value that is null or outside 1 to ``capacity`` raises ``ValueError``.
    Pieces of equal length are ranked by row hash, which also randomizes document order, and duplicate
    rows each get their own slot. Each length is ranked in slices, so skewed lengths are safe. The
    sizes of the histogram and the broadcast plan are bounded by ``capacity`` alone. Existing columns
    with the output names are overwritten, and empty input yields empty output.
    """
    spark = pieces.sparkSession
    with scratch(spark) as persist_result:
        nested_df = materialize(
            nest_row(pieces, "length").withColumn("draw", F.xxhash64("row")), "pieces"
        )
        histogram = dict(
            nested_df.groupBy(
                F.when(F.col("length").between(1, capacity), F.col("length"))
            )
            .count()
            .collect()
        )
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length between 1 and {capacity}"
            )
        placements_df = spark.createDataFrame(
            _build_placement_table(plan_patterns(histogram, capacity))
        )
        assigned_df = (
            add_window_columns(nested_df, ["length"], ["draw"], {"number": F.lit(1)})
            .join(F.broadcast(placements_df), "length")
            .filter("number > first_rank AND number <= end_rank")
            .withColumn("place", F.expr("number - 1 - first_rank"))
        )
        new_columns = {
            "sequence_id": F.expr("first_sequence + place div repeats"),
            "offset": F.expr("first_offset + place % repeats * length"),
        }
        return persist_result(unnest_row(assigned_df, new_columns), "packed")


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its pieces' ``doc_ids`` and ``lengths`` in order.

    Token ids are padded to ``capacity`` unless the token count is a power of two.
    """
    parts = F.col("parts")
    sequences_df = packed.groupBy("sequence_id").agg(
        F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        ).alias("parts"),
        F.sum("length").alias("n_tokens"),
    )
    padded_byte_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * ID_BYTES
    )
    ids = F.aggregate(parts["ids"], F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            ids,
            padded_byte_length.cast("int"),
            F.lit(pad_id.to_bytes(ID_BYTES, "little")),
        ).alias("ids"),
        parts["doc_id"].alias("doc_ids"),
        parts["length"].alias("lengths"),
    )
