"""Find each line's first near-duplicate within a task, using a segment-based edit distance join.

A line allowed ``k`` edits is split into ``k + 1`` segments, so any match must contain at least one
unchanged (Li et al., "Pass-Join", 2011). Lines are indexed by their segments, and the index is
probed with all substrings of each line. Candidate pairs are then verified by edit distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tieout.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    hash_bigrams,
    pairs_within_edits,
    compute_sketches,
)

_TEXT_AT_ONCE = 1 << 20
_HASHES_PER_BATCH = 1 << 14
_CANDIDATES_PER_BATCH = 1 << 18
# Sentinel offset for a key repeated within a line, so candidates are generated per key, not per occurrence.
_ANY_POSITION = -1
_HEAD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TAIL_FACTOR = np.uint64(0xBF58476D1CE4E5B9)

# Takes two parallel index arrays and returns a boolean mask of the pairs that pass.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
Lines = Sequence[str] | pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class EditBound:
    """An uncapped edit distance threshold: one edit per ``chars_per_edit`` characters of the shorter line."""

    chars_per_edit: int = 16

    def edits(self, length: int | np.ndarray) -> int | np.ndarray:
        return length // self.chars_per_edit


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the zero-based position within each group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, _concat_ranges(0, counts)


def _concat_ranges(
    starts: np.ndarray | int, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` values that begin at ``starts[i]`` and advance by ``step``."""
    values = np.repeat(starts - (np.cumsum(counts) - counts) * step, counts)
    values += np.arange(0, len(values) * step, step)
    return values


def _slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes sum to roughly ``target_size``."""
    batch_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*batch_starts.tolist(), len(sizes)]))


def _deduplicate_line_keys(
    keys: np.ndarray, lines: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent entries with the same key and line, setting the merged start to ``_ANY_POSITION``."""
    is_first = np.ones(len(keys) + 1, bool)
    is_first[1:-1] = (keys[1:] != keys[:-1]) | (lines[1:] != lines[:-1])
    return tuple(
        values[is_first[:-1]]
        for values in (keys, lines, np.where(is_first[1:], starts, _ANY_POSITION))
    )


def _to_arrow_lines(lines: Lines) -> tuple[pa.Array | pa.ChunkedArray, np.ndarray]:
    """Return the lines as an Arrow UTF-8 array, far more compact than Python strings, and their lengths."""
    if not isinstance(lines, (pa.Array, pa.ChunkedArray)):
        lines = pa.array(lines, pa.large_string())
    return lines, pc.utf8_length(lines).to_numpy().astype(np.int64)


class _LineBuffer:
    """A batch of lines concatenated for vectorized substring hashing."""

    def __init__(self, lines: Sequence[str], lengths: np.ndarray, piece_width: int):
        self.lines = lines
        self.lengths = lengths
        self.piece = piece_width
        self.starts = np.cumsum(lengths) - lengths
        self.size = int(lengths.sum())
        # Truncate each character to a byte, so one uint64 holds the eight characters starting at a position.
        char_codes = np.frombuffer(
            "".join([*lines, " " * 8]).encode("utf-32-le"), "<u4"
        ).astype(np.uint8)
        self.words = np.ndarray(self.size, "<u8", char_codes, strides=1)

    def positions(self, width: int) -> Iterator[slice]:
        """Yield the start positions of all substrings of this width, in slices that fit the CPU cache."""
        end = self.size - width + 1
        return (
            slice(start, min(start + _HASHES_PER_BATCH, end))
            for start in range(0, end, _HASHES_PER_BATCH)
        )

    def keys(self, positions: np.ndarray | slice, width: int) -> np.ndarray:
        """Hash each substring's first and last eight characters. The high bits are the best mixed."""
        if width <= 8:
            return (
                self.words[positions].copy() & ((1 << 8 * width) - 1)
            ) * _HEAD_FACTOR
        return (
            self.words[positions].copy() * _HEAD_FACTOR
            + self.words[width - 8 :][positions].copy() * _TAIL_FACTOR
        )

    def pieces(self, positions: np.ndarray | slice) -> np.ndarray:
        return (self.keys(positions, self.piece) >> 48).view(np.int64)

    @cached_property
    def has_piece(self) -> np.ndarray:
        """A membership filter, true at ``8 * line_start + piece_hash`` for every piece (q-gram) of a line."""
        is_present = np.zeros(8 * self.size + (1 << 16), bool)
        base_offsets = np.repeat(8 * self.starts, self.lengths)
        for positions in self.positions(self.piece):
            is_present[self.pieces(positions) + base_offsets[positions]] = True
        return is_present


class SegmentIndex:
    """An inverted index of line segments, sorted by key and then by line."""

    def __init__(self, lines: Lines, bound: EditBound):
        (self.lines, self.lengths), self.bound = _to_arrow_lines(lines), bound
        segment_counts = bound.edits(self.lengths) + 1
        # Truncate all segments to the shortest length, so probing needs only one substring width.
        self.width = int((self.lengths // segment_counts).min())
        if not self.width:
            raise ValueError("A line must have more characters than it may take edits")
        self.piece = min(bound.chars_per_edit // 3 + 1, 8)
        self.first_pieces = (
            np.cumsum(self.lengths // self.piece) - self.lengths // self.piece
        )
        self._cut(segment_counts)
        self.keys, self.owners, self.starts = _deduplicate_line_keys(
            self.keys, self.owners, self.starts
        )
        # Key prefix tables reject most substrings without a search and give the rest a starting entry.
        prefix_bits = min(len(self.keys).bit_length(), 28)
        self.shift = 28 - prefix_bits
        self.is_used = np.zeros(1 << prefix_bits, np.uint16)
        self.first_entries = np.zeros(1 << prefix_bits, np.int32)
        for start in reversed(range(0, len(self.keys), _CANDIDATES_PER_BATCH)):
            slots = (
                self.keys[start : start + _CANDIDATES_PER_BATCH] >> self.shift
            ).astype(np.int64)
            bucket_starts = np.flatnonzero(np.diff(slots >> 4, prepend=-1))
            self.is_used[slots[bucket_starts] >> 4] |= np.bitwise_or.reduceat(
                1 << (slots & 15).astype(np.uint16), bucket_starts
            )
            self.first_entries[slots[bucket_starts] >> 4] = start + bucket_starts
        self.is_unmatched = np.ones(len(lines), bool)

    def _runs(self, lines: Lines) -> Iterator[tuple[slice, _LineBuffer]]:
        lines, lengths = _to_arrow_lines(lines)
        for batch in _slice_by_size(lengths, _TEXT_AT_ONCE):
            yield batch, _LineBuffer(
                lines[batch].to_numpy(zero_copy_only=False), lengths[batch], self.piece
            )

    def _cut(self, segment_counts: np.ndarray) -> None:
        """Split the lines to populate ``pieces`` and the 32-bit segment ``keys`` with their ``owners`` and ``starts``."""
        keys, self.starts = np.empty(segment_counts.sum(), "<u8"), np.empty(
            segment_counts.sum(), np.int32
        )
        self.pieces, n_written = (
            np.empty((self.lengths // self.piece).sum(), np.uint16),
            0,
        )
        # Store the segment index in each key's low 32 bits, so sorting also yields the permutation.
        order, high_bits = keys.view("<u4").reshape(-1, 2).T
        for batch, buffer in self._runs(self.lines):
            line_ids, ordinals = _expand_counts(segment_counts[batch])
            starts = (
                buffer.lengths[line_ids] * ordinals // segment_counts[batch][line_ids]
            )
            dest = slice(n_written, n_written + len(line_ids))
            keys[dest], self.starts[dest] = (
                buffer.keys(buffer.starts[line_ids] + starts, self.width),
                starts,
            )
            order[dest], n_written = np.arange(dest.start, dest.stop), dest.stop
            piece_hashes = buffer.pieces(
                _concat_ranges(buffer.starts, buffer.lengths // self.piece, self.piece)
            )
            self.pieces[self.first_pieces[batch.start] :][
                : len(piece_hashes)
            ] = piece_hashes
        keys.sort()
        self.starts = self.starts[order]
        self.owners = np.repeat(
            np.arange(len(segment_counts), dtype=np.int32), segment_counts
        )[order]
        self.keys = high_bits.copy()

    def first_matches(
        self, lines: Lines, limits: Sequence[int], both_ways: bool = False
    ) -> Iterator[tuple[int, int]]:
        """Yield (probe, indexed) line numbers for each probe line's first match, if that is below its limit.

        Args:
            both_ways: Also pair each indexed line with the first matching probe line whose limit is at most
                the indexed line's number. Limits must then be non-decreasing, within and across such calls.
        """
        for batch, buffer in self._runs(lines):
            pairs = self._matches(buffer, np.array(limits[batch]), both_ways)
            yield from (
                (batch.start + probe_id, indexed_id) for probe_id, indexed_id in pairs
            )

    def _probe(self, buffer: _LineBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and first index entry of each substring hit, sorted by key and then by position."""
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.uint32))]
        for positions in buffer.positions(self.width):
            keys = buffer.keys(positions, self.width)
            slots = (keys >> self.shift + 32).view(np.int64)
            candidates = (
                self.is_used.take(slots >> 4) >> (slots.astype(np.uint16) & 15) & 1 == 1
            ).nonzero()[0]
            hits.append(
                (
                    candidates + positions.start,
                    (keys[candidates] >> 32).astype(np.uint32),
                )
            )
        positions, keys = map(np.concatenate, zip(*hits))
        entries = self.first_entries.take(keys >> self.shift + 4).astype(np.int64)
        unresolved = np.flatnonzero(self.keys.take(entries) < keys)
        for _ in range(3):
            entries[unresolved] += 1
            unresolved = unresolved[
                self.keys.take(entries[unresolved], mode="clip") < keys[unresolved]
            ]
        entries[unresolved] = self.keys.searchsorted(keys[unresolved])
        packed_hits = np.sort(
            (entries << 32 | positions)[self.keys.take(entries, mode="clip") == keys]
        )
        return packed_hits & 0xFFFFFFFF, packed_hits >> 32

    def _matches(
        self, buffer: _LineBuffer, limits: np.ndarray, both_ways: bool
    ) -> Iterator[tuple[int, int]]:
        positions, first_entries = self._probe(buffer)
        hit_lines = np.repeat(np.arange(len(limits), dtype=np.int32), buffer.lengths)[
            positions
        ]
        if not both_ways:
            eligible = np.flatnonzero(self.owners[first_entries] < limits[hit_lines])
            positions = positions[eligible]
            first_entries = first_entries[eligible]
            hit_lines = hit_lines[eligible]
        first_entries, hit_lines, starts = _deduplicate_line_keys(
            first_entries, hit_lines, positions - buffer.starts[hit_lines]
        )
        lengths = buffer.lengths[hit_lines]
        first_hits = np.flatnonzero(np.diff(first_entries, prepend=-1))
        hit_counts = np.diff(first_hits, append=len(first_entries))
        first_entries = first_entries[first_hits]
        entry_counts = np.ones(len(first_entries), np.int64)
        shared = np.flatnonzero(
            self.keys.take(first_entries + 1, mode="clip") == self.keys[first_entries]
        )
        entry_counts[shared] = (
            self.keys.searchsorted(self.keys[first_entries[shared]], "right")
            - first_entries[shared]
        )

        earliest = limits.copy()
        _update_earliest_matches(
            earliest,
            hit_lines,
            self.owners,
            np.repeat(first_entries, hit_counts),
            np.repeat(entry_counts, hit_counts),
            lambda hit, entry: self._in_reach(entry, starts[hit], lengths[hit]),
            lambda probe_ids, indexed_ids: self._are_within(
                buffer, probe_ids, indexed_ids
            ),
        )
        yield from zip(
            np.flatnonzero(earliest < limits).tolist(),
            earliest[earliest < limits].tolist(),
        )
        if not both_ways:
            return

        key_ids, entries = _expand_counts(entry_counts)
        entries += first_entries[key_ids]
        reverse_limits = np.repeat(
            np.arange(len(limits) + 1),
            np.diff(limits, prepend=0, append=len(self.lines)),
        )
        reverse_limits *= self.is_unmatched
        earliest = reverse_limits.copy()
        _update_earliest_matches(
            earliest,
            self.owners[entries],
            hit_lines,
            first_hits[key_ids],
            hit_counts[key_ids],
            lambda entry, hit: self._in_reach(
                entries[entry], starts[hit], lengths[hit]
            ),
            lambda indexed_ids, probe_ids: self._are_within(
                buffer, probe_ids, indexed_ids
            ),
        )
        matched = np.flatnonzero(earliest < reverse_limits)
        self.is_unmatched[matched] = False
        yield from zip(earliest[matched].tolist(), matched.tolist())

    def _in_reach(
        self, entry: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        """Apply length and position filters to probe lines that contain an entry's segment at ``start``.

        Every match has an unchanged segment with no more edits than segments before it, and likewise
        after it, which bounds how far that segment can have shifted.
        """
        shift = start - self.starts[entry]
        is_any_position = (start == _ANY_POSITION) | (start - shift == _ANY_POSITION)
        is_candidate = is_any_position | (
            abs(shift) * self.bound.chars_per_edit <= length
        )
        candidates = np.flatnonzero(is_candidate)
        entry = entry[candidates]
        shift = shift[candidates]
        length = length[candidates]
        indexed_length = self.lengths.take(self.owners[entry])
        last_ordinal = self.bound.edits(indexed_length)
        max_edits = self.bound.edits(np.minimum(indexed_length, length))
        length_diff = length - indexed_length
        ordinal = (
            self.starts[entry] * (last_ordinal + 1) + indexed_length - 1
        ) // indexed_length
        is_valid_shift = (abs(shift) <= ordinal) & (
            abs(length_diff - shift) <= last_ordinal - ordinal
        )
        is_candidate[candidates] = (abs(length_diff) <= max_edits) & (
            is_any_position[candidates] | is_valid_shift
        )
        return is_candidate

    def _are_within(
        self, buffer: _LineBuffer, probe_ids: np.ndarray, indexed_ids: np.ndarray
    ) -> np.ndarray:
        """Check pairs against the edit bound. A q-gram count filter rejects most that only partly overlap."""
        max_edits = self.bound.edits(
            np.minimum(buffer.lengths[probe_ids], self.lengths[indexed_ids])
        )
        is_match = self._lost_pieces(buffer, probe_ids, indexed_ids) <= max_edits
        candidates = np.flatnonzero(is_match)
        for batch in _slice_by_size(
            self.lengths[indexed_ids[candidates]], _CANDIDATES_PER_BATCH
        ):
            pair_ids = candidates[batch]
            pairs = [
                (text, self.lines[indexed_id].as_py())
                for text, indexed_id in zip(
                    buffer.lines[probe_ids[pair_ids]], indexed_ids[pair_ids].tolist()
                )
            ]
            to_verify = _filter_by_sketch(pairs, max_edits[pair_ids])
            is_match[pair_ids] = False
            is_match[pair_ids[to_verify]] = pairs_within_edits(
                [pairs[i] for i in to_verify.tolist()], max_edits[pair_ids[to_verify]]
            )
        return is_match

    def _lost_pieces(
        self, buffer: _LineBuffer, probe_ids: np.ndarray, indexed_ids: np.ndarray
    ) -> np.ndarray:
        """Count each indexed line's disjoint q-grams definitely absent from the probe line. Each requires an edit."""
        piece_counts = self.lengths[indexed_ids] // self.piece
        missing_counts = piece_counts.copy()
        non_empty = np.flatnonzero(piece_counts)
        for batch in _slice_by_size(piece_counts[non_empty], 4 * _HASHES_PER_BATCH):
            pair_ids = non_empty[batch]
            slots = np.repeat(
                8 * buffer.starts[probe_ids[pair_ids]], piece_counts[pair_ids]
            )
            slots += self.pieces.take(
                _concat_ranges(
                    self.first_pieces[indexed_ids[pair_ids]], piece_counts[pair_ids]
                )
            )
            missing_counts[pair_ids] -= np.add.reduceat(
                buffer.has_piece.take(slots),
                np.cumsum(piece_counts[pair_ids]) - piece_counts[pair_ids],
            )
        return missing_counts


def _filter_by_sketch(
    pairs: Sequence[tuple[str, str]], max_edits: np.ndarray
) -> np.ndarray:
    """Return the indices of pairs that pass the sketch filter. Even unrelated lines differ in only half the bits."""
    if SKETCH_BITS_PER_EDIT * max_edits.min() >= 32:
        return np.arange(len(pairs))
    lengths = np.array([len(text) for pair in pairs for text in pair])
    sketches = compute_sketches(
        hash_bigrams(" " + "".join(map("".join, pairs))), np.cumsum(lengths) - lengths
    )
    return np.flatnonzero(
        np.bitwise_count(sketches[::2] ^ sketches[1::2])
        <= SKETCH_BITS_PER_EDIT * max_edits
    )


def _update_earliest_matches(
    earliest: np.ndarray,
    query_lines: np.ndarray,
    postings: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    prefilter: PairPredicate,
    verify: PairPredicate,
) -> None:
    """Update ``earliest`` in place with each line's first match below its current value.

    Search ``i`` compares line ``query_lines[i]`` with ``counts[i]`` ascending line ids in ``postings``,
    beginning at ``starts[i]``. Postings are read in growing batches and only up to the earliest match
    so far, which avoids all-pairs comparisons when a line has many near-duplicates.

    Args:
        prefilter: Tests (search index, position in ``postings``) pairs.
        verify: Tests (query line, candidate line) pairs.
    """
    cursors, ends = starts.copy(), starts + counts
    active = np.arange(len(query_lines))
    step = 1
    seen_pairs = np.zeros(0, np.int64)
    while len(
        active := active[postings[cursors[active]] < earliest[query_lines[active]]]
    ):
        batch_sizes = np.minimum(ends[active] - cursors[active], step)
        searches = np.repeat(active, batch_sizes)
        positions = _concat_ranges(cursors[active], batch_sizes)
        passed = np.flatnonzero(prefilter(searches, positions))
        pairs = np.sort(
            query_lines[searches[passed]].astype(np.int64) << 32
            | postings[positions[passed]]
        )
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        if len(seen_pairs):
            pairs = pairs[
                seen_pairs.take(seen_pairs.searchsorted(pairs), mode="clip") != pairs
            ]
        seen_pairs = (
            np.sort(np.concatenate((seen_pairs, pairs)))
            if len(seen_pairs) < 4 * _CANDIDATES_PER_BATCH
            else pairs
        )
        query_ids = pairs >> 32
        candidate_ids = pairs & 0xFFFFFFFF
        max_per_line = 1
        # Verify each line's earliest candidates first, since a match there prunes the rest.
        while len(eligible := np.flatnonzero(candidate_ids < earliest[query_ids])):
            query_ids = query_ids[eligible]
            candidate_ids = candidate_ids[eligible]
            in_batch = (
                np.arange(len(query_ids)) - query_ids.searchsorted(query_ids)
                < max_per_line
            )
            is_match = verify(query_ids[in_batch], candidate_ids[in_batch])
            np.minimum.at(
                earliest,
                query_ids[in_batch][is_match],
                candidate_ids[in_batch][is_match],
            )
            query_ids = query_ids[~in_batch]
            candidate_ids = candidate_ids[~in_batch]
            max_per_line = 8 * max_per_line
        cursors[active] += batch_sizes
        active = active[cursors[active] < ends[active]]
        step = min(4 * step, _CANDIDATES_PER_BATCH // (len(active) + 1) + 1)
