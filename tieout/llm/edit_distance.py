"""Check whether pairs of strings are within a maximum Levenshtein edit distance."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A single edit removes at most two character bigrams and adds at most two.
SKETCH_BITS_PER_EDIT = 4

_TEXT_AT_ONCE = 1 << 18
_COLUMNS_PER_BATCH = 64


def hash_bigrams(text: str) -> np.ndarray:
    """Return a 64-bit hash of each character bigram."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes = code_points[:-1] * np.uint64(0x10FFF1)
    hashes += code_points[1:]
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> 32
    return hashes


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one sketch per concatenated text, given the hash of the bigram ending at each character."""
    bits = np.uint64(1) << (hashes >> 58)
    bits[offsets] = 0
    return np.bitwise_xor.reduceat(bits, offsets)


def sketch(text: str) -> int:
    """Return a 64-bit sketch in which each bit is the parity of the bigram count in that hash bucket."""
    return (
        int(compute_sketches(hash_bigrams(f" {text}"), np.array([0]))[0]) if text else 0
    )


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check whether the Levenshtein distance, in code points, is at most ``max_edits``."""
    return bool(pairs_within_edits([(left, right)], np.array([max_edits]))[0])


def pairs_within_edits(
    pairs: Sequence[tuple[str, str]], max_edits: np.ndarray
) -> np.ndarray:
    """Vectorized ``within_edit_distance`` with a per-pair threshold. Works best on texts of similar length."""
    lengths = np.array(
        [(len(left), len(right)) for left, right in pairs], np.int64
    ).reshape(-1, 2)
    is_within = np.ptp(lengths, axis=1) <= max_edits
    candidates = np.flatnonzero(is_within)
    batch_size = _TEXT_AT_ONCE // lengths.max(initial=_COLUMNS_PER_BATCH) + 1
    for start in range(0, len(candidates), batch_size):
        indices = candidates[start : start + batch_size]
        shorter, longer = zip(
            *(_strip_common_affixes(*pairs[i]) for i in indices.tolist())
        )
        is_within[indices] = (
            _banded_distances(shorter, longer, max_edits[indices]) <= max_edits[indices]
        )
    return is_within


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip most of the common prefix and suffix, preserving edit distance. Return the shorter text first."""
    (shorter, longer), step = sorted((left, right), key=len), _COLUMNS_PER_BATCH // 2

    def find_affix_length(max_length: int, differs: Callable[[int], bool]) -> int:
        return (
            0
            if differs(step)
            else step
            * bisect_left(range(step, max_length + 1, step), True, key=differs)
        )

    prefix_len = find_affix_length(
        len(shorter), lambda size: not longer.startswith(shorter[:size])
    )
    suffix_len = find_affix_length(
        len(shorter) - prefix_len, lambda size: not longer.endswith(shorter[-size:])
    )
    return (
        shorter[prefix_len : len(shorter) - suffix_len],
        longer[prefix_len : len(longer) - suffix_len],
    )


def _to_code_points(texts: Sequence[str], width: int) -> np.ndarray:
    return np.array(texts, f"U{width}").view(np.uint32).reshape(len(texts), width)


def _pack_lanes(lanes: np.ndarray) -> int:
    return int.from_bytes(lanes.tobytes(), "little")


def _banded_distances(
    shorter: Sequence[str], longer: Sequence[str], max_edits: np.ndarray
) -> np.ndarray:
    """Return each pair's edit distance if it is at most ``max_edits``, or else some value above that threshold.

    Implements Myers' bit-vector algorithm on the band of ``max_edits + 1`` reachable diagonals, as
    described by Hyyrö (2003). Bit ``t`` of column ``j`` is row ``j + t - offsets``. The bands of all
    pairs are packed into one integer, with a guard bit after each to stop carry propagation.
    """
    lengths = np.fromiter(map(len, shorter), np.int64)
    distances = np.fromiter(map(len, longer), np.int64) - lengths
    offsets = (max_edits - distances) // 2
    lane_bytes = (int(max_edits.max()) + 1) // 8 + 1
    # Padding both texts with the same character does not change their distance.
    width = int(lengths.max()) + _COLUMNS_PER_BATCH
    columns = _to_code_points(shorter, width)
    rows = _to_code_points(
        ["\0" * count + text for count, text in zip(offsets.tolist(), longer)],
        width + 8 * lane_bytes,
    )

    bit_index = np.arange(8 * lane_bytes)
    top_bit = offsets[:, None]
    in_band = np.broadcast_to(
        bit_index < bit_index[-1], (len(max_edits), len(bit_index))
    )
    masks = (
        in_band,
        bit_index == top_bit + distances[:, None],
        in_band & (bit_index >= top_bit),
        bit_index < top_bit,
    )
    state = np.packbits(masks, axis=2, bitorder="little")
    active, start = np.flatnonzero(lengths), 0
    while len(active):
        end = start + _COLUMNS_PER_BATCH
        windows = sliding_window_view(
            rows[active, start : end + 8 * lane_bytes - 1], 8 * lane_bytes, axis=1
        )
        match_bits = np.packbits(
            np.equal(windows, columns[active, start:end, None], order="C"),
            bitorder="little",
        )
        band, last_diagonal, vert_pos, vert_neg = map(_pack_lanes, state[:, active])
        zero_cost_steps = []
        for matches in map(
            _pack_lanes,
            match_bits.view(f"V{lane_bytes}").reshape(len(active), -1).T.copy(),
        ):
            diag_zero = (
                (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
            ) & band
            zero_cost_steps.append(diag_zero & last_diagonal)
            horiz_pos = vert_neg | (band ^ (diag_zero | vert_pos))
            shifted = (diag_zero >> 1) & band
            vert_pos, vert_neg = (diag_zero & vert_pos) | (
                band ^ (shifted | horiz_pos)
            ), shifted & horiz_pos
        packed = b"".join(
            value.to_bytes(lane_bytes * len(active), "little")
            for value in (vert_pos, vert_neg, *zero_cost_steps)
        )
        lanes = np.frombuffer(packed, np.uint8).reshape(-1, len(active), lane_bytes)
        state[2:, active] = lanes[:2]
        distances[active] += _COLUMNS_PER_BATCH - (lanes[2:] != 0).sum(
            axis=0, dtype=np.uint8
        ).sum(axis=1, dtype=np.int64)
        # Distance never decreases along a diagonal, so pairs over the threshold can be pruned early.
        active, start = (
            active[(distances[active] <= max_edits[active]) & (lengths[active] > end)],
            end,
        )
    return distances
