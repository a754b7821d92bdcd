"""Word shingle sets as sorted arrays of 64-bit hashes, and task-local overlap computation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_PER_BATCH = 1024


def shingle_set(text: bytes | None, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the ``shingle_size``-word shingles in UTF-8 text.

    A text with fewer words is a single shingle. Words are split on ASCII whitespace, and only
    A to Z are lowercased.
    """
    hashes = np.fromiter(
        map(xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
    )
    if not len(hashes):
        return hashes
    shingles = hashes[: max(len(hashes) - shingle_size + 1, 1)]
    for offset in range(1, min(shingle_size, len(hashes))):
        shingles = (shingles ^ (shingles >> 29)) * _HASH_MULTIPLIER + hashes[
            offset : offset + len(shingles)
        ]
    shingles = np.sort(shingles)
    return shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]


def compute_overlap_sizes(
    left: Sequence[bytes], right: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection and union sizes of packed sets, with one row per left set.

    Shingles that occur in exactly the same sets collapse into one weighted column of a matrix
    product, so the cost for near-duplicates scales with their differences, not their lengths.
    """
    sets, n_left = [*left, *right], len(left)
    sizes = np.array([len(packed) // 8 for packed in sets])
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    distinct, shingle_ids = np.unique(
        np.frombuffer(b"".join(sets), np.uint64), return_inverse=True
    )

    sides = np.split(shingle_ids, [sizes[:n_left].sum()])
    left_counts, right_counts = (
        np.bincount(side, minlength=len(distinct)) for side in sides
    )
    common = np.flatnonzero(left_counts * right_counts)
    membership_hashes = np.zeros(len(distinct), np.uint64)
    np.add.at(
        membership_hashes,
        shingle_ids,
        np.random.PCG64(0).random_raw(len(sets))[set_ids],
    )
    _, first_indices, weights = np.unique(
        membership_hashes[common], return_index=True, return_counts=True
    )
    columns = np.full(len(distinct), -1)
    columns[common[first_indices]] = np.arange(len(first_indices))
    columns = columns[shingle_ids]
    set_ids = set_ids[columns >= 0]
    columns = columns[columns >= 0]

    intersections = np.zeros((n_left, len(right)))
    for start in range(0, len(weights), _COLUMNS_PER_BATCH):
        batch_weights = weights[start : start + _COLUMNS_PER_BATCH]
        in_batch = (columns >= start) & (columns < start + len(batch_weights))
        membership = np.zeros((len(sets), len(batch_weights)))
        membership[set_ids[in_batch], columns[in_batch] - start] = 1
        intersections += (membership[:n_left] * batch_weights) @ membership[n_left:].T
    return intersections, sizes[:n_left, None] + sizes[n_left:] - intersections
