"""Find the few keys in a very large set that are shared by more than one owner.

Both similarity joins use this as a prefilter, because most texts have no near-duplicate. Keys are
shuffled as packed arrays, at 16 bytes each, and deduplicated per batch so hot keys cannot cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tieout.llm.batches import chunk_rows, map_rows
from tieout.storage import get_shuffle_partitions

_KEYS_PER_BATCH = 1 << 19
# Sentinel owner for a key already known to be shared within a batch.
_MULTIPLE_OWNERS = np.iinfo(np.int64).min


def packed_pairs(rows: Iterator) -> Iterator[np.ndarray]:
    """Yield arrays of (owner, key) pairs from rows of (owner, keys packed as 64-bit integers)."""
    for chunk in chunk_rows(rows, _KEYS_PER_BATCH):
        owners, key_buffers = zip(*chunk)
        keys = np.frombuffer(b"".join(key_buffers), np.int64)
        yield np.column_stack(
            (np.repeat(owners, [len(buffer) // 8 for buffer in key_buffers]), keys)
        )


def find_shared_keys(
    rows: DataFrame,
    n_keys: int,
    extract_pairs: Callable[[Iterator], Iterator[np.ndarray]] = packed_pairs,
) -> DataFrame:
    """Return the (``owner``, ``key``) pairs whose key also belongs to another owner.

    A duplicated owner does not match itself, but may produce duplicate results. Task retries must
    produce the same batches, so ``rows`` must be read from files or be sorted.

    Args:
        n_keys: Estimated total key count, used to choose enough buckets to bound their size.
        extract_pairs: Converts a partition's rows into arrays of (owner, key) pairs.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    n_buckets = n_partitions * (n_keys // (n_partitions * _KEYS_PER_BATCH) + 1)

    def assign_buckets(partition: Iterator) -> Iterator[tuple]:
        for pairs in _rebatch_arrays(extract_pairs(partition)):
            shared, distinct = _find_shared_pairs(pairs)
            yield from (
                (*part, True)
                for part in _partition_by_bucket(shared, shared.sum(axis=1) % n_buckets)
            )
            yield from (
                (*part, False)
                for part in _partition_by_bucket(distinct, distinct[:, 1] % n_buckets)
            )

    return (
        map_rows(rows, assign_buckets, "bucket int, pairs binary, is_shared boolean")
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_reduce_bucket, "owner long, key long")
    )


def _rebatch_arrays(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for pairs in arrays:
        buffer.append(pairs)
        size += len(pairs)
        if size >= _KEYS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _find_shared_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs with a shared key, and one pair per key with its owner or ``_MULTIPLE_OWNERS``."""
    if not len(pairs):
        return pairs, pairs
    pairs = pairs.take(pairs[:, 1].argsort(), axis=0)
    owners, keys = pairs.T
    is_first = np.concatenate(([True], keys[1:] != keys[:-1]))
    group_ids = np.cumsum(is_first) - 1
    distinct = pairs.compress(is_first, axis=0)
    distinct[group_ids[owners != distinct[group_ids, 0]], 0] = _MULTIPLE_OWNERS
    shared = pairs.compress(distinct[group_ids, 0] == _MULTIPLE_OWNERS, axis=0)
    shared = shared.take(np.lexsort(shared.T), axis=0)
    return (
        np.delete(
            shared, np.flatnonzero((shared[1:] == shared[:-1]).all(axis=1)), axis=0
        ),
        distinct,
    )


def _partition_by_bucket(
    pairs: np.ndarray, bucket_ids: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    order = bucket_ids.argsort()
    starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
    parts = np.split(pairs.take(order, axis=0), starts[1:])
    return zip(bucket_ids[order[starts]].tolist(), (part.tobytes() for part in parts))


def _reduce_bucket(parts: pa.Table) -> pa.Table:
    def unpack_pairs(is_shared: bool) -> np.ndarray:
        buffers = parts["pairs"].filter(parts["is_shared"].to_numpy() == is_shared)
        return np.frombuffer(b"".join(buffers.to_pylist()), np.int64).reshape(-1, 2)

    shared = np.concatenate(
        (unpack_pairs(True), _find_shared_pairs(unpack_pairs(False))[0])
    )
    shared = shared[shared[:, 0] != _MULTIPLE_OWNERS]
    return pa.table({"owner": shared[:, 0], "key": shared[:, 1]})
