"""Convert between Arrow batches and Python rows within a task, using bounded memory."""

from __future__ import annotations

import ctypes
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 512
_BATCH_BYTES = 1 << 22
_ROW_BYTES = 256
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def values_of(column: pa.Array) -> Iterator[Any]:
    """Yield a column's values as Python objects, converting one slice at a time to limit memory use."""
    for start in range(0, len(column), _ROWS_PER_BATCH):
        yield from column.slice(start, _ROWS_PER_BATCH).to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    """Yield the rows of each batch as named tuples."""
    for batch in batches:
        row_type = namedtuple("Row", batch.schema.names)
        yield from map(row_type._make, zip(*map(values_of, batch.columns)))


def chunk_rows(rows: Iterable[tuple], target_bytes: int) -> Iterator[list[tuple]]:
    """Group consecutive rows into chunks, yielding each once its estimated size reaches ``target_bytes``."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        chunk_bytes += _ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few megabytes, since both the JVM and Python buffer each batch."""
    previous_limit = spark.conf.get(_BATCH_BYTES_CONF)
    spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF, previous_limit)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` and release freed memory to the OS after each task.

    Spark reuses Python workers, which would otherwise retain their peak memory footprint.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[Any]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Process whole texts with ``mapInArrow``. ``func`` maps a partition's named tuples to output tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_rows(func(iter_rows(batches)), _BATCH_BYTES):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return map_batches(df, process_partition, schema)
