from __future__ import annotations

import mmap
import tracemalloc
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tieout.llm.batches import map_batches, map_rows, small_batches
from tieout.llm.segment_join import EditBound, SegmentIndex


def get_rss_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_worker_releases_memory_after_task(spark):
    mock_df, live_objects = Mock(), []

    def allocate_texts(_):
        texts = [n.to_bytes(4) * 1000 for n in range(75_000)]
        # Keep a few objects alive so the allocator cannot shrink the heap on its own.
        live_objects.extend(texts[::-1000])
        yield (len(texts),)

    map_rows(mock_df, allocate_texts, "count long")
    task = mock_df.mapInArrow.call_args.args[0]
    rss_before = get_rss_bytes()
    assert [batch.to_pylist() for batch in task([])] == [[{"count": 75_000}]]
    assert get_rss_bytes() - rss_before < 100 << 20


def test_small_batches_limits_arrow_batch_bytes(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})
            for batch in batches
        )

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(setting)
    texts_df = spark.range(100, 400, 1, 1).select(
        F.repeat(F.expr("string(id)"), 30_000)
    )
    with small_batches(spark):
        batch_stats = map_batches(
            texts_df, measure_batches, "rows long, size long"
        ).collect()
    assert (
        sum(row.rows for row in batch_stats) == 300
        and max(row.size for row in batch_stats) < 5 << 20
    )
    assert spark.conf.get(setting) == original_value


def test_segment_index_peak_memory_is_bounded_relative_to_text_size():
    char_codes = np.random.default_rng(1).integers(97, 123, (80_000, 400), np.uint8)
    lines = char_codes.view("S400").astype(str).ravel().tolist()
    SegmentIndex(lines[:1], EditBound())
    tracemalloc.start()
    try:
        SegmentIndex(lines, EditBound())
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2.4 * 80_000 * 400
