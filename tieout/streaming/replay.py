"""Replay stored tables through a streaming job in micro-batches, as in a backfill."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.joins import estimate_size_bytes
from tieout.sinks.incremental import BatchLog
from tieout.sources.lines import export_table, tables_to_lines
from tieout.sources.tables import SCHEMAS, read_table, table_path
from tieout.storage import run_concurrently, escape_glob, new_folder, read_parquet
from tieout.streaming.runner import StreamingJob, default_settings

NUM_BATCHES = 3
BATCH_BYTES_SETTING = "spark.tieout.replay.maxBatchBytes"

_BATCH_BYTES = 16 << 30
_TASK_BYTES = 128 << 20
_SMALL_FILE_ROWS = 25_000


def table_stream(
    spark: SparkSession, data_dir: str, name: str, folder: str
) -> DataFrame:
    """Stream all files of a stored table in ``NUM_BATCHES`` or more micro-batches of bounded size.

    A table with enough files is streamed in place. Otherwise it is first copied, unchanged
    and without a shuffle, into smaller files under ``folder``.
    """
    path = table_path(data_dir, name)
    df = read_table(spark, data_dir, name)
    if len(df._jdf.inputFiles()) < NUM_BATCHES:
        landing_log = BatchLog(spark, f"{folder}/landing/{name}")
        if not landing_log.batches:
            landing_log.commit("copy", {name: df}, rows_per_file=_rows_per_file(df))
        path = landing_log.path_of(landing_log.batches[0], name)
        df = read_parquet(spark, path, SCHEMAS[name])
    max_batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(_BATCH_BYTES)))
    # Add 20% headroom so uneven file sizes do not produce an extra, nearly empty batch.
    bytes_per_batch = min(
        math.ceil(1.2 * estimate_size_bytes(df) / NUM_BATCHES) or 1, max_batch_bytes
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(escape_glob(path))


def _rows_per_file(df: DataFrame) -> int:
    """Return a row limit that gives each batch one file per core, unless the files would be too small."""
    rows_per_batch = math.ceil(df.count() / NUM_BATCHES)
    files_per_batch = min(
        df.sparkSession.sparkContext.defaultParallelism,
        1 + rows_per_batch // _SMALL_FILE_ROWS,
    )
    return math.ceil(rows_per_batch / files_per_batch)


def replay(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    start_job: Callable[[Mapping[str, DataFrame], str], StreamingJob],
    folder: str | None = None,
) -> DataFrame:
    """Start a job on streams of the named tables, run it to completion, and return its output table.

    A query's state partition count is fixed for its lifetime, and AQE never coalesces those
    partitions. The count is therefore derived from the input size unless the session sets it.
    """
    folder = folder or new_folder(spark, "stream")
    streams = run_concurrently(
        spark,
        (partial(table_stream, spark, data_dir, name, folder) for name in table_names),
    )
    input_bytes = sum(
        estimate_size_bytes(read_table(spark, data_dir, name)) for name in table_names
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(input_bytes / _TASK_BYTES)
    )
    with default_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        job = start_job(dict(zip(table_names, streams)), folder)
    return job.finish()


def streams_to_lines(
    streams: Mapping[str, DataFrame],
    systems: Iterable[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Convert the given systems' export table streams into a single stream of lines."""
    return tables_to_lines(
        {system: streams[export_table(system)] for system in systems}, extra_columns
    )


def replay_lines(
    spark: SparkSession,
    data_dir: str,
    systems: Sequence[str],
    start_job: Callable[[DataFrame, str], StreamingJob],
    folder: str | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Run ``replay`` for a job whose only input stream is the lines of the given systems."""
    return replay(
        spark,
        data_dir,
        [export_table(system) for system in systems],
        lambda streams, job_folder: start_job(
            streams_to_lines(streams, systems, extra_columns), job_folder
        ),
        folder,
    )
