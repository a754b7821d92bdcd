"""Start a streaming job's queries and commit their micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tieout.sinks.incremental import KeyedTable
from tieout.storage import cached

# Keyword arguments for DataStreamWriter.trigger.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# State is never evicted, so it must be stored on executor disks rather than on the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingJob:
    """Running streaming queries and their output table, which can be read at any time."""

    queries: Sequence[StreamingQuery]
    table: KeyedTable

    def finish(self) -> DataFrame:
        """Wait for the queries to process all available data and terminate, then return the output table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.table.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset session config keys, for queries started in this context."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    folder: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows and a label that is stable across retries."""
    writer = stream.writeStream.outputMode("update").trigger(**trigger)
    with default_settings(stream.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return writer.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
        ).start(checkpointLocation=f"{folder}/checkpoint")


def start_upsert_query(
    aggregated_stream: DataFrame,
    table: KeyedTable,
    folder: str,
    trigger: Trigger,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    removed: Column | None = None,
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregation's updated groups into ``table`` after each batch.

    Args:
        transform: Optional function that converts the updated groups into table rows.
        removed: Condition marking the rows whose keys should be deleted from the table.
    """

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        if table.has(batch_label):
            # This batch was committed just before a restart, but must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        elif transform is None:
            table.replace(batch_label, batch_df, removed)
        else:
            with cached(batch_df):
                table.replace(batch_label, transform(batch_df), removed)

    return for_each_batch(aggregated_stream, upsert_batch, folder, trigger)
