"""Incremental Parquet tables with atomic batch commits.

Each batch is written to its own folder and then committed by creating one empty marker file.
Readers see only committed batches, so an interrupted write leaves the previous version readable. The
markers are the durable record of applied batches. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tieout.operators.joins import join_skewed
from tieout.storage import Folder, run_concurrently, escape_glob

_MARKERS_FOLDER = "_batches"
_NUM_PARTITIONS = 256


def hash_partition_id(
    col: Column | str, num_partitions: int = _NUM_PARTITIONS
) -> Column:
    """Return a ``_part`` column that hashes ``col`` into one of ``num_partitions`` partitions."""
    if not 0 < num_partitions <= _NUM_PARTITIONS:
        raise ValueError(f"a table has between 1 and {_NUM_PARTITIONS} parts")
    return F.pmod(F.xxhash64(col), F.lit(num_partitions)).alias("_part")


def collect_partition_ids(rows: DataFrame, part: Column) -> list[int]:
    return [row[0] for row in rows.select(part).distinct().collect()]


class Batch(NamedTuple):
    """A committed batch. If ``is_whole``, it is a snapshot that supersedes earlier batches for its ``parts``."""

    number: int
    is_whole: bool
    label: str
    folder: str
    parts: tuple[int, ...] | None


class BatchLog:
    """Commit log of the batches under a path, each containing one or more named tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = path.rstrip("/")
        self._folder = Folder(spark, path)
        self.batches = [
            self._parse(marker) for marker in self._folder.names(_MARKERS_FOLDER)
        ]
        self._labels = {batch.label for batch in self.batches}

    @staticmethod
    def _parse(marker: str) -> Batch:
        """Parse a marker name of the form ``<batch folder>+<hexadecimal partition bitmask>``."""
        folder, _, mask = marker.partition("+")
        number, batch_type, _, label = folder.split("-", 3)
        partition_ids = (
            tuple(i for i, bit in enumerate(f"{int(mask, 16):b}"[::-1]) if bit == "1")
            if mask
            else None
        )
        return Batch(int(number), batch_type == "whole", label, folder, partition_ids)

    def has(self, label: str) -> bool:
        return label in self._labels

    def path_of(self, batch: Batch, name: str) -> str:
        return f"{self._path}/{batch.folder}/{name}"

    def commit(
        self,
        label: str,
        tables: Mapping[str, DataFrame],
        is_whole: bool = False,
        rows_per_file: int = 0,
    ) -> None:
        """Write the tables concurrently, then create the commit marker.

        Tables with a ``_part`` column are partitioned by it. A ``rows_per_file`` of 0 means no limit.
        """
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a batch label must be usable as a file name, unlike {label!r}"
            )
        batch_type = "whole" if is_whole else "part"
        batch = self._parse(
            f"{len(self.batches) + 1:010d}-{batch_type}-{uuid.uuid4().hex[:8]}-{label}"
        )

        def write_table(name: str) -> None:
            writer = tables[name].write
            if "_part" in tables[name].columns:
                writer = (
                    tables[name].hint("rebalance", "_part").write.partitionBy("_part")
                )
            writer.option("maxRecordsPerFile", rows_per_file).parquet(
                self.path_of(batch, name)
            )

        run_concurrently(self.spark, (partial(write_table, name) for name in tables))
        entries = {
            entry
            for name in tables
            for entry in self._folder.names(f"{batch.folder}/{name}")
        }
        mask = sum(
            1 << int(entry.removeprefix("_part="))
            for entry in entries
            if entry.startswith("_part=")
        )
        marker = f"{batch.folder}+{mask:x}"
        self._folder.touch(f"{_MARKERS_FOLDER}/{marker}")
        self.batches.append(self._parse(marker))
        self._labels.add(label)

    def read(
        self,
        name: str,
        schema: StructType | str,
        batches: Sequence[Batch] | None = None,
    ) -> DataFrame:
        """Read one table from the given batches, or from all batches by default."""
        selected_batches = self.batches if batches is None else batches
        paths = [escape_glob(self.path_of(batch, name)) for batch in selected_batches]
        return self.spark.read.schema(schema).parquet(*paths)


class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    A batch reads and writes only the partitions that contain its keys. Reads merge a partition's
    latest snapshot with the delta batches written since. Once a partition spans more than
    ``compact_after`` batches, that partition alone is compacted into a new snapshot.

    Args:
        schema: The table schema as a DDL string.
        keys: The key columns. A row with a null key can be inserted but is never replaced.
        part: A ``hash_partition_id`` derived from the keys, ideally with low cardinality per batch, such as
            the month. It must not change for the life of the table. Defaults to a single partition.
        unique_keys: Whether each batch has one row per key, which lets reads skip the scan for skewed keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
        part: Column | None = None,
        unique_keys: bool = False,
    ):
        self.keys = list(keys)
        self._log = BatchLog(spark, path)
        self._columns = StructType.fromDDL(schema).names
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _batch bigint, _removed boolean"
        )
        self._compact_after = compact_after
        self._part = F.lit(0) if part is None else part
        self._unique_keys = unique_keys
        # Maps each partition ID to the batches that hold its current rows. The first is its base snapshot.
        self._live: dict[int, list[Batch]] = {}
        for batch in self._log.batches:
            self._take_in(batch)

    def _take_in(self, batch: Batch) -> None:
        if batch.parts is None:
            raise ValueError(
                f"{batch.folder} was written before tables had parts; load the table anew"
            )
        for part_id in batch.parts:
            self._live[part_id] = (
                [batch] if batch.is_whole else [*self._live.get(part_id, []), batch]
            )

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return self._log.has(label)

    @property
    def version(self) -> int:
        """The number of batches written so far."""
        return len(self._log.batches)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last committed batch.

        Args:
            only: A DataFrame of the keys to read. All other partitions are pruned.
        """
        should_prune = only is not None and len(self._live) > 1
        return self._read(
            (
                collect_partition_ids(only, self._part)
                if should_prune
                else list(self._live)
            ),
            only,
        )

    def read_batch(self, label: str) -> DataFrame:
        """Read the rows committed under this label, ignoring later updates. No other batch is scanned."""
        batch = next(
            b
            for b in reversed(self._log.batches)
            if b.label == label and not b.is_whole
        )
        paths = [
            escape_glob(self._log.path_of(batch, f"rows/_part={part_id}"))
            for part_id in batch.parts
        ]
        stored_df = self._log.spark.read.schema(self._stored_schema).parquet(*paths)
        return stored_df.filter(~F.col("_removed")).select(*self._columns)

    def _read(
        self, partition_ids: Sequence[int], only: DataFrame | None = None
    ) -> DataFrame:
        def get_live_paths(offset: int) -> list[str]:
            live = (
                (batch, part_id)
                for part_id in partition_ids
                for batch in self._live.get(part_id, [])[offset:]
            )
            return [
                escape_glob(self._log.path_of(batch, f"rows/_part={part_id}"))
                for batch, part_id in live
            ]

        def read_matching_rows(paths: Sequence[str]) -> DataFrame:
            stored_df = self._log.spark.read.schema(self._stored_schema).parquet(*paths)
            return (
                stored_df
                if only is None
                else stored_df.join(only, self.keys, "left_semi")
            )

        df = read_matching_rows(get_live_paths(0))
        if delta_paths := get_live_paths(1):
            latest_df = (
                read_matching_rows(delta_paths)
                .groupBy(*self.keys)
                .agg(F.max("_batch").alias("_latest"))
            )
            key_counts_df = (
                latest_df.withColumn("count", F.lit(1)) if self._unique_keys else None
            )
            df = join_skewed(
                latest_df, df, self.keys, keep="many", sizes=key_counts_df
            ).filter(F.isnull("_latest") | (F.col("_batch") == F.col("_latest")))
        return df.filter(~F.col("_removed")).select(*self._columns)

    def replace(
        self, label: str, rows: DataFrame, removed: Column | None = None
    ) -> None:
        """Upsert a batch, unless one with this label has already been committed.

        Args:
            removed: A boolean column that flags tombstone rows, which only delete their key.
        """
        if self.has(label):
            return
        self._write(label, rows, removed, is_whole=False)
        if to_compact := [
            part_id
            for part_id, batches in self._live.items()
            if len(batches) > self._compact_after
        ]:
            self._write(label, self._read(to_compact), None, is_whole=True)

    def _write(
        self, label: str, rows: DataFrame, removed: Column | None, is_whole: bool
    ) -> None:
        metadata_cols = {
            "_batch": F.lit(self.version + 1),
            "_removed": F.lit(False) if removed is None else removed,
        }
        df = rows.withColumns(metadata_cols).select(
            *(F.col(f.name).cast(f.dataType) for f in self._stored_schema)
        )
        self._log.commit(label, {"rows": df.withColumn("_part", self._part)}, is_whole)
        self._take_in(self._log.batches[-1])
