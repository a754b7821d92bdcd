"""Load a folder as a *file table*.

A file table has each file's relative ``file_path``, its ``modified_at``, and either ``file_bytes``
(its content) or ``root`` (the URI of the folder from which a task can fetch it).
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.storage import Folder, escape_glob, materialize, repartition_for_parallelism

CONTENT_COLUMNS = ("file_bytes", "root")
WATCHED_ROOT = "watched_root"
SKIP_HIDDEN_SETTING = "spark.tieout.files.skipHidden"

_ENTRY_SCHEMA = "file_path string, modified_at timestamp_ntz, is_folder boolean"


def decode_path(uri: Column) -> Column:
    """Percent-decode ``_metadata.file_path``, treating ``+`` as a literal rather than a space."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder or a single file into a file table using Spark's ``binaryFile`` source.

    That source skips empty files and names that start with ``_`` or ``.``.
    """
    folder = Folder(spark, root)
    prefix_pattern = (
        f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{folder.depth() - folder.is_file()}}}/"
    )
    encoded_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    files = spark.read.format("binaryFile").load(
        escape_glob(root), recursiveFileLookup=True
    )
    return files.select(
        decode_path(encoded_path).alias("file_path"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("modified_at"),
        F.col("content").alias("file_bytes"),
    )


def watch_files(spark: SparkSession, root: str) -> DataFrame:
    """Return a stream that makes a job poll a folder for new files on every trigger.

    Move files into the folder only once they are fully written.

    Spark's file source would skip empty files and names that start with ``_`` or ``.``, so each
    micro-batch carries only the folder path, in ``WATCHED_ROOT``, and the job lists it with ``read_tree``.
    """
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return rate_stream.select(F.lit(root).alias(WATCHED_ROOT))


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """List a user-managed folder as a file table, including hidden and empty files.

    Tasks list the tree level by level, so no process holds the whole listing, and no content is
    read until a file is decoded. Timestamps are in UTC. If Arrow cannot open the folder's file system,
    this raises ``OSError`` unless ``SKIP_HIDDEN_SETTING`` allows falling back to ``read_files``.
    """
    folder = Folder(spark, root)
    if not folder.exists():
        raise FileNotFoundError(f"{root} does not exist")
    if folder.is_file():
        return read_files(spark, root)
    if not (uri := folder.arrow_uri()):
        if spark.conf.get(SKIP_HIDDEN_SETTING, "false") != "true":
            raise OSError(
                f"Arrow cannot open {root}, and Spark would miss its empty files and names that start "
                f"with _ or .; set {SKIP_HIDDEN_SETTING} to true to accept that"
            )
        return read_files(spark, root)

    entries = spark.sql(
        "SELECT '' AS file_path, NULL::timestamp_ntz AS modified_at, true AS is_folder"
    )
    for recursive in (False, False, True):
        expand_folders = partial(_expand_folders, uri=uri, recursive=recursive)
        entries = repartition_for_parallelism(entries, "file_path").mapInArrow(
            expand_folders, _ENTRY_SCHEMA
        )
    listing = materialize(
        entries.filter(~F.col("is_folder")).drop("is_folder"), "listing"
    )
    return listing.withColumn("root", F.lit(uri))


def _expand_folders(
    batches: Iterable[pa.RecordBatch], uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and replace each folder entry with its listing."""
    file_system, root = FileSystem.from_uri(uri)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        for folder in batch.filter(batch["is_folder"])["file_path"].to_pylist():
            selector = FileSelector(posixpath.join(root, folder), recursive=recursive)
            entries = [
                (
                    posixpath.relpath(file_info.path, root),
                    file_info.mtime,
                    file_info.type == FileType.Directory,
                )
                for file_info in file_system.get_file_info(selector)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(batch.schema))
            )


class FileFetcher:
    """Fetches the content of the files in a file table from within a task."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[FileSystem, str]] = {}

    def content(self, batch: pa.RecordBatch, index: int) -> bytes:
        if "file_bytes" in batch.schema.names:
            return batch["file_bytes"][index].as_py()
        uri = batch["root"][index].as_py()
        if uri not in self._roots:
            self._roots[uri] = FileSystem.from_uri(uri)
        file_system, root = self._roots[uri]
        with file_system.open_input_file(
            posixpath.join(root, batch["file_path"][index].as_py())
        ) as file:
            return file.read()
