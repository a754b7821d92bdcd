"""Manage working folders and intermediate tables on shared cluster storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

T = TypeVar("T")

_CONCURRENT_JOBS = 8
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The folder of the innermost ``scratch`` block.
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)

# The marker file that identifies an output folder, and the non-data files that a write leaves there.
_OUTPUT_MARKER = "_tieout"
_METADATA_FILE_PATTERN = (
    rf"{_OUTPUT_MARKER}|_SUCCESS|_temporary|\.spark-staging.*|\..*\.crc"
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    spark_context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or spark_context.getCheckpointDir()
    ):
        return folder
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tieout-"))
    return spark_context.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/tieout/{name}-{uuid.uuid4().hex}"


def _table_folder(spark: SparkSession, name: str) -> str:
    scratch_path = _scratch_folder.get()
    return (
        f"{scratch_path}/{name}-{uuid.uuid4().hex}"
        if scratch_path
        else new_folder(spark, name)
    )


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which would treat ``[2025]`` in a name as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def materialize(
    frame: DataFrame,
    name: str,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    The result is computed once however many plans use it, survives executor loss, and has accurate
    size statistics for join strategy selection. ``options`` are passed to the Parquet writer.
    """
    path = _table_folder(frame.sparkSession, name)
    frame.write.options(**(options or {})).parquet(path, partitionBy=partition_by)
    return read_parquet(frame.sparkSession, path, frame.schema)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the intermediate tables written inside the ``with`` block on exit.

    Yields a variant of ``materialize`` for results that must outlive the block. Inside the block,
    Spark also deletes each step's shuffle files as soon as the step is written, instead of waiting
    for the next garbage collection.
    """
    outer_context = copy_context()
    scratch_path = _table_folder(spark, "scratch")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    token = _scratch_folder.set(scratch_path)
    try:
        yield lambda frame, name: outer_context.copy().run(materialize, frame, name)
    finally:
        _scratch_folder.reset(token)
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        Folder(spark, scratch_path).remove_own("")


def repartition_for_parallelism(frame: DataFrame, *keys: str) -> DataFrame:
    """Spread rows that are small but expensive to process across all shuffle partitions.

    Without an explicit partition count, adaptive query execution would coalesce them based on size.
    """
    return frame.repartition(get_shuffle_partitions(frame.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the ``with`` block. Lost partitions are recomputed.

    The cache is populated eagerly so that the plans that use it have accurate size statistics.
    """
    try:
        frame.persist().count()
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


class Folder:
    """A folder on any Hadoop-compatible file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        if self._files.getUri().getScheme() == "file":
            # Bypass checksum sidecar files, which would make a workbook unreadable after a manual edit.
            self._files = self._files.getRawFileSystem()

    def _child(self, name: str):
        return self._path_class(f"{self._path.toString()}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def uri(self) -> str:
        qualified_uri = self._files.makeQualified(self._path).toUri()
        return f"{qualified_uri.getScheme()}://{qualified_uri.getAuthority() or ''}{quote(qualified_uri.getPath())}"

    def arrow_uri(self) -> str | None:
        """Return the URI that tasks use to access the folder through Arrow, or None if Arrow cannot open it."""
        uri = re.sub("^s3[an]:", "s3:", self.uri())
        try:
            file_system, path = FileSystem.from_uri(uri)
            file_system.get_file_info(path)
        except (OSError, pa.ArrowException):
            return None
        return uri

    def depth(self) -> int:
        """Return the number of segments in the absolute path."""
        return self._files.makeQualified(self._path).depth()

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in the folder or a subfolder, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._child(subfolder))
        )
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._child(name), False).close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(
                f"cannot rename {name} to {new_name} in {self._path.toString()}"
            )

    def remove_own(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on data that the caller has just written."""
        self._files.delete(self._child(name), True)


def prepare_output_folder(spark: SparkSession, path: str, data_pattern: str) -> None:
    """Prepare ``path`` as an empty output folder, clearing any previous complete or partial output.

    Spark's overwrite mode would clear any folder, so outputs get a marker file before any data is
    written. Raises ``FileExistsError`` if the path has data but no marker (e.g. a mistyped destination)
    or data that does not match ``data_pattern`` (e.g. a user's report saved alongside the output).
    """
    folder = Folder(spark, path)
    names = folder.names()
    allowed_pattern = (
        f"{_METADATA_FILE_PATTERN}|{data_pattern}"
        if _OUTPUT_MARKER in names
        else _METADATA_FILE_PATTERN
    )
    if folder.is_file() or not all(
        re.fullmatch(allowed_pattern, name) for name in names
    ):
        raise FileExistsError(
            f"{path} holds more than the output of an earlier run and is left alone"
        )
    if names:
        # A partitioned overwrite with no rows clears the folder without creating any files.
        empty_writer = (
            spark.range(0)
            .withColumn("part", F.lit(0))
            .write.partitionBy("part")
            .mode("overwrite")
        )
        empty_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        empty_writer.option("partitionOverwriteMode", "static").parquet(path)
    folder.touch(_OUTPUT_MARKER)


class IterationCheckpointer:
    """Checkpoints the state of an iterative job after each iteration, retaining only the last two."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._path = _table_folder(spark, name)
        self._count = 0

    def store(self, state: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self._path}/pass-{self._count}"
        state.write.parquet(path)
        if self._count > 2:
            Folder(self._spark, self._path).remove_own(f"pass-{self._count - 2}")
        return read_parquet(self._spark, path, state.schema)
