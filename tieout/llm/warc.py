"""Write web pages to WARC archives, and read archives of any size in parallel.

Each record is a separate gzip member. The reader needs no index: a task scans its byte range for
the gzip magic number, validates each candidate by decoding it, and owns the records that start in
its range. Archives are opened through Arrow's file systems.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm import warc_format
from tieout.llm.batches import map_rows
from tieout.sources.folders import read_tree
from tieout.storage import Folder, materialize, scratch, repartition_for_parallelism

_ARCHIVE_SCHEMA = "root string, file_path string, size long"
_RECORD_SCHEMA = """file_path string, offset long, stored_bytes long, record_type string, record_id string,
    url string, page_id long, refers_to string, payload_digest string, headers map<string, string>,
    payload binary"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    id is a ``response`` and the others are ``revisit`` records that refer to it and store no payload.
    Null html becomes an empty payload, a null url or id is omitted from the header, and a page
    without an id is always a response. Duplicate rows produce duplicate records. Control characters
    in a url are percent-encoded. Other columns are ignored, and empty input produces no archive.

    Each task attempt writes to unique file names, and an archive is renamed to its final suffix once
    complete. The returned table lists only the archives of successful attempts, so prefer it to a
    directory listing after an executor loss.

    Args:
        archive_bytes: A task rolls over to a new archive after the record that reaches this size.
        captured_at: The capture timestamp of all records. Defaults to now.
    """
    spark = pages.sparkSession
    if not (root := Folder(spark, folder).arrow_uri()):
        raise OSError(f"Arrow cannot open the file system of {folder}")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator) -> Iterator[tuple]:
        fs, path = FileSystem.from_uri(root)
        for first_row in rows:
            name = f"pages-{uuid.uuid4().hex}.warc.gz"
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{name}.open", None, buffer_size=1 << 20
            ) as archive:
                size = 0
                for row in chain([first_row], rows):
                    size += archive.write(_encode_page_record(*row, date))
                    if size >= archive_bytes:
                        break
            fs.move(f"{path}/{name}.open", f"{path}/{name}")
            yield root, name, size

    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    with scratch(spark) as materialize_result:
        duplicates = (
            payloads.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
            .filter("first < last")
        )
        # Joining to a materialized table lets adaptive execution handle skew from a very common payload.
        records = payloads.join(
            materialize(duplicates, "repeated-payloads"), "digest", "left"
        ).select(
            "page_id",
            "url",
            "payload",
            F.expr("if(first < page_id, first, NULL)").alias("original"),
        )
        return materialize_result(
            map_rows(records, write_partition, _ARCHIVE_SCHEMA), "archives"
        )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _encode_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_id is None:
        return warc_format.encode_record(headers, http_header + payload)
    headers |= {
        "WARC-Refers-To": _record_id(original_id, digest),
        "WARC-Profile": _REVISIT_PROFILE,
    }
    return warc_format.encode_record(headers, http_header)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``.warc.gz`` files in a folder with their sizes, running on the executors."""

    def get_file_sizes(rows: Iterator) -> Iterator[tuple]:
        for root, file_path in rows:
            fs, path = FileSystem.from_uri(root)
            yield root, file_path, fs.get_file_info(
                posixpath.join(path, file_path)
            ).size

    archives = read_tree(spark, folder).filter(F.col("file_path").endswith(".warc.gz"))
    return map_rows(
        archives.select("root", "file_path"), get_file_sizes, _ARCHIVE_SCHEMA
    )


def read_archives(archives: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Read the archives returned by ``write_archives`` or ``list_archives``, one row per record.

    ``payload`` is the record's block, without the HTTP header if it has one. The names in
    ``headers`` are lowercased. Bytes outside any valid record produce a row of type ``damaged``
    with their ``offset`` and ``stored_bytes``, and reading resumes after them. A record may be
    longer than a split, and the result does not depend on ``split_bytes``. Empty archives and empty
    input produce no rows.
    """

    def read_splits(splits: Iterator) -> Iterator[tuple]:
        for root, file_path, start in splits:
            fs, path = FileSystem.from_uri(root)
            with fs.open_input_file(posixpath.join(path, file_path)) as archive:
                for record in warc_format.ArchiveReader(archive).records(
                    start, start + split_bytes
                ):
                    yield _record_to_row(file_path, record)

    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes).cast("long"))
    )
    splits = archives.filter("size > 0").select(
        "root", "file_path", start_offsets.alias("start")
    )
    return map_rows(
        repartition_for_parallelism(splits, "file_path", "start"),
        read_splits,
        _RECORD_SCHEMA,
    )


def _record_to_row(file_path: str, record: warc_format.Record) -> tuple:
    get_header = record.headers.get
    page_id = get_header("warc-page-id", "")
    return (
        file_path,
        record.start,
        record.end - record.start,
        get_header("warc-type", "damaged"),
        get_header("warc-record-id"),
        get_header("warc-target-uri"),
        int(page_id) if re.fullmatch("-?[0-9]+", page_id) else None,
        get_header("warc-refers-to"),
        get_header("warc-payload-digest"),
        list(record.headers.items()),
        record.payload(),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of the given columns of the response that a revisit refers to.

    It is null for other record types, and when the response is missing from ``records``. The input
    is scanned twice, so pass a materialized table.
    """
    responses = (
        records.filter("record_type = 'response'")
        .select(
            F.col("record_id").alias("target"), F.struct(*columns).alias("original")
        )
        .dropDuplicates(["target"])
    )
    # Records without a reference use their own id as the join key, to avoid skew on null keys.
    keyed = records.withColumn("target", F.coalesce("refers_to", "record_id"))
    joined = keyed.join(materialize(responses, "responses"), "target", "left").drop(
        "target"
    )
    return joined.withColumn(
        "original", F.when(F.col("record_type") == "revisit", F.col("original"))
    )
