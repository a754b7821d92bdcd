from __future__ import annotations

import gzip
from random import Random

import pyarrow as pa
import pytest

from tests.llm.samples import generate_text, add_conflicting_columns
from tests.support import assert_rows_equal, make_df
from tieout.llm.warc import (
    list_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tieout.llm.warc_format import ArchiveReader, encode_record

PAGES_SCHEMA = "page_id bigint, url string, html string"


def resource(block: bytes) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block)


def read_in_splits(content: bytes, split_bytes: int) -> list:
    offsets = range(0, len(content), split_bytes)
    return [
        record
        for start in offsets
        for record in ArchiveReader(pa.BufferReader(content)).records(
            start, start + split_bytes
        )
    ]


@pytest.mark.parametrize("size", [1, 2, 97, 1000, 10**6])
def test_splits_read_each_record_once_and_skip_nested_records(size):
    rng = Random(1)
    nested_archive = b"".join(resource(rng.randbytes(200)) for _ in range(3))
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        nested_archive,
        b"\r\n\r\n",
        rng.randbytes(3000),
    ]
    # Use compression level 0 so the nested gzip members appear verbatim in the file.
    content = b"".join(
        gzip.compress(gzip.decompress(resource(block)), 0) for block in blocks
    )
    assert nested_archive in content
    assert [record.block for record in read_in_splits(content, size)] == blocks


@pytest.mark.parametrize("size", [5000, 40_000, 10**7])
def test_reports_corrupt_records_once_without_losing_valid_records(size):
    blocks = [Random(n).randbytes(9000) for n in range(40)]
    members = list(map(resource, blocks))
    # Corrupt two gzip members: zero out bytes in one and truncate the last.
    members[20] = members[20][:500] + bytes(9) + members[20][509:]
    members[39] = members[39][:-5]
    records = read_in_splits(b"".join(members), size)
    assert [record.block for record in records] == [
        b"" if n in (20, 39) else blocks[n] for n in range(40)
    ]
    assert [record.end - record.start for record in records] == list(map(len, members))


def test_edge_case_pages_round_trip(spark_at_scale, tmp_path):
    at_dedup_threshold = "é" * 50
    below_dedup_threshold = "é" * 49 + "x"
    long_text = generate_text(1, 100_000)
    cases = [
        (7, "http://a.example/ü", at_dedup_threshold, 3),
        (3, None, at_dedup_threshold, None),
        (3, None, at_dedup_threshold, None),
        (None, "http://b.example", at_dedup_threshold, None),
        (4, "http://c.example", below_dedup_threshold, None),
        (5, "http://c.example", below_dedup_threshold, None),
        (6, "http://d.example", None, None),
        (8, "http://e.example/\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n", None),
        (9, "http://f.example", long_text, None),
    ]
    pages_df = add_conflicting_columns(
        make_df(spark_at_scale, PAGES_SCHEMA, cases), "payload", "digest"
    )
    archives_df = write_archives(
        pages_df, str(tmp_path / "an archive"), archive_bytes=600
    )
    assert archives_df.count() > 3
    assert_rows_equal(
        list_archives(spark_at_scale, str(tmp_path / "an archive")),
        archives_df.collect(),
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.glob("*/*")
    )

    records_df = resolve_revisits(
        read_archives(archives_df, split_bytes=20_000), "page_id", "payload"
    )
    payload_expr = "string(coalesce(original.payload, payload))"
    assert_rows_equal(
        records_df.selectExpr(
            "page_id", "url", payload_expr, "original.page_id", "record_type"
        ),
        [
            (
                page_id,
                url and url.replace("\r\n", "%0D%0A"),
                html or "",
                original_id,
                "revisit" if original_id else "response",
            )
            for page_id, url, html, original_id in cases
        ],
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        read_archives(
            write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))
        ).collect()
        == []
    )
