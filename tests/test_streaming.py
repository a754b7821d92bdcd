"""Tests for streaming jobs: out-of-order input and recovery from failures before checkpointing."""

from __future__ import annotations

import os
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_df,
    stopping,
    write_file_tree,
)
from tieout.functions.signatures import POSTING_COLUMNS
from tieout.operators import joins
from tieout.sinks.incremental import KeyedTable
from tieout.sources.folders import watch_files
from tieout.sources.lines import tables_to_lines
from tieout.sources.tables import SCHEMAS
from tieout.streaming.live_reports import start_correction_check, start_tolerance_report
from tieout.streaming.live_summary import open_quarantine, start_file_summary
from tieout.streaming.monitors import (
    start_intake_quality,
    start_resent_alerts,
    start_upload_sessions,
)


class StreamingSource:
    """File-based streaming source for tests. Each delivery adds one Parquet file to a table's directory."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.root = root
        self.folder = str(root / "job")

    def deliver(self, table: str, *rows) -> None:
        (self.root / table).mkdir(exist_ok=True)
        file_index = len(list((self.root / table).iterdir()))
        pq.write_table(
            make_arrow_table(SCHEMAS[table], rows),
            self.root / table / f"{file_index}.parquet",
        )

    def stream(self, table: str, **options):
        return (
            self.spark.readStream.schema(SCHEMAS[table])
            .options(**options)
            .parquet(str(self.root / table))
        )

    def lines(self, **options):
        return tables_to_lines(
            {"a": self.stream("export_a", **options)}, POSTING_COLUMNS
        )


@pytest.fixture
def inbox(spark_at_scale, tmp_path) -> StreamingSource:
    return StreamingSource(spark_at_scale, tmp_path)


def line(
    file_id=1, received="2025-02-01", dated="2025-01-10", charges=10, practitioner="P"
):
    return (
        file_id,
        2,
        practitioner,
        received,
        dated,
        charges,
        None,
        None,
        None,
        None,
        77,
    )


def resumed(start_job, after_commit: bool = True):
    """Interrupt the job just before or after its next table commit, then restart it and run to completion."""
    with stopping(after_commit=after_commit):
        start_job().finish()
    return start_job().finish()


@pytest.mark.parametrize("committed", [False, True])
def test_tolerance_report_upserts_rows_as_totals_change(inbox, committed):
    ledger_df = make_df(
        inbox.spark, SCHEMAS["ledger_entries"], [("P_2025-01", 30), ("P_2025-01", 10)]
    )

    def start_job():
        return start_tolerance_report(inbox.lines(), inbox.folder, ledger_df, 25)

    inbox.deliver("export_a", line(), line(dated="Total"), line(practitioner="Q"))
    start_job().finish()
    inbox.deliver("export_a", line(2))
    resumed(start_job, committed)
    inbox.deliver("export_a", line(3))
    expected = [
        ("P", 30, 0, "Match"),
        ("P", 30, 20, "Mismatch"),
        ("Q", 10, None, "Match"),
    ]
    assert_rows_equal(
        start_job()
        .finish()
        .select("practitioner", "charges", "diff_charges", "match_status"),
        expected,
    )
    assert_rows_equal(
        inbox.spark.read.parquet(f"{inbox.folder}/undated_lines").select("reason"),
        [("footer",)],
    )


def test_each_batch_reads_stored_totals_once_and_skips_hot_key_scan(inbox):
    entries = [("P_2025-01", amount) for amount in range(5)]
    ledger_df = make_df(
        inbox.spark,
        SCHEMAS["ledger_entries"],
        [*entries, *[("Q_2025-02", 10)] * 3, *[(None, 1)] * 3],
    )
    for rows in ([line(), line(practitioner="Q")], [line(2)], [line(3)]):
        inbox.deliver("export_a", *rows)
    with (
        patch.object(joins, "_hot_keys", wraps=joins._hot_keys) as hot_keys_spy,
        patch.object(
            KeyedTable, "read", autospec=True, side_effect=KeyedTable.read
        ) as read_spy,
    ):
        job = start_tolerance_report(
            inbox.lines(maxFilesPerTrigger=1), inbox.folder, ledger_df, 25
        )
        job.queries[0].awaitTermination()
    expected = [*(("P", 30 - amount) for _, amount in entries), ("Q", None)]
    assert_rows_equal(job.table.read().select("practitioner", "diff_charges"), expected)
    assert read_spy.call_count == 3
    assert hot_keys_spy.called and all(
        sizes is not None for (_, _, sizes, _), _ in hot_keys_spy.call_args_list
    )


def test_tolerance_report_counts_duplicates_and_skips_empty_batches_and_null_keys(
    inbox,
):
    ledger_df = make_df(
        inbox.spark,
        SCHEMAS["ledger_entries"],
        [("P_2025-01", None), ("nan_2025-01", 1), (None, 1)],
    )

    def start_job():
        return start_tolerance_report(inbox.lines(), inbox.folder, ledger_df, 25)

    inbox.deliver("export_a")
    assert start_job().finish().isEmpty()
    inbox.deliver(
        "export_a",
        line(),
        line(),
        line(charges=None),
        line(dated=None),
        line(practitioner=None),
    )
    actual = (
        start_job()
        .finish()
        .select("practitioner", "charges", "matchkey", "diff_charges", "match_status")
    )
    assert_rows_equal(actual, [("P", 20, "P_2025-01", None, "Match")])


def test_correction_check_merges_both_streams_and_deletes_keys_absent_from_both(inbox):
    def start_job():
        return start_correction_check(
            inbox.lines(), inbox.stream("ledger_changes"), inbox.folder
        )

    def make_change(change_id: int, key: str, is_delete: bool, month: int):
        return (
            change_id,
            key,
            is_delete,
            20,
            0,
            0,
            datetime(2025, month, 1),
            datetime(2025, 5, 1),
        )

    inbox.deliver("export_a", line())
    inbox.deliver(
        "ledger_changes",
        make_change(1, "P_2025-01", False, 3),
        make_change(2, "X", False, 3),
    )
    actual = start_job().finish().select("concat_key", "match_status")
    assert_rows_equal(actual, [("P_2025-01", "Mismatch"), ("X", "Ledger_only")])
    inbox.deliver("export_a", line(2))
    inbox.deliver(
        "ledger_changes",
        make_change(3, "P_2025-01", True, 2),
        make_change(4, "X", True, 4),
    )
    assert_rows_equal(
        resumed(start_job).select("concat_key", "change_id", "match_status"),
        [("P_2025-01", 1, "Match")],
    )


def test_resent_alert_requires_second_file_regardless_of_lateness(inbox):
    def start_job():
        return start_resent_alerts(inbox.lines(), inbox.folder)

    inbox.deliver("export_a", line(), line(), line(charges=5))
    assert start_job().finish().isEmpty()
    inbox.deliver("export_a", line(), line(charges=5), line(2, "2019-01-01"))
    actual = resumed(start_job).select("charges", "files", "lines", "first_received")
    assert_rows_equal(actual, [(10, 2, 4, datetime(2019, 1, 1))])


def test_resent_alerts_scan_input_once_for_counts_and_once_for_values(inbox):
    input_rows = [line(), line(), line(2)]
    inbox.deliver("export_a", *input_rows)
    job = start_resent_alerts(inbox.lines(), inbox.folder)
    assert_rows_equal(job.finish().select("files", "lines"), [(2, 3)])
    assert sum(
        batch.numInputRows for batch in job.queries[0].recentProgress
    ) == 2 * len(input_rows)


def test_resent_alerts_treat_nulls_as_equal_and_skip_lines_without_signature(inbox):
    def start_job():
        return start_resent_alerts(inbox.lines(), inbox.folder)

    skipped_rows = [
        row
        for file_id in (1, 2)
        for row in (line(file_id, dated=None), line(file_id)[:-1])
    ]
    inbox.deliver("export_a")
    assert start_job().finish().isEmpty()
    inbox.deliver(
        "export_a",
        *skipped_rows,
        *[line(charges=None, practitioner=None)] * 2,
        line(None, received=None),
    )
    assert start_job().finish().isEmpty()
    inbox.deliver(
        "export_a",
        line(2, charges=None, practitioner=None),
        line(None),
        line(2, "2025-03-01"),
    )
    february = datetime(2025, 2, 1)
    march = datetime(2025, 3, 1)
    actual = (
        start_job()
        .finish()
        .select(
            "practitioner",
            "charges",
            "files",
            "lines",
            "first_received",
            "last_received",
        )
    )
    assert_rows_equal(
        actual,
        [(None, None, 2, 3, february, february), ("P", 10, 2, 3, february, march)],
    )


def test_intake_quality_counts_out_of_order_line_on_its_received_date(inbox):
    def start_job():
        return start_intake_quality(inbox.lines(), inbox.folder)

    inbox.deliver(
        "export_a", line(received="2025-02-16"), line(received="2025-02-15 23:59:59")
    )
    start_job().finish()
    inbox.deliver("export_a", line(received="2025-02-15", dated=None))
    expected = [
        ("a", date(2025, 2, 15), 2, 1, 0, 0, 0),
        ("a", date(2025, 2, 16), 1, 0, 0, 1, 10),
    ]
    assert_rows_equal(resumed(start_job), expected)


def test_late_line_merges_two_sessions(inbox):
    def start_job():
        return start_upload_sessions(inbox.lines(), inbox.folder)

    inbox.deliver(
        "export_a",
        *(line(received=f"2025-02-01 {t}") for t in ("09:00", "10:00", "10:30:01")),
    )
    assert start_job().finish().count() == 3
    inbox.deliver("export_a", line(received="2025-02-01 09:30", dated="Total"))
    expected = [
        (datetime(2025, 2, 1, 10), 3, 20),
        (datetime(2025, 2, 1, 10, 30, 1), 1, 10),
    ]
    assert_rows_equal(
        resumed(start_job).select("last_received", "lines", "charges"), expected
    )


def test_late_file_updates_its_month_and_invalid_file_is_quarantined(inbox):
    def start_job():
        return start_file_summary(inbox.stream("export_files"), inbox.folder)

    content = b"Transaction Date,Charges\n2020-01-05,10\n2020-01-06,1"
    inbox.deliver(
        "export_files",
        *((path, "2025-01-01", content) for path in ("b/P/1.csv", "b/P/~$1.csv")),
    )
    start_job().finish()
    inbox.deliver(
        "export_files",
        ("b/P/2.csv", "2024-01-01", content),
        ("b/P/3.csv", "2025-01-01", b""),
    )
    assert_rows_equal(resumed(start_job), [("b", "P", "2020-01", 22, 0, 0, 4, 2)])
    assert_rows_equal(
        open_quarantine(inbox.spark, inbox.folder).read().select("file_path"),
        [("b/P/3.csv",)],
    )


def test_watch_files_ingests_files_regardless_of_modification_time(inbox):
    for file_count in (1, 2):
        path = f"b/A+B/{file_count}.csv"
        root = write_file_tree(
            inbox.root / "in", {path: b"Transaction Date,Charges\n2020-01-05,10"}
        )
        os.utime(f"{root}/{path}", (0, datetime(2025 - file_count, 1, 1).timestamp()))
        summary_df = start_file_summary(
            watch_files(inbox.spark, root), inbox.folder
        ).finish()
        assert_rows_equal(
            summary_df.select("practitioner", "charges", "files"),
            [("A+B", 10 * file_count, file_count)],
        )


def test_watch_files_includes_underscore_paths_and_avoids_duplicates_on_restart(inbox):
    files = dict.fromkeys(
        ["b/P/1.csv", "b/P/_jan.csv", "b/_Q/1.csv"],
        b"Transaction Date,Charges\n2020-01-05,10",
    )
    root = write_file_tree(inbox.root / "in", files | {"b/P/empty.csv": b""})

    def start_job():
        return start_file_summary(watch_files(inbox.spark, root), inbox.folder)

    for summary_df in (resumed(start_job), start_job().finish()):
        assert_rows_equal(
            summary_df.select("practitioner", "charges"), [("P", 20), ("_Q", 10)]
        )
    assert_rows_equal(
        open_quarantine(inbox.spark, inbox.folder).read().select("reason"),
        [("empty_file",)],
    )
