"""Tests for incremental table updates, including interrupted and replayed batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    make_export_files_df,
    make_df,
    make_system_a_lines,
    stopping,
    write_file_tree,
)
from tieout.operators.summarize import aggregate_by_period
from tieout.plans.exports.ingest import LineStore
from tieout.plans.ledger.corrections import StoredLedger
from tieout.plans.totals.batches import merge_batch, open_summary
from tieout.profiles import FILE_SYSTEMS
from tieout.sinks.incremental import KeyedTable, hash_partition_id
from tieout.sources.folders import read_tree
from tieout.sources.tables import SCHEMAS


@pytest.mark.parametrize("compact_after", [2, 16])
def test_batch_replaces_all_rows_with_matching_keys(spark, tmp_path, compact_after):
    schema = "key string, value int"
    steps = [
        ([("a", 1), ("a", 2), ("b", 3), (None, 4)], [("a", 1), ("a", 2), ("b", 3)]),
        ([("a", 5), ("c", 6)], [("a", 5), ("b", 3), ("c", 6)]),
        ([("b", None), ("c", 7), ("c", 7)], [("a", 5), ("c", 7), ("c", 7)]),
        ([("b", 8)], [("a", 5), ("b", 8), ("c", 7), ("c", 7)]),
    ]
    for step_no, (rows, expected) in enumerate(steps):
        table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_after)
        batch_df = make_df(spark, schema, rows)
        table.replace(f"step-{step_no}", batch_df, removed=batch_df.value.isNull())
        table.replace("step-0", make_df(spark, schema, [("a", 99)]))
        assert_rows_equal(table.read(), [*expected, (None, 4)])


def test_batch_reads_and_compacts_only_affected_partitions(spark, tmp_path):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark,
            str(tmp_path),
            "id bigint, value int",
            ["id"],
            2,
            hash_partition_id("id", 8),
        )

    open_table().replace("all", spark.range(100).withColumn("value", F.lit(0)))
    for value in (1, 2):
        assert len(open_table().read(only=spark.range(1)).inputFiles()) == value
        open_table().replace(
            f"one-{value}", spark.range(1).withColumn("value", F.lit(value))
        )
    assert len(list(tmp_path.glob("*-whole-*/rows/_part=*"))) == 1
    assert_rows_equal(
        open_table().read(), [(key, 0 if key else 2) for key in range(100)]
    )


def test_reads_single_batch_even_if_compacted_or_empty(spark, tmp_path):
    schema = "key string, value int"

    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), schema, ["key"], compact_after=1)

    batches = {
        "first": [("a", 1), ("b", 2), ("c", 3)],
        "second": [("a", 4), ("b", None), (None, 5)],
        "empty": [],
    }
    for label, rows in batches.items():
        open_table().replace(
            label, make_df(spark, schema, rows), removed=F.isnull("value")
        )
    assert len(list(tmp_path.glob("*-whole-*-second"))) == 1
    for label, rows in batches.items():
        assert_rows_equal(
            open_table().read_batch(label), [row for row in rows if row[1] is not None]
        )


def test_summary_merge_is_atomic_and_idempotent(spark, tmp_path):
    def merge(batch_id: int, *dates: str):
        lines_df = make_system_a_lines(
            spark, [(batch_id, 2, "P", "2025-01-01", date, 10) for date in dates]
        )
        merge_batch(
            open_summary(spark, str(tmp_path)), batch_id, aggregate_by_period(lines_df)
        )

    def read_summary():
        summary_df = open_summary(spark, str(tmp_path)).read()
        return summary_df.select(
            "period", "charges", "lines", "first_batch", "last_batch"
        )

    merge(1, "2024-12-01")
    with stopping():
        merge(2, "2024-12-30", "2025-01-02")
    assert_rows_equal(read_summary(), [("2024-12", 10, 1, 1, 1)])
    for _ in range(2):
        merge(2, "2024-12-30", "2025-01-02")
        assert_rows_equal(
            read_summary(), [("2024-12", 20, 2, 1, 2), ("2025-01", 10, 1, 2, 2)]
        )


def test_stale_changes_do_not_overwrite_updates_or_restore_deleted_keys(
    spark, tmp_path
):
    def make_changes_df(*changes):
        rows = [
            (n, key, amount is None, amount, None, None, day, day)
            for n, key, amount, day in changes
        ]
        return make_df(spark, SCHEMAS["ledger_changes"], rows)

    early, late = "2025-01-01", "2025-02-01"
    newer_df = make_changes_df((5, "kept", 50, late), (6, "deleted", None, late))
    older_df = make_changes_df(
        (4, "kept", 40, late), (9, "deleted", 90, early), (7, "new", 70, early)
    )
    initial_df = make_df(
        spark,
        SCHEMAS["ledger_entries"],
        [("kept", 1), ("kept", 2), ("deleted", 3), (None, 4)],
    )
    for batch_df in (newer_df, older_df, newer_df.union(older_df)):
        ledger = StoredLedger(spark, str(tmp_path))
        ledger.load(initial_df)
        ledger.merge(batch_df)
    expected = [("kept", 50, 5), ("new", 70, 7), (None, 4, None)]
    assert_rows_equal(
        ledger.entries().select("matchkey", "ledger_charges", "change_id"), expected
    )


@pytest.mark.parametrize("as_folder", [False, True])
def test_ingests_each_file_exactly_once_despite_interruption(
    spark, tmp_path, as_folder
):
    def open_store() -> LineStore:
        return LineStore(spark, str(tmp_path / "store"), [FILE_SYSTEMS["b"]])

    def make_files_df(files: dict):
        return (
            read_tree(spark, write_file_tree(tmp_path / "in", files))
            if as_folder
            else make_export_files_df(spark, files)
        )

    initial_files = {"b/P/1.csv": b"Charges\n1", "b/P/bad.csv": b""}
    all_files = {**initial_files, "b/P/2.csv": b"Charges\n2\n3"}
    assert open_store().ingest(make_files_df(initial_files)) == 2
    with stopping():
        open_store().ingest(make_files_df(all_files))
    assert [open_store().ingest(make_files_df(all_files)) for _ in range(2)] == [1, 0]
    assert_rows_equal(
        open_store().lines().select("charges", "run_no"), [(1, 1), (2, 2), (3, 2)]
    )
    assert_rows_equal(
        open_store().quarantine().select("file_path", "reason"),
        [("b/P/bad.csv", "empty_file")],
    )
    assert open_store().handled_files().count() == 3


def test_ingests_inaccessible_file_when_it_becomes_available(spark, tmp_path):
    store = LineStore(spark, str(tmp_path / "store"), [FILE_SYSTEMS["b"]])
    files_df = read_tree(
        spark, write_file_tree(tmp_path / "in", {"b/P/1.csv": b"Charges\n1"})
    )
    store.ingest(files_df.withColumn("root", F.lit((tmp_path / "unmounted").as_uri())))
    assert_rows_equal(store.quarantine().select("reason"), [("not_accessible",)])
    assert [store.ingest(files_df) for _ in range(2)] == [1, 0]
    assert_rows_equal(store.lines().select("charges", "run_no"), [(1, 2)])
    assert store.quarantine().isEmpty()
