"""Apply the ledger's change feed, build its version history and report its effect on reconciliation.

A change either replaces all entries for its key with a single entry or deletes them. Changes may
arrive duplicated, late or out of order, so the latest is chosen only by ``changed_at``, with
``change_id`` as the tiebreaker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.config import validate_threshold
from tieout.functions.amounts import sum_measures, prefix_measures, total
from tieout.functions.comparison import (
    MISSING,
    booking_status,
    is_exact,
    match_status,
    within_tolerance,
)
from tieout.functions.dates import month_close_timestamp, parse_date
from tieout.functions.keys import concat_key
from tieout.operators.joins import join_skewed
from tieout.operators.ordering import add_window_columns
from tieout.operators.reconcile import compare_to_ledger, with_differences
from tieout.operators.summarize import BY_SYSTEM, aggregate_by_period
from tieout.plans.reconciliation.reports import read_entries, read_totals
from tieout.profiles import THRESHOLD
from tieout.sinks.incremental import KeyedTable
from tieout.sinks.tables import publish
from tieout.sources.lines import read_lines
from tieout.sources.tables import SCHEMAS, read_table
from tieout.storage import materialize, new_folder

_CHANGE_ORDER = ["changed_at", "change_id"]


def change_record() -> Column:
    """Pack a change into a struct, ordered so that ``max`` selects the latest change."""
    return F.struct(*_CHANGE_ORDER, "is_delete", *prefix_measures("ledger"))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each ``matchkey``, including deletes."""
    latest = changes.groupBy("matchkey").agg(F.max(change_record()).alias("change"))
    return latest.select("matchkey", "change.*")


def apply_corrections(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ledger's keys and amounts after applying the changes."""
    latest = get_latest_changes(changes)
    columns = ["matchkey", *prefix_measures("ledger")]
    joined = join_skewed(
        latest.select("matchkey", "change_id"), ledger, ["matchkey"], keep="many"
    )
    unchanged = joined.filter(F.isnull("change_id")).select(*columns)
    return unchanged.union(latest.filter(~F.col("is_delete")).select(*columns))


class StoredLedger:
    """A ledger table that merges batches of changes idempotently and in any order.

    The latest change is stored for each key, with a tombstone for deletes, so a late-arriving
    older change cannot overwrite an entry or restore a deleted one.
    """

    def __init__(self, spark: SparkSession, path: str):
        change_schema = "change_id bigint, changed_at timestamp_ntz, is_delete boolean"
        self._table = KeyedTable(
            spark, path, f"{SCHEMAS['ledger_entries']}, {change_schema}", ["matchkey"]
        )

    def load(self, ledger: DataFrame) -> None:
        """Load the initial entries, unless the table has already been written to."""
        if self._table.version == 0:
            change_defaults = {
                **dict.fromkeys(_CHANGE_ORDER, F.lit(None)),
                "is_delete": F.lit(False),
            }
            self._table.replace("opening", ledger.withColumns(change_defaults))

    def merge(self, changes: DataFrame) -> None:
        """Upsert each key's latest change if it is newer than the stored one."""
        change_order = F.struct(*_CHANGE_ORDER)
        applied = self._table.read().filter(F.isnotnull("change_id"))
        incoming = get_latest_changes(changes).join(
            applied.select("matchkey", change_order.alias("seen")), "matchkey", "left"
        )
        updates = materialize(
            incoming.filter(F.isnull("seen") | (change_order > F.col("seen"))),
            "changes",
        )
        if not updates.isEmpty():
            label = f"changes-{self._table.version}"
            self._table.replace(label, updates.withColumn("memo", F.lit(None)))

    def entries(self) -> DataFrame:
        """Return the current entries, each with the ``change_id`` that produced it, if any."""
        return (
            self._table.read()
            .filter(~F.col("is_delete"))
            .drop("changed_at", "is_delete")
        )


@ready_made
def apply_ledger_changes(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Store the ledger, merge the change feed into it, and return its entries."""
    stored_ledger = StoredLedger(spark, destination or new_folder(spark, "ledger"))
    stored_ledger.load(read_entries(spark, data_dir))
    stored_ledger.merge(read_table(spark, data_dir, "ledger_changes"))
    return stored_ledger.entries()


@ready_made
def ledger_history(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of corrections: each version of a key with its validity interval."""
    changes = (
        read_table(spark, data_dir, "ledger_changes").drop("received_at").distinct()
    )
    versions = add_window_columns(
        changes,
        ["matchkey"],
        _CHANGE_ORDER,
        sums={"version_no": F.lit(1)},
        following={"valid_to": F.col("changed_at")},
    )
    history = versions.filter(~F.col("is_delete")).select(
        "change_id",
        "matchkey",
        F.col("version_no").cast("int"),
        *prefix_measures("ledger"),
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )
    return publish(history, "ledger-history", destination)


@ready_made
def reconcile_as_of_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact reconciliation as of each month's close, along with late-arriving charges."""
    is_on_time = F.col("received_at") < month_close_timestamp("line_date")
    late_charges = total(F.when(~is_on_time, F.col("charges"))).alias("late_charges")
    totals = aggregate_by_period(
        read_lines(spark, data_dir),
        aggregates=[*sum_measures(is_on_time), late_charges],
    )
    totals = totals.drop("period_start")
    # A key only matches totals for the month in its suffix, so deriving its close needs no join.
    month = parse_date(F.substring_index("matchkey", "_", -1), ["yyyy-M"])
    changes = read_table(spark, data_dir, "ledger_changes")
    pre_close_changes = changes.filter(
        F.col("changed_at") < month_close_timestamp(month)
    )
    report = compare_to_ledger(
        totals,
        materialize(
            apply_corrections(read_entries(spark, data_dir), pre_close_changes),
            "ledger-at-close",
        ),
    )
    status = booking_status(is_exact()).alias("match_status")
    return report.select(*totals.columns, *prefix_measures("ledger"), status)


@ready_made
def report_changes_between_runs(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the totals whose tolerance status changes after corrections, with both statuses."""
    validate_threshold(threshold)
    totals = read_totals(spark, data_dir)
    is_match = within_tolerance(threshold)
    latest = get_latest_changes(read_table(spark, data_dir, "ledger_changes"))
    affected_totals = with_differences(
        totals.join(latest, concat_key() == F.col("matchkey"))
    ).select(
        *totals.columns,
        F.when(F.col("is_delete"), MISSING)
        .otherwise(match_status(is_match))
        .alias("status_after"),
    )
    status_before = F.when(F.count("matchkey") == 0, MISSING).otherwise(
        match_status(F.bool_and(is_match))
    )
    return (
        compare_to_ledger(affected_totals, read_entries(spark, data_dir))
        .groupBy(*BY_SYSTEM, "period", "status_after")
        .agg(status_before.alias("status_before"))
        .filter(F.col("status_before") != F.col("status_after"))
        .select(*BY_SYSTEM, "period", "status_before", "status_after")
    )
