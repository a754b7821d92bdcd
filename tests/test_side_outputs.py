"""Tests for job side outputs and validation errors."""

from __future__ import annotations

import pytest

from tests.support import assert_rows_equal, make_system_a_lines, write_tables
from tieout.operators.summarize import aggregate_by_period
from tieout.plans.ledger.keys import convert_ledger_keys
from tieout.plans.quality.controls import ControlTotalError, validate_control_totals
from tieout.plans.reconciliation.reports import reconcile_tolerance
from tieout.plans.totals.summaries import standardize_lines, totals_by_period_grain

LINES = [
    (1, 2, "P", "2025-02-01", "2025-01-05", 10),
    (1, 3, "Q", "2025-02-01", "2025-01-05", 5),
]


def test_writes_converted_keys_to_new_ledger_and_quarantines_invalid_keys(
    spark, tmp_path
):
    entries = [("P_April_2025", 1), (" P_2025-04", 2), ("TOTAL", 3), (None, 4)]
    convert_ledger_keys(
        spark, write_tables(tmp_path, ledger_entries=entries), str(tmp_path / "out")
    )
    for name, expected in (
        ("ledger", [("P_2025-04", 1), ("P_2025-04", 2)]),
        ("quarantine", entries[2:]),
    ):
        output_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert_rows_equal(output_df.select("matchkey", "ledger_charges"), expected)


def test_incomplete_summary_fails_control_total_validation(spark):
    lines_df = make_system_a_lines(spark, LINES)
    with pytest.raises(ControlTotalError, match="system a kept charges of 15.0000"):
        validate_control_totals(
            lines_df, aggregate_by_period(lines_df).filter("practitioner = 'P'")
        )


def test_rejects_unsupported_date_format_before_reading(spark, tmp_path):
    with pytest.raises(ValueError, match="unsupported directive"):
        totals_by_period_grain(spark, str(tmp_path / "nowhere"), ["%Y-%U"])
