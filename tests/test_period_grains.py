"""Tests for aggregating totals at multiple period grains, each defined by a date format."""

from __future__ import annotations

import pytest

from tests.support import assert_rows_equal, write_tables
from tieout.plans.totals.summaries import totals_by_period_grain


def line(dated: str | None, charges: int | None, practitioner: str | None = "P"):
    return 1, 2, practitioner, "2025-12-01", dated, charges


def test_all_grains_include_duplicates_and_null_names_and_exclude_undated_lines(
    spark_at_scale, tmp_path
):
    valid = [
        line("2025-01-01", 10),
        line("2025-01-01", 10),
        line("2025-01-31 23:59:59", 1),
    ]
    edge_cases = [
        line("2024-02-29", None, practitioner=None),
        line(None, 100),
        line("Total", 100),
    ]
    expected = [
        ("%Y-%m-%d", "a", "P", "2025-01-01", 20, 0, 0, 2),
        ("%Y-%m-%d", "a", "P", "2025-01-31", 1, 0, 0, 1),
        ("%B_%Y", "a", "P", "January_2025", 21, 0, 0, 3),
        ("%Y", "a", "P", "2025", 21, 0, 0, 3),
        ("%Y-%m-%d", "a", None, "2024-02-29", 0, 0, 0, 1),
        ("%B_%Y", "a", None, "February_2024", 0, 0, 0, 1),
        ("%Y", "a", None, "2024", 0, 0, 0, 1),
    ]
    assert_rows_equal(
        totals_by_period_grain(
            spark_at_scale, write_tables(tmp_path, 2, export_a=valid + edge_cases)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "date_format, expected",
    [
        ("%m", [("01", 5), ("11", 2)]),
        ("%y", [("25", 7)]),
        ("%Y-%W", [("2025-01", 1), ("2025-43", 2), ("1925-01", 4)]),
        ("%Y%-m%-d", [("2025111", 3), ("1925111", 4)]),
    ],
)
def test_groups_dates_by_period_label_and_ignores_duplicate_formats(
    spark, tmp_path, date_format, expected
):
    lines = [
        line("2025-01-11", 1),
        line("2025-11-01", 2),
        line("1925-01-11", 4),
        line(None, 8),
    ]
    totals_df = totals_by_period_grain(
        spark, write_tables(tmp_path, export_a=lines), [date_format, "%Y", date_format]
    )
    assert_rows_equal(
        totals_df.select("period", "charges"), [*expected, ("2025", 3), ("1925", 4)]
    )


def test_empty_input_returns_no_totals(spark, tmp_path):
    assert totals_by_period_grain(spark, write_tables(tmp_path)).isEmpty()
