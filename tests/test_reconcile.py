"""Tests for the rules that reconcile totals against the ledger."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df
from tieout import ConfigError
from tieout.functions.amounts import MEASURES, columns_ddl, prefix_measures
from tieout.functions.comparison import match_status, within_tolerance
from tieout.operators.reconcile import (
    build_exact_report,
    join_ledger,
    build_tolerance_report,
)

INF = float("inf")
BASE_AMOUNTS = (1000, 800, 200)
YES, NO = "Match", "Mismatch"

# (name, total amounts, ledger amounts, exact status, percent differences, status at 25% tolerance, strict status)
CASES = [
    ("equal", BASE_AMOUNTS, BASE_AMOUNTS, YES, (0, 0, 0), YES, YES),
    ("within", BASE_AMOUNTS, (900, 800, 200), NO, (10, 0, 0), YES, YES),
    ("on the limit", BASE_AMOUNTS, (1250, 800, 200), NO, (25, 0, 0), YES, YES),
    ("just over", BASE_AMOUNTS, (1250.01, 800, 200), NO, (25.001, 0, 0), NO, NO),
    ("no entry", BASE_AMOUNTS, None, None, (0, 0, 0), YES, NO),
    ("null amount", BASE_AMOUNTS, (1000, None, 200), NO, (0, 0, 0), YES, NO),
    ("negative", (1000, -800, 200), (1000, -100, 200), NO, (0, -87.5, 0), YES, NO),
    ("both zero", (1000, 800, 0), (1000, 800, 0), YES, (0, 0, 0), YES, YES),
    ("zero total", (1000, 800, 0), (1000, 800, 5), NO, (0, 0, INF), NO, NO),
    ("float noise", (0.1 + 0.2, 1, 1), (0.3, 1, 1), YES, (0, 0, 0), YES, YES),
    ("repeated", BASE_AMOUNTS, BASE_AMOUNTS, YES, (0, 0, 0), YES, YES),
    ("repeated", BASE_AMOUNTS, (500, 800, 200), NO, (50, 0, 0), NO, NO),
]


def make_reconcile_inputs(spark, totals, entries, dtype="decimal(18,4)"):
    def format_amounts(amounts):
        return [a if a is None or dtype == "double" else f"{a:.4f}" for a in amounts]

    return (
        make_df(
            spark,
            f"practitioner string, period string, {columns_ddl(MEASURES, dtype)}",
            [(name, "2025-01", *format_amounts(amounts)) for name, amounts in totals],
        ),
        make_df(
            spark,
            f"matchkey string, {columns_ddl(prefix_measures('ledger'), dtype)}",
            [
                (name and f"{name}_2025-01", *format_amounts(amounts))
                for name, amounts in entries
            ],
        ),
    )


@pytest.fixture(params=["decimal(18,4)", "double"])
def cases(spark, request):
    entries = [(case[0], case[2]) for case in CASES if case[2]]
    entries += [
        ("ledger only", BASE_AMOUNTS),
        (None, BASE_AMOUNTS),
        ("EQUAL", BASE_AMOUNTS),
        (" no entry", BASE_AMOUNTS),
    ]
    return make_reconcile_inputs(
        spark, {case[:2] for case in CASES}, entries, request.param
    )


def test_exact_rule(cases):
    report_df = build_exact_report(*cases)
    expected = [(f"{case[0]}_2025-01", case[3]) for case in CASES if case[3]]
    assert_rows_equal(report_df.select("concat_key", "match_status"), expected)
    assert len(report_df.columns) == 11


def test_tolerance_rule(cases):
    report_df = build_tolerance_report(*cases, 25)
    expected = [(case[0], *map(float, case[4]), case[5], "") for case in CASES]
    assert_rows_equal(
        report_df.select(
            "practitioner", *prefix_measures("pct"), "match_status", "comment"
        ),
        expected,
    )


def test_strict_rule(cases):
    report_df = build_tolerance_report(*cases, 25, strict=True)
    assert_rows_equal(
        report_df.select("practitioner", "match_status"), [(c[0], c[6]) for c in CASES]
    )


def test_tolerance_report_requires_threshold(cases):
    with pytest.raises(ConfigError, match="threshold"):
        build_tolerance_report(*cases, None)


def test_join_ledger_suffixes_overlapping_columns(cases):
    totals_df, ledger_df = (
        df.withColumn("note", F.lit(i)) for i, df in enumerate(cases)
    )
    joined_df = join_ledger(totals_df, ledger_df, "inner")
    assert_rows_equal(joined_df.select("note_x", "note_y").distinct(), [(0, 1)])


_AMOUNT_STRATEGY = st.decimals(-10_000, 10_000, places=4) | st.sampled_from(
    [Decimal(n) for n in (0, 4, 5)]
)
_MEASURES_STRATEGY = st.tuples(_AMOUNT_STRATEGY, _AMOUNT_STRATEGY, _AMOUNT_STRATEGY)


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.tuples(_MEASURES_STRATEGY, _MEASURES_STRATEGY), min_size=30))
def test_matching_is_reflexive_and_monotonic_in_tolerance(spark, pairs):
    totals, entries = (
        [(f"p{i}", pair[side]) for i, pair in enumerate(pairs)] for side in (0, 1)
    )
    assert build_exact_report(*make_reconcile_inputs(spark, totals, totals)).filter(
        f"match_status = '{YES}'"
    ).count() == len(totals)
    matched = []
    for threshold in (0, 25, 150.5):
        report_df = build_tolerance_report(
            *make_reconcile_inputs(spark, totals, entries), threshold
        )
        rows = report_df.withColumn(
            "quick", match_status(within_tolerance(threshold))
        ).collect()
        assert all(row.match_status == row.quick for row in rows)
        matched.append({row.practitioner for row in rows if row.match_status == YES})
    assert matched[0] <= matched[1] <= matched[2]
