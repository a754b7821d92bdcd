"""Tests for the physical plans of the main reports, which determine how they scale."""

from __future__ import annotations

import re

import pytest

from tests.support import data_dir
from tieout.catalog import get_registered_jobs


@pytest.fixture
def plan_of(capsys):
    def explain(session, job_name: str) -> str:
        result_df = get_registered_jobs()[job_name](session, data_dir("sf0.001"))
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "reconcile_tolerance",
        "reconcile_as_of_close",
        "reconcile_deduplicated",
        "threshold_sweep",
    ],
)
def test_reports_avoid_python_udfs_use_equi_joins_and_scan_lines_once(
    spark_at_scale, plan_of, name
):
    plan = plan_of(spark_at_scale, name)
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)
    assert plan.count("export_a.parquet") == 1


def test_monthly_totals_read_five_columns_and_shuffle_only_partial_sums(spark, plan_of):
    plan = plan_of(spark, "monthly_totals")
    assert [schema.count(":") for schema in re.findall("ReadSchema: (.*)", plan)] == [
        5
    ] * 5
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and "partial_sum" in plan


def test_daily_totals_are_shuffled_before_exploding_by_grain(spark, plan_of):
    plan = plan_of(spark, "totals_by_period_grain")
    operators = " ".join(re.findall(r"\(\d+\) (Exchange|Generate|HashAggregate)", plan))
    assert operators.endswith(
        "HashAggregate Exchange HashAggregate Exchange Generate HashAggregate HashAggregate"
    )
    assert operators.count("Exchange") == 2 and plan.count("export_a.parquet") == 1


def test_top_discrepancies_applies_window_group_limit_before_shuffle(spark, plan_of):
    assert "row_number(), 10, Partial" in plan_of(spark, "top_discrepancies")


@pytest.mark.parametrize("name", ["reconcile_tolerance", "reconcile_as_of_close"])
def test_large_ledger_is_shuffled_once_for_join(spark_at_scale, plan_of, name):
    plan = plan_of(spark_at_scale, name)
    # One exchange each for the date calendar, the partial sums, and the two sides of the join.
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 4
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 6
