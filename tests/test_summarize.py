"""Tests for config-driven column mapping and aggregation."""

from __future__ import annotations

import math
import random
from datetime import date

import pandas as pd
import pytest

from tests.support import assert_rows_equal, make_df
from tieout import SystemConfig
from tieout.functions.reducers import REDUCERS, Reduction
from tieout.operators.standardize import to_source_rows, standardize
from tieout.operators.summarize import aggregate_by_period, reduce_groups, summarize

ORDER_COLUMNS = ["file_id", "row_no"]


def reduce_values(spark, groups: dict, reducers, value_type="decimal(18,4)"):
    rows = [
        (key, i // 4, i, value)
        for key, values in groups.items()
        for i, value in enumerate(values)
    ]
    random.Random(0).shuffle(rows)
    df = make_df(
        spark, f"key string, file_id bigint, row_no int, value {value_type}", rows
    ).repartition(3)
    return reduce_groups(
        df, ["key"], [Reduction("value", r, r) for r in reducers], ORDER_COLUMNS
    )


def test_all_reducers_match_pandas(spark_at_scale):
    rng = random.Random(3)
    groups = {
        "large": [
            rng.choice([None, rng.randint(-40, 90) / 4 or 1]) for _ in range(151)
        ],
        "nulls": [None, None],
        "one": [None, 2.5],
        "two": [0, 7],
        "even": [4, 1, 1, 9],
        "constant": [0.1] * 7,
        "symmetric": [0.1, 0.2, 0.3],
        None: [5],
    }
    pandas_df = pd.DataFrame(
        [(k, v) for k, values in groups.items() for v in values], columns=["k", "v"]
    )
    aggregated_df = pandas_df.groupby("k")["v"].agg(list(REDUCERS))
    expected = [
        (key, *(None if pd.isna(v) else float(v) for v in row))
        for key, row in aggregated_df.iterrows()
    ]
    actual = reduce_values(spark_at_scale, groups, REDUCERS).collect()
    assert_rows_equal(
        [(key, *(v if v is None else float(v) for v in row)) for key, *row in actual],
        expected,
    )


def test_product_avoids_intermediate_overflow(spark):
    groups = {
        "huge": [-1e13] + [1e13] * 30,
        "back": [1e12] * 90 + [1e-4] * 270,
        "zero": [1e13] * 90 + [0],
    }
    expected = [("huge", -math.inf), ("back", 1.0), ("zero", 0.0)]
    assert_rows_equal(reduce_values(spark, groups, ["prod"]), expected)


def test_text_is_concatenated_in_row_order_across_files_and_chunks(spark):
    rows = [
        ("k", 2, 2, "d"),
        ("k", 1, 70_000, "c"),
        ("k", 1, 10, "b"),
        ("k", 1, 9, "a"),
        ("k", 1, 2),
    ]
    rows += [("blank", 1, 3, ""), ("none", 1, 4)]
    df = make_df(spark, "key string, file_id bigint, row_no int, value string", rows)
    reductions = [
        Reduction("value", reducer, reducer) for reducer in ("sum", "first", "size")
    ]
    expected = [("k", "abcd", "a", 5), ("blank", "", "", 1), ("none", None, None, 1)]
    assert_rows_equal(reduce_groups(df, ["key"], reductions, ORDER_COLUMNS), expected)
    with pytest.raises(ValueError, match="order the rows"):
        reduce_groups(df, ["key"], reductions)


def make_system_config(columns: dict, **settings) -> SystemConfig:
    add_columns = {
        "Practitioner Name": "folder_name",
        "Source": "parent_folder_before_last",
    }
    return SystemConfig(
        "s", columns, **{"add_columns": add_columns, "date_format": "%Y-%m", **settings}
    )


@pytest.fixture
def table(spark):
    schema = "row_no int, practitioner string, ` POSTED ` date, `month` string, a string, `b.c` double"
    rows = [
        (2, "P", date(2025, 1, 31), "2025_02", "1", 10.0),
        (3, "P", None, "Feb 2025", "$2", 20.0),
    ]
    return make_df(spark, schema, rows)


def test_columns_are_renamed_simultaneously_and_folder_names_override_values(table):
    system = make_system_config(
        {"a": "b.c", "B.C": "a", "Absent": "x", "month": "Practitioner Name"}
    )
    standardized_df = standardize(to_source_rows(table, system), system)
    assert standardized_df.columns == [
        "row_no",
        "b.c",
        "a",
        "x",
        "Practitioner Name",
        "Source",
    ]
    assert_rows_equal(
        standardized_df, [(2, 1, 10, None, "P", "s"), (3, None, 20, None, "P", "s")]
    )


def test_date_post_takes_precedence_over_month_and_skips_aggregation(table):
    system = make_system_config({"Month": "Month", "Posted": "Date Post"})
    summary_df = summarize(
        standardize(to_source_rows(table, system), system), system, "Date Post"
    )
    assert_rows_equal(
        summary_df, [("2025_02", "2025-01", "P", "s"), ("Feb 2025", None, "P", "s")]
    )


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, [("P", "2025-02", 30, "ss")]),
        ({"text_reducer": "first"}, [("P", "2025-02", 30, "s")]),
        (
            {"date_format": None},
            [("P", "2025_02", 10, "s"), ("P", "Feb 2025", 20, "s")],
        ),
        ({"filter_conditions": {"posted": "not_empty"}}, [("P", "2025-02", 10, "s")]),
        (
            {"aggregate_functions": {"x": "mean"}, "amount_type": "double"},
            [("P", "2025-02", 15.0)],
        ),
    ],
)
def test_monthly_system_is_summarized_as_configured(table, settings, expected):
    system = make_system_config({"Month": "Month", "b.c": "x"}, **settings)
    assert_rows_equal(
        summarize(standardize(to_source_rows(table, system), system), system, "Month"),
        expected,
    )


def test_duplicate_normalized_headers_are_rejected(table):
    with pytest.raises(ValueError, match="once normalized"):
        to_source_rows(table.withColumn("a ", table.a), make_system_config({"a": "x"}))


@pytest.mark.parametrize(
    ("label", "expected"),
    [
        ("%B", {"January": 2, "March": 1}),
        ("%Y", {"2024": 1, "2025": 2}),
        ("%d/%Y", {"05/2024": 1, "05/2025": 2}),
    ],
)
def test_period_format_determines_aggregation_grain(spark, label, expected):
    rows = [(date(2024, 1, 5),), (date(2025, 1, 5),), (date(2025, 3, 5),), (None,)]
    lines_df = make_df(
        spark, "line_date date, charges int, payments int, adjustments int", rows
    )
    assert (
        dict(
            aggregate_by_period(lines_df, [], label).select("period", "lines").collect()
        )
        == expected
    )
