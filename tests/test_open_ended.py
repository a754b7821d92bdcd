"""Tests for the approximate, search and ML jobs against exact results and held-out labels."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.awkward import write_edge_case_tables
from tests.support import (
    assert_rows_equal,
    data_dir,
    connect_duckdb,
    make_df,
    make_system_a_lines,
    write_tables,
)
from tieout.functions.amounts import MEASURES
from tieout.operators.triples import build_search_tiles
from tieout.plans.copies.revisions import near_duplicate_exports
from tieout.plans.learning.causes import predict_causes, predict_mismatch_cause
from tieout.plans.learning.column_roles import suggest_column_roles
from tieout.plans.learning.forecast import forecast_charges, forecast_monthly_totals
from tieout.plans.reconciliation.explanations import explaining_sets
from tieout.plans.sql import load_sql
from tieout.plans.totals.estimates import (
    approx_amount_quantiles,
    approx_distinct_accounts,
)
from tieout.sources.lines import read_lines
from tieout.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, spark, spark_at_scale, tmp_path_factory):
    if request.param == "sample":
        return spark, data_dir("sf0.1")
    return spark_at_scale, write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


def test_approx_quantiles_are_input_values_within_rank_error_bound(tables):
    exact = (
        connect_duckdb(tables[1])
        .sql(load_sql("measure_cells"))
        .filter("period IS NOT NULL AND amount <> 0")
    )
    grouped = exact.aggregate(
        "source_system, measure, list(amount ORDER BY amount)"
    ).fetchall()
    amounts = {(system, measure): values for system, measure, values in grouped}
    rows = approx_amount_quantiles(*tables).collect()
    assert len(rows) == 5 * len(amounts)
    for system, measure, percentile, n, amount in rows:
        values = amounts[system, measure]
        min_rank = bisect_left(values, amount) + 1
        max_rank = bisect_right(values, amount)
        tolerance = n / 1000 + 1
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


def test_approx_quantiles_preserve_precision_and_skip_empty_measures(spark, tmp_path):
    amount = Decimal("99999999999999.9997")
    input_dir = write_tables(
        tmp_path, export_a=[(1, 2, "P", "2025-01-01", "2025-01", amount, 0)]
    )
    result_df = approx_amount_quantiles(spark, input_dir).select("measure", "amount")
    assert_rows_equal(result_df, [("charges", amount)] * 5)
    assert_rows_equal(
        approx_distinct_accounts(spark, input_dir),
        [("a", p, 1, 0) for p in ("2025-01", "2025", "ALL")],
    )


def test_approx_distinct_accounts_are_within_five_percent(tables):
    dated = (
        connect_duckdb(tables[1])
        .sql(load_sql("typed_lines"))
        .filter("source_system < 'c' AND period IS NOT NULL")
    )
    levels = dated.project(
        "source_system, account_id, unnest([period, period[:4], 'ALL']) AS level"
    )
    counts = levels.aggregate(
        "source_system, level, count(*), count(DISTINCT account_id)"
    )
    exact = {row[:3]: row[3] for row in counts.fetchall()}
    estimated = {row[:3]: row[3] for row in approx_distinct_accounts(*tables).collect()}
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[key] - count) <= max(2, count / 20)
        for key, count in exact.items()
    )


def test_near_duplicate_exports_match_all_pairs_comparison(tables):
    exact = connect_duckdb(tables[1]).sql(load_sql("similar_exports")).fetchall()
    assert any(similarity < 1 for _, _, similarity, _ in exact)
    assert_rows_equal(near_duplicate_exports(*tables), exact)


def test_lines_common_to_all_files_cause_no_false_positives_or_negatives(
    spark, tmp_path
):
    common = [1, 2, 3, 4]
    files = {file_id: [*common, 100 + file_id, 200 + file_id] for file_id in range(60)}
    files |= {
        70: [*common, *range(10, 14)],
        71: [*common, *range(10, 16)],
        72: common,
        73: common,
    }
    rows = [
        (
            file_id,
            row_no,
            f"P{file_id}",
            "2025-02-01",
            "2025-01-05",
            10,
            None,
            None,
            None,
            None,
            account,
        )
        for file_id, accounts in files.items()
        for row_no, account in enumerate(accounts)
    ]
    assert_rows_equal(
        near_duplicate_exports(spark, write_tables(tmp_path, export_a=rows)),
        [(70, 71, 0.8, False)],
    )


def test_explaining_sets_are_exact_and_minimal(spark_at_scale):
    rng = random.Random(4)
    lines = {}
    entries = []
    expected = {}

    def sum_measures(rows) -> tuple:
        return tuple(sum(row[i] or 0 for row in rows) for i in range(3))

    for file_id in range(80):
        pool = [
            [rng.choice([None, 0, -30, *range(20, 40)]) for _ in range(3)]
            for _ in range(5)
        ]
        file_lines = lines[file_id] = rng.choices(
            [*pool, [0, None, 0]], k=rng.randint(4, 12)
        )
        diff = sum_measures(rng.sample(file_lines, rng.randint(0, 4)))
        entries.append(
            (
                f"{file_id}_2025-01",
                *(a - b for a, b in zip(sum_measures(file_lines), diff)),
            )
        )
        sizes = [
            n
            for n in (1, 2, 3)
            if any(
                sum_measures(subset) == diff for subset in combinations(file_lines, n)
            )
        ]
        if any(diff) and sizes and file_id > 1:
            expected[file_id] = diff, sizes[0]
    entries[:2] = [entries[0], entries[0], entries[1][:3]]
    rows = [
        (n, row_no, str(n), "2025-02-01", "2025-01", *row)
        for n in lines
        for row_no, row in enumerate(lines[n])
    ]
    ledger_df = make_df(spark_at_scale, SCHEMAS["ledger_entries"], entries)
    actual = explaining_sets(
        make_system_a_lines(spark_at_scale, rows), ledger_df
    ).collect()

    assert len({(row.file_id, row.row_no) for row in actual}) == len(actual)
    subsets = defaultdict(list)
    for row in actual:
        subsets[row.file_id].append(lines[row.file_id][row.row_no])
    assert {
        file_id: (sum_measures(subset), len(subset))
        for file_id, subset in subsets.items()
    } == expected
    assert all(row.set_size == len(subsets[row.file_id]) for row in actual)
    assert {size for _, size in expected.values()} == {1, 2, 3}


def test_finds_three_line_explaining_sets_regardless_of_group_size(spark_at_scale):
    rng = random.Random(6)
    rows = []
    entries = []
    expected = []
    for size in (501, 5_000):
        amounts = [[rng.randrange(1, 10**7) for _ in range(3)] for _ in range(size)]
        unbooked_row_nos = rng.sample(range(size), 3)
        rows += [
            (size, row_no, f"P{size}", "2025-02-01", "2025-01", *row)
            for row_no, row in enumerate(amounts)
        ]
        booked_amounts = zip(
            *(
                row
                for row_no, row in enumerate(amounts)
                if row_no not in unbooked_row_nos
            )
        )
        entries.append((f"P{size}_2025-01", *map(sum, booked_amounts)))
        expected += [
            (size, row_no, f"P{size}", "2025-01", 3) for row_no in unbooked_row_nos
        ]
    ledger_df = make_df(spark_at_scale, SCHEMAS["ledger_entries"], entries)
    assert_rows_equal(
        explaining_sets(make_system_a_lines(spark_at_scale, rows), ledger_df), expected
    )


def test_large_group_is_split_into_small_tiles_across_partitions(spark_at_scale):
    exprs = (
        f"{value} AS {name}"
        for m in MEASURES
        for value, name in (("id", m), (7_000, f"diff_{m}"))
    )
    tiles_df = build_search_tiles(
        spark_at_scale.range(5_000).selectExpr("1 AS total", "id AS line", *exprs),
        ["total"],
    )
    sizes, partition_ids = zip(
        *tiles_df.select(F.size("all"), F.spark_partition_id()).collect()
    )
    assert max(sizes) < 1_600 and len(set(partition_ids)) > 1


def test_cause_predictions_meet_accuracy_threshold_without_label_leakage(
    spark, tmp_path
):
    input_dir = data_dir("sf0.01")
    rows = predict_mismatch_cause(spark, input_dir, str(tmp_path)).collect()
    num_correct = sum(row.actual_cause == row.predicted_cause for row in rows)
    assert len(rows) > 100 and num_correct > 0.7 * len(rows)
    assert all(0 < row.confidence <= 1 for row in rows)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "accuracy")).agg(F.sum("right")),
        [(num_correct,)],
    )

    is_held_out = (F.col("noted_at") >= "2025-09-01") & F.isnotnull("cause")
    masked_cause = F.when(is_held_out, "hidden").otherwise(F.col("cause"))
    notes_df = (
        read_table(spark, input_dir, "review_notes")
        .withColumn("cause", masked_cause)
        .drop("comment_text")
    )
    lines_df = read_lines(spark, input_dir).repartition(5)
    ledger_df = read_table(spark, input_dir, "ledger_entries")
    rerun_df = predict_causes(
        lines_df, ledger_df, notes_df.repartition(3), "2025-09-01", str(tmp_path)
    )
    assert_rows_equal(
        rerun_df.drop("actual_cause"), [(row[0], *row[2:]) for row in rows]
    )


@pytest.mark.parametrize(
    ("training", "expected"), [([], (None, None)), (["sign"], ("sign", 1.0))]
)
def test_cause_prediction_handles_key_without_lines_and_minimal_training_data(
    spark, tmp_path, training, expected
):
    notes = [
        (0, "new", "2025-10-01", "timing"),
        *((1, "old", "2025-01-01", c) for c in training),
    ]
    result_df = predict_mismatch_cause(
        spark, write_tables(tmp_path, review_notes=notes)
    )
    assert_rows_equal(result_df, [("new", "timing", *expected)])


def test_infers_mapped_column_roles_from_cell_values(spark):
    rows = (
        suggest_column_roles(spark, data_dir("sf0.01"))
        .filter("mapped_role <> 'other'")
        .collect()
    )
    assert len(rows) > 100
    assert sum(row.mapped_role == row.suggested_role for row in rows) > 0.9 * len(rows)


def test_renamed_header_gets_same_suggested_role_and_a_proposed_mapping(
    spark, tmp_path
):
    def make_export(name: str, day: str, date_header: str, scale: int):
        body = "".join(
            f"\n2025-01-{n},{n * scale * 90},{n * scale * 50}.25,Acme Care"
            for n in range(1, 9)
        )
        return (
            f"b/P/{name}.csv",
            day,
            f"{date_header},Charges,Payments,Practitioner Name{body}".encode(),
        )

    files = [
        make_export(f"old {n}", "2025-01-01", "Transaction Date", n)
        for n in range(1, 20)
    ]
    files += [
        make_export("new", "2025-06-01", "Transaction Date", 7),
        make_export("odd", "2025-06-01", "When", 7),
    ]
    result_df = suggest_column_roles(
        spark, write_tables(tmp_path, export_files=files), str(tmp_path / "out")
    )
    counts_df = result_df.groupBy("column_no", "suggested_role", "confidence").count()
    assert_rows_equal(counts_df.select("count"), [(2,)] * 4)
    proposed_df = spark.read.parquet(str(tmp_path / "out" / "proposed_mappings"))
    assert_rows_equal(
        proposed_df.select("source_system", "header", "suggested_role"),
        [("b", "When", "date")],
    )


def test_forecasts_outperform_naive_baseline(spark):
    eval_df = forecast_monthly_totals(spark, data_dir("sf0.01")).dropna()
    errors = (
        F.sum(F.abs(F.col(n) - F.col("actual_charges")))
        for n in ("forecast_charges", "last_charges")
    )
    model_error, baseline_error = eval_df.agg(*errors).first()
    assert model_error < 0.9 * float(baseline_error)


def test_forecasts_are_finite_and_ignore_future_data(spark):
    schema = "practitioner string, period_start date, charges decimal(28,4)"
    history = [
        ("zero", date(2025, 9, 1), 0),
        ("gone", date(2025, 8, 1), 5),
        ("credit", date(2025, 9, 1), -40),
    ]
    history += [("steady", date(2025, month, 1), 100) for month in range(1, 10)]
    history += [(name, date(1900, 1, 1), 1) for name in ("steady", "stray")]
    for future_rows in ([], [("steady", date(2025, 10, 1), 9_000)]):
        result_df = forecast_charges(
            make_df(spark, schema, history + future_rows), "2025-09", horizon=1
        )
        actual_charges = 9_000 if future_rows else None
        expected = [
            ("zero", 0, None, 0.0),
            ("credit", -40, None, -40.0),
            ("steady", 100, actual_charges, 100.0),
        ]
        assert_rows_equal(result_df.drop("period"), expected)
