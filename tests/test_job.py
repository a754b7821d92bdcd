"""End-to-end tests for the config-driven job, from input files to the report."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    assert_rows_equal,
    data_dir,
    make_export_files_df,
    make_df,
    workbook,
    write_file_tree,
)
from tieout import JobConfig, LedgerConfig, SystemConfig
from tieout.__main__ import main
from tieout.plans.job import run_job, run_job_on_tables
from tieout.profiles import FILE_SYSTEMS, SUM_MEASURES
from tieout.sources.delimited import read_uniform_exports
from tieout.sources.tables import SCHEMAS
from tieout.sources.workbooks import LedgerError
from tieout.xlsx import read_first_sheet

EXAMPLE_CONFIG_PATH = str(
    Path(__file__).parent.parent / "examples" / "tolerance_job.json"
)

B = ["Transaction Date", "Charges", "Payments", "Adjustments", "Practitioner Name"]
EXPORTS = {
    "b/Dr A+B/1.xlsx": workbook(
        B, ["2025-01-05", 100, 80, 20, "Acme"], ["Total", 100, 80, 20]
    ),
    "b/Dr A+B/2.csv": b" CHARGES ,payments,Notes,Transaction Date,Practitioner Name\n50,40,x,1/20/2025,Z",
    "b/Dr A+B/cut.xlsx": b"PK broken on purpose",
    "b/007/1.tsv": b"Transaction Date\tCharges\tPayments\nJan_2025\t$1,200\t5",
    "a/NA/1.csv": b"Date Post,Amount Charge,Payments,Amount Adjust\n2025-02-01,10,0,0",
    "d/P/1.csv": b"Ledger Date by Month,Charge,Total Payment,Adjustment\n2025-01,1,2,3\n ,1,2,3",
}
LEDGER = workbook(
    ["Matchkey", "Ledger_Charges", "Ledger_Payments", "Ledger_Adjustments"],
    ["Dr A+B_2025-01", 150, 100, 20],
    ["007_2025-01", 1200, 5, 0],
)


def sheet(path: Path) -> list[dict]:
    header, *rows = (cells for _, cells in read_first_sheet(path.read_bytes()))
    return [
        {name: cell for name, cell in zip(header, row) if cell is not None}
        for row in rows
    ]


def test_cli_runs_example_config(spark, tmp_path, capsys):
    exports = write_file_tree(tmp_path / "in", EXPORTS)
    ledger = write_file_tree(tmp_path / "ledger", {"l.xlsx": LEDGER})
    out = tmp_path / "out"
    assert (
        main(
            [
                "run",
                EXAMPLE_CONFIG_PATH,
                "--exports",
                exports,
                "--ledger",
                ledger,
                "--output",
                str(out),
            ]
        )
        == 0
    )
    assert "no_measures" in capsys.readouterr().out

    report = sheet(out / "report.xlsx" / "report-00001.xlsx")
    assert [
        (r["concat_key"], r["charges"], r["pct_charges"], r["match_status"])
        for r in report
    ] == [
        ("007_2025-01", "0.0000", "inf", "Mismatch"),
        ("Dr A+B_2025-01", "150.0000", "0", "Match"),
        ("NA_2025-02", "10.0000", "0", "Match"),
    ]
    assert report[1]["db_practice_name"] == "AcmeZ" and "source_system" not in report[1]
    summary = sheet(out / "summary.xlsx" / "summary-00001.xlsx")
    assert [row["Practitioner Name"] for row in summary] == ["007", "Dr A+B", "NA", "P"]
    assert (
        summary[2]["Date Post"] == "2025-02" and summary[3]["Total Payment"] == "2.0000"
    )

    def read_audit(name: str, *columns: str):
        return spark.read.parquet(str(out / "audit" / name)).select(
            "file_path", *columns
        )

    assert_rows_equal(
        read_audit("rejected_files", "reason"),
        [("b/Dr A+B/cut.xlsx", "damaged_workbook")],
    )
    dropped = [("b/Dr A+B/1.xlsx", 3, "footer"), ("d/P/1.csv", 3, "filtered")]
    assert_rows_equal(read_audit("dropped_lines", "row_no", "reason"), dropped)
    assert_rows_equal(
        read_audit("failed_amounts", "cell_text"), [("b/007/1.tsv", "$1,200")]
    )
    missing = [
        ("b/Dr A+B/2.csv", "adjustments"),
        ("b/007/1.tsv", "adjustments"),
        ("b/007/1.tsv", "name"),
    ]
    assert_rows_equal(read_audit("missing_columns", "role"), missing)
    assert ("b/Dr A+B/2.csv", " CHARGES ", "charges") in read_audit(
        "headers", "raw_header", "role"
    ).collect()


def test_cli_reports_missing_directory(spark, tmp_path, capsys):
    assert (
        main(["run", EXAMPLE_CONFIG_PATH, "--exports", str(tmp_path / "nowhere")]) == 1
    )
    assert "nowhere does not exist" in capsys.readouterr().err


def test_cli_passes_parameters_to_registered_job(spark, tmp_path, capsys):
    out = str(tmp_path / "out")
    assert (
        main(
            [
                "job",
                "top_discrepancies",
                data_dir("sf0.001"),
                "--set",
                "places=2",
                "--output",
                out,
            ]
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(out).select("place").distinct(), [(1,), (2,)])
    assert main(["list"]) == 0 and "top_discrepancies" in capsys.readouterr().out


def job(tmp_path: Path, **overrides) -> JobConfig:
    systems = [
        replace(FILE_SYSTEMS["b"], name=n, staging_folder=f"staging/{n}")
        for n in "bxyz"
    ]
    defaults = {
        "reconcile": "exact",
        "combined_output_path": "report",
        "audit_folder": "audit",
    }
    return JobConfig(
        systems, output_directory=str(tmp_path), **{**defaults, **overrides}
    )


def test_unreconcilable_systems_do_not_block_others_and_rerun_is_idempotent(
    spark, tmp_path
):
    files = {
        "b/P/1.xlsx": workbook(B, ["2025-01-05", 1, 2, 3]),
        "x/P/1.xlsx": workbook(B[1:], [1, 2, 3], [1, 2, 3]),
        "y/P/1.xlsx": workbook(B[:3], ["2025-01-05", 1, 2]),
        "z/P/1.xls": b"legacy",
    }
    ledger_df = make_df(spark, SCHEMAS["ledger_entries"], [("P_2025-01", 1, 2, 3)])
    # Simulate partial output left by an interrupted write.
    write_file_tree(
        tmp_path, {"staging/b/summary.parquet/_temporary/0/part-0.parquet": b"half"}
    )
    for _ in range(2):
        result = run_job(
            spark, job(tmp_path), make_export_files_df(spark, files), ledger_df
        )
        assert result.outcomes == {
            "b": "ready",
            "x": "no_period",
            "y": "no_measures",
            "z": "no_data",
        }
        assert_rows_equal(
            result.report.select("source_system", "match_status"), [("b", "Match")]
        )
        assert_rows_equal(result.summaries["x"], [(None, 1, 2, 3, None, "P")] * 2)
        assert_rows_equal(result.summaries["y"], [("P", "2025-01", 1, 2, 0, None)])
        assert sorted(path.name for path in (tmp_path / "staging").iterdir()) == [
            "b",
            "x",
            "y",
        ]


def test_missing_measure_defaults_to_zero_when_not_required(spark, tmp_path):
    files_df = make_export_files_df(
        spark, {"b/P/1.xlsx": workbook(B[:3], ["2025-01-05", 1, 2])}
    )
    ledger_df = make_df(spark, SCHEMAS["ledger_entries"], [("P_2025-01", 1, 2, 0)])
    report_df = run_job(
        spark, job(tmp_path, require_measures=False), files_df, ledger_df
    ).report
    assert_rows_equal(report_df.select("adjustments", "match_status"), [(0, "Match")])


def test_native_csv_reader_requires_matching_headers(spark, tmp_path):
    header = b"Transaction Date,CHARGES,Payments\n"
    files = {
        "b/A+B 1%/1.csv": header + b'1/5/2025,"1.5",NA\n',
        "b/A+B 1%/2.csv": header + b"2025_01,2,3",
    }
    files |= dict.fromkeys(["b/A+B 1%/~$1.csv", "b/3.csv"], header + b"2025-01,9,9")
    system = replace(FILE_SYSTEMS["b"], aggregate_functions=SUM_MEASURES)

    def summarize(input_files: dict):
        exports_df = read_uniform_exports(
            spark, write_file_tree(tmp_path / "in", input_files), "b"
        )
        config = JobConfig([system], output_directory=str(tmp_path / "out"))
        return run_job_on_tables(spark, config, {"b": exports_df}).summaries["b"]

    assert_rows_equal(summarize(files), [("A+B 1%", "2025-01", 3.5, 3, 0)])
    with pytest.raises(Exception, match="header does not conform"):
        summarize({"b/Z/1.csv": b"Transaction Date,Payments,CHARGES\n2025-01,1,2"})


def test_config_enables_native_reader_and_custom_date_patterns(spark, tmp_path):
    header = b"Transaction Date,Charges,Practitioner Name\n"
    files = {
        "b/A+B/1.csv": header + b"1/15/2025 9:30,1,w\nNA,,\n1/15/25,2,x\nTotal,3,\n",
        "b/A+B/2.csv": header + b"20250115,4,y\n",
        "b/A+B/3.csv": header,
        "b/A+B/_4.csv": header + b"01/15/2025,8,z\n",
        "b/_Q/1.csv": header + b"20250115,16,\n",
        "b/A+B/5.xlsx": workbook(B, ["2025-01-15", 32]),
    }
    settings = json.loads(Path(EXAMPLE_CONFIG_PATH).read_text())
    patterns = ["M/d/yyyy H:mm", "M/d/yy", "yyyyMMdd", "MM/dd/yyyy"]
    system = settings["systems"]["b"] | {
        "uniform_delimited": True,
        "date_patterns": patterns,
    }
    (tmp_path / "job.json").write_text(
        json.dumps(settings | {"reconcile": None, "systems": {"b": system}})
    )
    command = [
        "run",
        str(tmp_path / "job.json"),
        "--output",
        str(tmp_path / "out"),
        "--exports",
    ]

    assert main([*command, write_file_tree(tmp_path / "in", files)]) == 0
    summary = sheet(tmp_path / "out" / "summary.xlsx" / "summary-00001.xlsx")
    totals = [(row["charges"], row.get("db_practice_name")) for row in summary]
    assert totals == [("47.0000", "wxyz"), ("16.0000", None)]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/audit/status"),
        [("b", 6, 0, 7, 6, 2, "ready")],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/audit/dropped_lines").select("row_no"),
        [(5,)],
    )
    with pytest.raises(Exception, match="header does not conform"):
        main(
            [
                *command,
                write_file_tree(
                    tmp_path / "in",
                    {"b/Z/1.csv": b"Charges,Transaction Date,Notes\n1,2,3"},
                ),
            ]
        )


def test_line_and_amount_audits_use_same_period_column_as_job(spark, tmp_path):
    columns = ("Date Post", "Month", "Who", "Charge", "Payer")
    system = SystemConfig(
        "x", dict(zip(columns, columns)), "staging", "x", "%Y-%m", entity_column="Who"
    )
    files = {
        "x/P/1.csv": b'Month,Who,Charge,Payer\n2025_01,A,"$1,200",Acme\n2025_01,A,5,\n2025_01,,7,\nsoon,A,9,'
    }
    config = JobConfig(
        [system],
        output_directory=str(tmp_path),
        audit_lines=True,
        count_dated_lines=True,
    )
    result = run_job(spark, config, make_export_files_df(spark, files))
    assert_rows_equal(
        result.summaries["x"].select("Who", "Month", "Charge"), [("A", "2025-01", 5)]
    )
    assert_rows_equal(
        result.audits["dropped_lines"].select("row_no", "reason"),
        [(4, "no_practitioner"), (5, "bad_date")],
    )
    assert_rows_equal(
        result.audits["failed_amounts"].select("measure", "cell_text"),
        [("Charge", "$1,200"), ("Payer", "Acme")],
    )
    assert result.audits["status"].first().dated_lines == 3


def test_writes_only_audits_without_readable_exports(spark, tmp_path):
    ledger_df = make_df(spark, SCHEMAS["ledger_entries"], [])
    result = run_job(
        spark,
        job(tmp_path, combined_summary_path="all"),
        make_export_files_df(spark, {}),
        ledger_df,
    )
    assert result.report is None and result.combined_summary is None
    assert [path.name for path in tmp_path.iterdir()] == ["audit"]
    assert_rows_equal(
        result.audits["status"], [(name, 0, 0, 0, 0, 0, "no_data") for name in "bxyz"]
    )


def test_rerun_without_data_clears_stale_summaries_and_report(spark, tmp_path, capsys):
    ledger = write_file_tree(tmp_path / "ledger", {"l.xlsx": LEDGER})
    out = tmp_path / "out"
    for run_no, files in enumerate([EXPORTS, {"d/P/1.csv": EXPORTS["d/P/1.csv"]}]):
        exports = write_file_tree(tmp_path / f"in-{run_no}", files)
        assert (
            main(
                [
                    "run",
                    EXAMPLE_CONFIG_PATH,
                    "--exports",
                    exports,
                    "--ledger",
                    ledger,
                    "--output",
                    str(out),
                ]
            )
            == run_no
        )
    assert "nothing was reconciled" in capsys.readouterr().err
    outputs = [*out.glob("staging/*"), out / "summary.xlsx", out / "report.xlsx"]
    assert {folder.name for folder in outputs if list(folder.glob("[!._]*"))} == {
        "d.csv",
        "summary.xlsx",
    }


def test_invalid_ledger_fails_job_before_writing_output(spark, tmp_path):
    with pytest.raises(LedgerError, match="l.xlsx"):
        run_job(
            spark,
            job(tmp_path),
            make_export_files_df(spark, EXPORTS),
            make_export_files_df(spark, {"l.xlsx": b"x"}),
        )
    assert not list(tmp_path.iterdir())


def test_tolerance_report_preserves_all_ledger_columns(spark, tmp_path):
    header = b"Matchkey,Ledger_Charges,Ledger_Payments,Ledger_Adjustments,Acct. No,Charges,MATCHKEY"
    ledger_df = make_export_files_df(
        spark, {"l.csv": header + b"\n007_2025-01,0,5,0,0042,see memo,old"}
    )
    config = job(tmp_path, reconcile="tolerance", percentage_threshold=0)
    report_df = run_job(
        spark, config, make_export_files_df(spark, EXPORTS), ledger_df
    ).report
    (row,) = report_df.filter("practitioner = '007'").collect()
    columns = ("Acct. No", "Charges_y", "MATCHKEY_", "charges", "match_status")
    assert [row[name] for name in columns] == ["0042", "see memo", "old", 0, "Match"]


def test_measures_ledger_headers_and_report_headers_are_configurable(spark, tmp_path):
    config = job(
        tmp_path,
        measures=["payments"],
        ledger=LedgerConfig(columns={"Key": "matchkey", "Cash": "ledger_payments"}),
        report_headers={"diff_payments": "Cash Gap"},
    )
    ledger_df = make_export_files_df(spark, {"l.csv": b"Key,Cash\n007_2025-01,4"})
    (row,) = run_job(
        spark, config, make_export_files_df(spark, EXPORTS), ledger_df
    ).report.collect()
    assert (row["concat_key"], row["Cash Gap"], row["match_status"]) == (
        "007_2025-01",
        1,
        "Mismatch",
    )
