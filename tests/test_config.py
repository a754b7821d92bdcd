"""Tests for config validation, which runs before any data is read and so does not need Spark."""

from __future__ import annotations

import pytest

from tieout import ConfigError, JobConfig

COLUMNS = {"Date": "Month", "Charges": "charges", "Name": "DBPracticeName"}


def build_job_config(system_overrides: dict | None = None, **job_settings) -> JobConfig:
    system_settings = {
        "columns": COLUMNS,
        "add_columns": {"Practitioner Name": "folder_name"},
        "staging_folder": "staging",
        "output_filename": "b.xlsx",
        **(system_overrides or {}),
    }
    return JobConfig.from_dict({"systems": {"b": system_settings}, **job_settings})


@pytest.mark.parametrize(
    ("system", "problem"),
    [
        ({"columns": {}}, "no columns"),
        (
            {"columns": {**COLUMNS, "Billed": "charges"}},
            "several columns are mapped to",
        ),
        ({"columns": {**COLUMNS, " CHARGES": "other"}}, "mapped twice"),
        ({"columns": {**COLUMNS, "Row": "row_no"}}, "reserved"),
        ({"columns": {**COLUMNS, "Term": "period"}}, "would be reported as"),
        ({"add_columns": {}}, "no practitioner column"),
        ({"add_columns": {"Practitioner Name": "file_name"}}, "cannot fill"),
        ({"date_format": "%Y-%U"}, "unsupported directive"),
        ({"date_patterns": ["d/M/yyy"]}, "date pattern"),
        ({"date_patterns": ["yyyyMd"]}, "date pattern"),
        ({"aggregate_functions": {"charges": "mode"}}, "unknown reducer"),
        ({"aggregate_functions": {"payments": "sum"}}, "not a column"),
        ({"aggregate_functions": {"DBPracticeName": "mean"}}, "cannot reduce the text"),
        ({"filter_conditions": {"Date": "positive"}}, "unknown filter"),
        ({"amount_type": "int"}, "amounts cannot be"),
        ({"output_filename": "."}, "are required"),
        ({"dateformat": "%Y"}, "unknown settings"),
    ],
)
def test_rejects_invalid_system_config(system, problem):
    with pytest.raises(ConfigError, match=f"system 'b': .*{problem}"):
        build_job_config(system)


@pytest.mark.parametrize(
    ("job", "problem"),
    [
        ({"reconcile": "tolerance", "combined_output_path": "r"}, "threshold"),
        ({"reconcile": "tolerance", "percentage_threshold": "25"}, "threshold"),
        ({"reconcile": "tolerance", "percentage_threshold": -1}, "threshold"),
        ({"reconcile": "exact"}, "combined_output_path"),
        ({"reconcile": "fuzzy"}, "reconcile must be"),
        (
            {
                "reconcile": "exact",
                "combined_output_path": "r",
                "ledger": {"columns": {}},
            },
            "matchkey",
        ),
        ({"combined_summary_path": "staging"}, "overlap"),
        (
            {"root_directory": "/data/in", "combined_summary_path": "/data"},
            "would replace",
        ),
        (
            {"root_directory": "/in", "combined_summary_path": "/in/b/all.xlsx"},
            "would be read",
        ),
        ({"rows_per_workbook": 2_000_000}, "rows_per_workbook"),
    ],
)
def test_rejects_invalid_job_config(job, problem):
    with pytest.raises(ConfigError, match=problem):
        build_job_config(**job)


def test_rejects_malformed_json_file(tmp_path):
    (tmp_path / "job.json").write_text("{systems}")
    with pytest.raises(ConfigError, match="job.json is not JSON"):
        JobConfig.from_file(tmp_path / "job.json")


def test_systems_inherit_shared_settings_unless_overridden():
    system = build_job_config(
        {"text_reducer": "last"}, text_reducer="first", default_sum=False
    ).systems[0]
    assert (system.text_reducer, system.default_sum) == ("last", False)


def test_only_relative_destinations_resolve_against_output_directory():
    config = build_job_config(output_directory="hdfs://books/2025")
    assert config.staging_path(config.systems[0]) == "hdfs://books/2025/staging/b.xlsx"
    assert [config.destination(path) for path in ("/r", "file:/r")] == ["/r", "file:/r"]
