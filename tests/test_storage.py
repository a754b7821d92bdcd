"""Tests for the storage and cleanup of intermediate tables."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from tests.support import assert_rows_equal, make_export_files_df
from tieout import JobConfig
from tieout.plans.job import run_job
from tieout.profiles import FILE_SYSTEMS
from tieout.storage import (
    IterationCheckpointer,
    materialize,
    scratch,
    get_shared_folder,
)


@pytest.fixture
def session(spark, tmp_path):
    isolated_session = spark.newSession()
    isolated_session.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    isolated_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return isolated_session


def test_materialize_writes_to_session_checkpoint_dir(session, tmp_path):
    materialized_df = materialize(session.range(3), "numbers")
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])
    assert all(
        file.startswith(tmp_path.as_uri()) for file in materialized_df.inputFiles()
    )


def test_checkpointer_retains_only_last_two_iterations(session, tmp_path):
    checkpointer = IterationCheckpointer(session, "doubling")
    state_df = session.range(1, 2)
    for _ in range(4):
        state_df = checkpointer.store(state_df.selectExpr("2 * id AS id"))
    assert_rows_equal(state_df, [(16,)])
    assert sorted(path.name for path in tmp_path.glob("tieout/*/*")) == [
        "pass-3",
        "pass-4",
    ]


def test_scratch_deletes_unretained_tables_on_exit(session, tmp_path):
    with scratch(session) as retain_outer:
        with scratch(session) as retain_inner:
            intermediate_df = retain_inner(
                materialize(session.range(2), "first"), "second"
            )
        result_df = retain_outer(intermediate_df, "result")
    assert_rows_equal(result_df, [(0,), (1,)])
    assert [path.name.partition("-")[0] for path in tmp_path.glob("tieout/*")] == [
        "result"
    ]


def test_job_cleans_up_intermediate_copies_of_input(session, tmp_path):
    config = JobConfig(
        [FILE_SYSTEMS["b"]],
        output_directory=str(tmp_path / "out"),
        audit_folder="audit",
    )
    run = run_job(
        session,
        config,
        make_export_files_df(session, {"b/P/1.csv": b"Transaction Date\n2025-01"}),
    )
    assert run.summaries["b"].count() == 1 and not list(tmp_path.glob("tieout/*"))


def test_cluster_requires_shared_checkpoint_dir():
    mock_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session)
