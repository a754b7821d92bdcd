"""Validate jobs that have an equivalent SQL query against DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from tests.support import assert_rows_equal, data_dir
from tieout.llm.queries import jaccard_components, warc_round_trip
from tieout.plans.sql import load_sql


@pytest.mark.parametrize("job", [jaccard_components, warc_round_trip])
def test_job_matches_reference_sql(spark, job):
    corpus_dir = data_dir("sf0.01")
    connection = duckdb.connect()
    for table_name in ("documents", "pages"):
        connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
            table_name
        )
    result_df = job(spark, corpus_dir)
    expected = connection.sql(load_sql(job.__name__))
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())
