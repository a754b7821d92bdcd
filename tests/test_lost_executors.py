"""Tests that jobs with partition-dependent salting and slicing stay correct when stages are recomputed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.awkward import write_edge_case_tables
from tests.support import assert_rows_equal, connect_duckdb
from tieout.catalog import get_registered_jobs
from tieout.plans.sql import load_sql


@pytest.mark.parametrize("name", ["reconcile_tolerance", "order_report"])
def test_result_is_correct_when_shuffle_output_is_lost_mid_read(
    spark_at_scale, tmp_path, name
):
    folder = write_edge_case_tables(tmp_path)
    spark_env = spark_at_scale.sparkContext._jsc.sc().env()
    result_df = get_registered_jobs()[name](spark_at_scale, folder).withColumn(
        "part", F.spark_partition_id()
    )
    rows, seen_partitions = [], set()
    for *row, partition_id in result_df.toLocalIterator():
        if partition_id not in seen_partitions:
            seen_partitions.add(partition_id)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        rows.append(row)
    assert len(seen_partitions) > 1
    assert_rows_equal(rows, connect_duckdb(folder).sql(load_sql(name)).fetchall())
