from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tieout.operators.dating import CALENDAR_SETTING
from tieout.operators.joins import ROWS_PER_TASK_SETTING


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Disable the C2 JIT compiler: thousands of tiny jobs gain nothing from it and would fill the code cache.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-scale code paths on small inputs, in a non-UTC time zone."""
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
        ROWS_PER_TASK_SETTING: "2",
        CALENDAR_SETTING: "0",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
