"""Streaming ingestion monitors: resent lines, daily data quality metrics, and upload sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.amounts import MEASURES, TOTAL, amount_failed, total
from tieout.functions.comparison import any_of
from tieout.functions.dates import format_period, month_close_timestamp
from tieout.functions.signatures import (
    DIGEST_COLUMNS,
    POSTING_COLUMNS,
    SIGNATURE_COLUMNS,
    digest,
    has_signature,
)
from tieout.operators.standardize import union_by_name
from tieout.profiles import SYSTEMS
from tieout.sinks.incremental import KeyedTable, hash_partition_id
from tieout.storage import cached
from tieout.streaming.replay import replay_lines
from tieout.streaming.runner import (
    AVAILABLE_NOW,
    StreamingJob,
    Trigger,
    for_each_batch,
    start_upsert_query,
)

_SESSION_SCHEMA = f"""practitioner string, first_received timestamp_ntz, last_received timestamp_ntz,
    lines bigint, first_period string, last_period string, charges {TOTAL}"""


def start_resent_alerts(
    lines: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingJob:
    """Start a job that maintains an alert for each signature seen in multiple files, with no time limit.

    Files are counted rather than collected: lines are deduplicated by signature and file, then aggregated.
    State holds only digests, and its rows do not grow with the number of duplicates. An alert changes only
    when one of its lines arrives, so its signature values are taken from that line.
    Each batch is scanned twice, for digests and for values, as the values are too wide for the digest shuffle.
    """
    hashed_lines = lines.filter(has_signature()).select(
        *digest(SIGNATURE_COLUMNS), *SIGNATURE_COLUMNS, "file_id", "received_at"
    )
    # Deduplication needs this shuffle anyway. Repartitioning here lets the line count reuse it.
    digests = hashed_lines.drop(*SIGNATURE_COLUMNS).repartition(
        *DIGEST_COLUMNS, "file_id"
    )
    deduplicated = digests.dropDuplicates([*DIGEST_COLUMNS, "file_id"])

    def tag_rows(df: DataFrame, is_file: bool) -> DataFrame:
        # Spark reuses the exchange only if no source column reaches the union under its original name.
        return df.select(
            *DIGEST_COLUMNS,
            F.col("received_at").alias("received"),
            F.lit(is_file).alias("is_file"),
        )

    resent_counts = (
        tag_rows(deduplicated, is_file=True)
        .union(tag_rows(digests, is_file=False))
        .groupBy(*DIGEST_COLUMNS)
        .agg(
            F.count_if("is_file").alias("files"),
            F.count_if(~F.col("is_file")).alias("lines"),
            F.min("received").alias("first_received"),
            F.max("received").alias("last_received"),
        )
        .filter(F.col("files") > 1)
    )
    signatures_and_counts = union_by_name(
        [hashed_lines.select(*SIGNATURE_COLUMNS), resent_counts]
    ).select(
        *DIGEST_COLUMNS,
        *SIGNATURE_COLUMNS,
        "files",
        "lines",
        "first_received",
        "last_received",
    )

    def join_signature_values(batch_df: DataFrame) -> DataFrame:
        counts = batch_df.filter(F.isnotnull("files")).drop(*SIGNATURE_COLUMNS)
        # Digests do not compress, so the signature values are cached and shuffled without them.
        signatures = batch_df.filter(F.isnull("files")).select(*SIGNATURE_COLUMNS)
        join_condition = [
            digest_expr == F.col(name)
            for digest_expr, name in zip(digest(SIGNATURE_COLUMNS), DIGEST_COLUMNS)
        ]
        return signatures.join(counts, join_condition).distinct()

    alert_table = KeyedTable(
        lines.sparkSession,
        f"{folder}/alerts",
        signatures_and_counts.schema.toDDL(),
        DIGEST_COLUMNS,
    )
    return StreamingJob(
        [
            start_upsert_query(
                signatures_and_counts,
                alert_table,
                folder,
                trigger,
                join_signature_values,
            )
        ],
        alert_table,
    )


@ready_made
def stream_resent_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the stored lines of system ``a`` as a stream and return postings duplicated across files."""
    alerts = replay_lines(
        spark, data_dir, ["a"], start_resent_alerts, folder, POSTING_COLUMNS
    )
    return alerts.drop(*DIGEST_COLUMNS)


def start_intake_quality(
    lines: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingJob:
    """Start a job that counts undated, unparseable and late (after month close) lines by system and day received."""
    is_late = F.col("received_at") >= month_close_timestamp("line_date")
    daily_metrics = lines.groupBy(
        "source_system", F.col("received_at").cast("date").alias("received_day")
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(F.isnull("line_date")).alias("undated_lines"),
        F.count_if(any_of(map(amount_failed, MEASURES))).alias("failed_lines"),
        F.count_if(is_late).alias("late_lines"),
        total(F.when(is_late, F.col("charges"))).alias("late_charges"),
    )
    key_columns = ["source_system", "received_day"]
    metrics_table = KeyedTable(
        lines.sparkSession,
        f"{folder}/counts",
        daily_metrics.schema.toDDL(),
        key_columns,
    )
    return StreamingJob(
        [start_upsert_query(daily_metrics, metrics_table, folder, trigger)],
        metrics_table,
    )


@ready_made
def stream_intake_quality(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the stored lines as a stream and return the daily data quality metrics."""
    return replay_lines(spark, data_dir, SYSTEMS, start_intake_quality, folder)


def _aggregate_time_buckets(lines: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate lines into tumbling windows of length ``gap``, whose lines always share a session."""
    time_window = F.window(
        "received_at", f"{gap // timedelta(microseconds=1)} microseconds"
    )
    buckets = lines.groupBy("practitioner", time_window).agg(
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count("*").alias("lines"),
        format_period(F.min("line_date")).alias("first_period"),
        format_period(F.max("line_date")).alias("last_period"),
        total(F.when(F.isnotnull("line_date"), F.col("charges"))).alias("charges"),
    )
    return buckets.drop("window")


def _merge_sessions(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each practitioner's intervals that overlap or are at most ``gap`` apart."""
    practitioner_window = Window.partitionBy("practitioner").orderBy("first_received")
    max_previous_end = F.max("last_received").over(
        practitioner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "is_new", F.col("first_received") > max_previous_end + F.lit(gap)
        )
        .withColumn("session", F.count_if("is_new").over(practitioner_window))
        .groupBy("practitioner", "session")
        .agg(
            *(F.min(name).alias(name) for name in ("first_received", "first_period")),
            *(F.max(name).alias(name) for name in ("last_received", "last_period")),
            *(F.sum(name).alias(name) for name in ("lines", "charges")),
        )
    )


def start_upload_sessions(
    lines: DataFrame,
    folder: str,
    gap: timedelta = timedelta(minutes=30),
    trigger: Trigger = AVAILABLE_NOW,
    parts: int = 32,
) -> StreamingJob:
    """Start a job that sessionizes each practitioner's uploads, splitting on inactivity longer than ``gap``.

    Spark's ``session_window`` either drops late data or emits every session after every batch.
    Instead, each batch is merged with the stored sessions of its practitioners, so a late line can
    still merge two sessions, and the table includes open sessions. Practitioners are hashed into
    ``parts`` partitions and a batch reads only those it needs. ``parts`` must not change across restarts.
    """
    partition_id = hash_partition_id("practitioner", parts)
    session_table = KeyedTable(
        lines.sparkSession,
        f"{folder}/sessions",
        _SESSION_SCHEMA,
        ["practitioner"],
        part=partition_id,
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(_aggregate_time_buckets(batch_df, gap)) as buckets:
            session_table.replace(
                batch_label,
                _merge_sessions(buckets.union(session_table.read(only=buckets)), gap),
            )

    projected_lines = lines.select(
        "practitioner", "received_at", "line_date", "charges"
    )
    return StreamingJob(
        [for_each_batch(projected_lines, process_batch, folder, trigger)], session_table
    )


@ready_made
def stream_upload_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the stored lines of system ``a`` as a stream and return the upload sessions."""
    return replay_lines(spark, data_dir, ["a"], start_upload_sessions, folder)
