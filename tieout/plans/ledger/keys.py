"""Detect duplicate ledger keys and normalize inconsistent key formats, which both distort reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.amounts import DIFFERENCE_TYPE, MEASURES, prefix_measures
from tieout.functions.keys import concat_key, parse_match_key
from tieout.sinks.tables import write_table
from tieout.sources.tables import read_table
from tieout.storage import run_concurrently, new_folder


@ready_made
def duplicate_ledger_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys, which cause join fan-out in reports, and the spread of their amounts."""
    keyed_entries = read_table(spark, data_dir, "ledger_entries").filter(
        F.isnotnull("matchkey")
    )
    version_count = F.count("*")
    key_stats = (
        keyed_entries.groupBy("matchkey", *prefix_measures("ledger"))
        .count()
        .groupBy("matchkey")
        .agg(
            F.sum("count").alias("entries"),
            version_count.alias("versions"),
            F.when(version_count == 1, "repeated")
            .otherwise("conflicting")
            .alias("kind"),
            *(
                (F.max(f"ledger_{m}") - F.min(f"ledger_{m}"))
                .cast(DIFFERENCE_TYPE)
                .alias(f"spread_{m}")
                for m in MEASURES
            ),
        )
    )
    return key_stats.filter(F.col("entries") > 1)


@ready_made
def convert_ledger_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert key suffixes such as ``April_2025`` to ``2025-04`` and return the old-to-new key mapping.

    Converted entries are written to ``ledger`` and entries whose key has no valid month to
    ``quarantine``, both under ``output_dir``.
    """
    folder = output_dir or new_folder(spark, "converted-ledger")
    ledger = read_table(spark, data_dir, "ledger_entries")

    def with_new_key(df: DataFrame) -> DataFrame:
        parsed = df.withColumns(parse_match_key(F.col("matchkey")))
        return parsed.withColumn("new_key", F.when(F.isnotnull("period"), concat_key()))

    entries = with_new_key(ledger)
    is_invalid = F.col("style") == "invalid"
    outputs = {
        "ledger": entries.filter(~is_invalid).withColumn("matchkey", F.col("new_key")),
        "quarantine": entries.filter(is_invalid),
    }
    write_tasks = (
        partial(write_table, df.select(*ledger.columns), f"{folder}/{name}")
        for name, df in outputs.items()
    )
    run_concurrently(spark, write_tasks)
    key_counts = (
        ledger.filter(F.isnotnull("matchkey"))
        .groupBy("matchkey")
        .agg(F.count("*").alias("entries"))
    )
    return with_new_key(key_counts).select(
        "matchkey", "style", "practitioner", "period", "new_key", "entries"
    )
