"""Fuzzy matching of practitioner names that differ by case, spacing, Unicode form or a typo."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.keys import concat_key, parse_match_key
from tieout.functions.text import folded
from tieout.operators.graph import aggregate_by_component
from tieout.operators.joins import join_skewed
from tieout.operators.spelling import build_one_edit_edges, match_within_two_edits
from tieout.operators.standardize import union_by_name
from tieout.operators.summarize import BY_PRACTITIONER
from tieout.plans.reconciliation.reports import read_entries, read_totals
from tieout.profiles import SYSTEMS
from tieout.sources.lines import export_table
from tieout.sources.tables import read_table
from tieout.storage import materialize


def _find_unmatched_keys(totals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each ``key`` that has a period and is on only one side, with its normalized ``name``."""
    key_dfs = [
        totals.select(concat_key().alias("key"), "practitioner", "period"),
        ledger.select(F.col("matchkey").alias("key"), F.lit(True).alias("in_ledger")),
    ]
    keys = (
        union_by_name(key_dfs)
        .groupBy("key")
        .agg(
            *(F.max(name).alias(name) for name in ("practitioner", "period")),
            (F.count("in_ledger") > 0).alias("in_ledger"),
        )
    )
    key_parts = parse_match_key(F.col("key"))
    unmatched = keys.filter(F.isnull("period") | ~F.col("in_ledger")).withColumns(
        {name: F.coalesce(name, key_parts[name]) for name in ("practitioner", "period")}
    )
    return unmatched.filter(F.isnotnull("period")).select(
        "key", "in_ledger", "period", folded(F.col("practitioner")).alias("name")
    )


def suggest_ledger_keys(totals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Suggest the closest unmatched ledger key in the same month for each key without an entry.

    Candidates are ledger keys whose normalized name is within edit distance 2. The distance is
    computed once per pair of names, regardless of how many months and spellings each has.
    """
    keys = materialize(_find_unmatched_keys(totals, ledger), "open-keys")
    source_keys = keys.filter(~F.col("in_ledger"))
    ledger_keys = keys.filter("in_ledger")
    matches = match_within_two_edits(
        source_keys.select("name").distinct(), ledger_keys.select("name").distinct()
    )
    candidates = ledger_keys.groupBy(F.col("name").alias("other_name"), "period").agg(
        F.min("key").alias("matchkey"), F.count("*").alias("candidates")
    )
    best_matches = (
        matches.join(candidates, "other_name")
        .groupBy("name", "period")
        .agg(
            F.min(F.struct("distance", "matchkey")).alias("nearest"),
            F.sum("candidates").alias("candidates"),
        )
    )
    return join_skewed(best_matches, source_keys, ["name", "period"]).select(
        F.col("key").alias("concat_key"),
        "nearest.matchkey",
        "nearest.distance",
        "candidates",
    )


@ready_made
def suggest_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely ledger key for each total that has no ledger entry."""
    totals = read_totals(spark, data_dir, BY_PRACTITIONER)
    return suggest_ledger_keys(totals, read_entries(spark, data_dir))


def cluster_names(names: DataFrame) -> DataFrame:
    """Cluster distinct names into connected components, linking normalized forms within one edit.

    ``names`` must have ``name`` and ``is_folder`` columns. Each cluster is labeled with its
    lexicographically smallest folder name, or its smallest name if it has no folder name.
    """
    distinct_names = names.groupBy("name").agg(
        F.bool_or("is_folder").alias("is_folder")
    )
    normalized = materialize(
        distinct_names.withColumn("folded", folded(F.col("name"))), "names"
    )
    edges = build_one_edit_edges(normalized.select("folded").distinct())
    label = F.coalesce(F.min(F.when(F.col("is_folder"), F.col("name"))), F.min("name"))
    return aggregate_by_component(
        normalized, "folded", edges, label.alias("cluster_name")
    ).select("name", "is_folder", "cluster_name", F.col("count").alias("cluster_size"))


@ready_made
def practitioner_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the names in folders and ledger keys that likely refer to the same practitioner."""
    folder_dfs = [
        read_table(spark, data_dir, export_table(system)).select(
            "practitioner", F.lit(True)
        )
        for system in SYSTEMS
    ]
    ledger_name = parse_match_key(F.col("matchkey"))["practitioner"]
    ledger_df = read_entries(spark, data_dir).select(ledger_name, F.lit(False))
    names = union_by_name(
        df.toDF("name", "is_folder") for df in [*folder_dfs, ledger_df]
    )
    return cluster_names(names.filter(F.isnotnull("name")))
