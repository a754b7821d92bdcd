"""Root cause analysis of differences: amounts booked in the wrong month, or unbooked lines.

Only totals with exactly one ledger entry are analyzed, since the difference is ambiguous otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tieout.catalog import ready_made
from tieout.functions.amounts import (
    DIFFERENCE_TYPE,
    MEASURES,
    coalesce_zero,
    unpivot_measures,
    prefix_measures,
)
from tieout.functions.comparison import all_of, any_of, is_exact
from tieout.functions.keys import concat_key
from tieout.operators.joins import join_skewed
from tieout.operators.reconcile import filter_unique_key_entries, with_differences
from tieout.operators.summarize import BY_PRACTITIONER, aggregate_by_period
from tieout.operators.triples import find_matching_triples
from tieout.plans.reconciliation.reports import read_entries
from tieout.sources.lines import read_lines
from tieout.storage import materialize, scratch

_TOTAL_KEYS = ["practitioner", "period"]


def _find_differences(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the practitioner-months that differ from their single ledger entry in any measure."""
    totals = aggregate_by_period(lines, BY_PRACTITIONER)
    joined = totals.join(
        filter_unique_key_entries(ledger), concat_key() == F.col("matchkey")
    )
    return (
        with_differences(joined)
        .filter(~is_exact())
        .select(
            *_TOTAL_KEYS,
            "period_start",
            F.col("lines").alias("count"),
            *prefix_measures("diff"),
        )
    )


def _unpivot_differences(differences: DataFrame) -> DataFrame:
    unpivoted = differences.select(
        "*", unpivot_measures(lambda m: {"diff": F.col(f"diff_{m}")})
    )
    return unpivoted.filter(F.col("diff") != 0)


def _get_candidate_lines(differences: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each difference to its source lines, adding the ``line`` identifier and amounts."""
    keyed_lines = lines.select(
        "practitioner",
        F.trunc("line_date", "month").alias("period_start"),
        F.struct("file_id", "row_no").alias("line"),
        *(coalesce_zero(measure).alias(measure) for measure in MEASURES),
    )
    return join_skewed(
        differences, keyed_lines, ["practitioner", "period_start"], sizes=differences
    )


@ready_made
def timing_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differences that reverse exactly in the next month: amounts booked in the wrong period."""
    differences = _unpivot_differences(
        _find_differences(read_lines(spark, data_dir), read_entries(spark, data_dir))
    )
    period_window = Window.partitionBy("practitioner", "measure").orderBy(
        "period_start"
    )
    next_row = F.lead(F.struct("period_start", "period", "diff")).over(period_window)
    return (
        differences.withColumn("next", next_row)
        .filter(F.col("next.period_start") == F.add_months("period_start", 1))
        .filter(F.col("next.diff") == -F.col("diff"))
        .select(
            *_TOTAL_KEYS, "measure", F.col("next.period").alias("next_period"), "diff"
        )
    )


@ready_made
def explain_by_single_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each difference in system a, count the month's lines with exactly that amount."""
    lines = read_lines(spark, data_dir, ["a"])
    differences = materialize(
        _find_differences(lines, read_entries(spark, data_dir)), "differences"
    )
    match_flags = unpivot_measures(
        lambda m: {"fits": (F.col(m) == F.col(f"diff_{m}")) & (F.col(m) != 0)}
    )
    matches = (
        _get_candidate_lines(differences, lines)
        .select(*_TOTAL_KEYS, "line", match_flags)
        .filter("fits")
        .groupBy(*_TOTAL_KEYS, "measure")
        .agg(F.count("*").alias("candidates"), F.min("line").alias("line"))
    )
    return (
        _unpivot_differences(differences)
        .join(matches, [*_TOTAL_KEYS, "measure"], "left")
        .select(
            *_TOTAL_KEYS,
            "measure",
            "diff",
            coalesce_zero("candidates").alias("candidates"),
            "line.*",
        )
    )


def explaining_sets(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find a smallest set of up to three lines per total that sums to its difference in every measure.

    There is no limit on the number of lines per total. Pairs are found with an equi-join on the
    remainder after the first line. Triples are searched only for totals with no smaller match.
    """
    differences = _find_differences(lines, ledger).dropna(
        subset=prefix_measures("diff")
    )
    with scratch(lines.sparkSession) as persist_result:
        all_candidates = _get_candidate_lines(
            materialize(differences, "differences"), lines
        ).drop("count")
        # A smallest set never contains an all-zero line or more than three lines with identical amounts.
        duplicate_rank = F.row_number().over(
            Window.partitionBy(*_TOTAL_KEYS, *MEASURES).orderBy("line")
        )
        nonzero = all_candidates.filter(
            any_of(F.col(m) != 0 for m in MEASURES)
        ).withColumn("copy_no", duplicate_rank)
        candidates = materialize(
            nonzero.filter(F.col("copy_no") <= 3), "candidate-lines"
        )

        equals_diff = all_of(
            F.col(measure) == F.col(f"diff_{measure}") for measure in MEASURES
        )
        singles = candidates.filter(equals_diff).select(
            *_TOTAL_KEYS, F.array("line").alias("lines")
        )
        small_sets = materialize(
            singles.union(_find_matching_pairs(candidates)), "small-sets"
        )
        matches = small_sets.union(
            find_matching_triples(
                candidates.join(small_sets, _TOTAL_KEYS, "left_anti"), _TOTAL_KEYS
            )
        )
        smallest_set = F.min(F.struct(F.size("lines").alias("size"), "lines")).alias(
            "set"
        )
        best_matches = matches.groupBy(*_TOTAL_KEYS).agg(smallest_set)
        result = best_matches.select(
            F.inline("set.lines"), *_TOTAL_KEYS, F.col("set.size").alias("set_size")
        )
        return persist_result(result, "explaining-sets")


def _find_matching_pairs(candidates: DataFrame) -> DataFrame:
    remainders = (
        (F.col(f"diff_{m}") - F.col(m)).cast(DIFFERENCE_TYPE).alias(m) for m in MEASURES
    )
    first_lines = candidates.select(
        *_TOTAL_KEYS, F.col("line").alias("first"), *remainders
    )
    pairs = first_lines.join(candidates, [*_TOTAL_KEYS, *MEASURES]).filter(
        F.col("first") < F.col("line")
    )
    return pairs.select(*_TOTAL_KEYS, F.array("first", "line").alias("lines"))


@ready_made
def explain_by_line_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three lines of system a that sum to a month's entire difference from the ledger."""
    return explaining_sets(
        read_lines(spark, data_dir, ["a"]), read_entries(spark, data_dir)
    )
