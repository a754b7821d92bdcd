"""Reconciliation of totals against a ledger.

*Totals* have ``practitioner``, ``period`` and a column per measure. A *ledger* has ``matchkey``
and ``ledger_<measure>``. Keys must match exactly, and duplicate ledger keys yield one report row each.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tieout.config import validate_threshold
from tieout.functions.amounts import MEASURES, prefix_measures
from tieout.functions.comparison import (
    DECIMAL_PLACES,
    all_of,
    is_exact,
    match_status,
    percent_difference,
)
from tieout.functions.keys import concat_key
from tieout.functions.text import column
from tieout.operators.joins import join_skewed

_KEYS = ("source_system", "practitioner", "period", "concat_key")

# Order of the amount columns in the exact report.
_EXACT_AMOUNTS = (
    "charges",
    "payments",
    "ledger_charges",
    "ledger_payments",
    "adjustments",
    "ledger_adjustments",
)


def join_ledger(
    totals: DataFrame,
    ledger: DataFrame,
    how: Literal["inner", "left"] = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add ``concat_key`` to each total and join it to every ledger entry with that key.

    Column names present on both sides get a ``_y`` suffix on the ledger side and, except for keys
    and measures, an ``_x`` suffix on the totals side.

    Args:
        sizes: Optional precomputed ``find_skewed_keys`` result for the ledger's ``matchkey``.
    """
    keyed_df = totals.withColumn("concat_key", concat_key())
    totals_cols, ledger_cols = keyed_df.columns, ledger.columns
    if collisions := {name.lower() for name in totals_cols} & {
        name.lower() for name in ledger_cols
    }:
        reserved_cols = {
            *_KEYS,
            *(name for name in totals_cols if f"ledger_{name}" in ledger_cols),
        }
        totals_cols = [
            f"{n}_x" if n.lower() in collisions - reserved_cols else n
            for n in totals_cols
        ]
        ledger_cols = [
            f"{n}_y" if n.lower() in collisions - {"matchkey"} else n
            for n in ledger_cols
        ]
        keyed_df = keyed_df.toDF(*totals_cols)
        ledger = ledger.toDF(*ledger_cols)
    entries_df = ledger.filter(F.isnotnull("matchkey")).withColumn(
        "concat_key", F.col("matchkey")
    )
    keep = {"inner": "matched", "left": "few"}[how]
    if sizes is not None:
        sizes = sizes.withColumnRenamed("matchkey", "concat_key")
    return join_skewed(keyed_df, entries_df, ["concat_key"], keep, sizes).select(
        *map(column, totals_cols + ledger_cols)
    )


def with_differences(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Add ``diff_<measure>``, the total minus the ledger amount; null if the ledger amount is null."""
    float_cols = {
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    }
    differences = {}
    for measure in measures:
        difference = F.col(measure) - F.col(f"ledger_{measure}")
        if float_cols & {measure, f"ledger_{measure}"}:
            difference = F.bround(difference, DECIMAL_PLACES)
        differences[f"diff_{measure}"] = difference
    return df.withColumns(differences)


def with_percentages(
    df: DataFrame, measures: Sequence[str] = MEASURES, strict: bool = False
) -> DataFrame:
    """Add ``pct_<measure>``, each difference as a percentage of its total."""
    return df.withColumns(
        {
            f"pct_{m}": percent_difference(F.col(f"diff_{m}"), F.col(m), strict)
            for m in measures
        }
    )


def compare_to_ledger(
    totals: DataFrame,
    ledger: DataFrame,
    how: Literal["inner", "left"] = "left",
    measures: Sequence[str] = MEASURES,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join totals to their ledger entries and compute the differences."""
    return with_differences(join_ledger(totals, ledger, how, sizes), measures)


def filter_unique_key_entries(ledger: DataFrame) -> DataFrame:
    """Return the keys and amounts of ledger entries whose key occurs exactly once."""
    amount_aggs = [F.max(name).alias(name) for name in prefix_measures("ledger")]
    aggregated_df = ledger.groupBy("matchkey").agg(
        F.count("*").alias("entries"), *amount_aggs
    )
    return aggregated_df.filter(F.col("entries") == 1).drop("entries")


def build_exact_report(
    totals: DataFrame,
    ledger: DataFrame,
    measures: Sequence[str] = MEASURES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns, key, amounts, differences and status of totals with a ledger entry.

    The status is ``Match`` if every difference is 0. A null ledger amount is a ``Mismatch``.
    """
    amount_cols = [*measures, *prefix_measures("ledger", measures)]
    if set(amount_cols) == set(_EXACT_AMOUNTS):
        amount_cols = _EXACT_AMOUNTS
    return compare_to_ledger(totals, ledger, "inner", measures).select(
        *keep,
        "concat_key",
        *amount_cols,
        *prefix_measures("diff", measures),
        match_status(is_exact(measures)).alias("match_status"),
    )


def build_tolerance_report(
    totals: DataFrame,
    ledger: DataFrame,
    threshold: float,
    measures: Sequence[str] = MEASURES,
    strict: bool = False,
) -> DataFrame:
    """Return all totals with ledger entries, differences, percentages, status and an empty ``comment``.

    The status is ``Match`` if every percentage is at most ``threshold``. Unless ``strict`` is
    set, missing entries, null ledger amounts and negative totals pass this check.
    """
    validate_threshold(threshold)
    compared_df = with_percentages(
        compare_to_ledger(totals, ledger, "left", measures), measures, strict
    )
    within_tolerance = all_of(
        F.col(name) <= threshold for name in prefix_measures("pct", measures)
    )
    return compared_df.withColumns(
        {"match_status": match_status(within_tolerance), "comment": F.lit("")}
    )
