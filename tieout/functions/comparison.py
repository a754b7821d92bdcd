"""Reconciliation rules for comparing a total with a ledger entry.

Rules that take measure names expect the columns ``<measure>`` and ``diff_<measure>``.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.amounts import MEASURES, SCALE_FACTOR

MATCH = "Match"
MISMATCH = "Mismatch"
MISSING = "Missing"

# Rounding scale for percentages and for differences between floating-point amounts.
DECIMAL_PLACES = 10


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def percent_difference(
    difference: Column, total: Column, strict: bool = False
) -> Column:
    """Return the absolute difference as a percentage of the total, or infinity if only the total is 0.

    By default a null difference counts as 0 and a negative total gives a negative percentage, so
    both pass any threshold. With ``strict``, nulls propagate and the absolute total is used.
    """
    # Amounts scaled to integers are exact as doubles, so only the division adds rounding error.
    denominator = ((F.abs(total) if strict else total) * SCALE_FACTOR).cast("double")
    percent = F.bround(
        (F.abs(difference) * (100 * SCALE_FACTOR)).cast("double") / denominator,
        DECIMAL_PLACES,
    )
    return (
        F.when(difference.isNull(), None if strict else 0.0)
        .when(difference == 0, 0.0)
        .when(total == 0, float("inf"))
        .otherwise(percent)
    )


def measure_within_tolerance(measure: str, threshold: float | Column) -> Column:
    """Return whether ``abs(diff)`` is at most ``threshold`` percent of ``abs(total)``, using exact arithmetic."""
    threshold_col = (
        threshold if isinstance(threshold, Column) else F.lit(Decimal(str(threshold)))
    )
    return F.abs(f"diff_{measure}") * 100 <= F.abs(measure) * threshold_col


def within_tolerance(
    threshold: float | Column, measures: Sequence[str] = MEASURES
) -> Column:
    """Apply the default (non-strict) tolerance rule without computing percentages. Never returns null."""
    return all_of(
        F.isnull(f"diff_{m}") | (F.col(m) < 0) | measure_within_tolerance(m, threshold)
        for m in measures
    )


def is_exact(measures: Sequence[str] = MEASURES) -> Column:
    """Return whether every difference is 0, or null if the result depends on a null ledger amount."""
    return all_of(F.col(f"diff_{measure}") == 0 for measure in measures)


def match_status(is_match: Column) -> Column:
    """Return ``Match`` where ``is_match`` is true and ``Mismatch`` where it is false or null."""
    return F.when(is_match, MATCH).otherwise(MISMATCH)


def booking_status(is_match: Column) -> Column:
    """Return ``Missing`` for a total with no matching ledger entry, otherwise its ``match_status``."""
    return F.when(F.isnull("matchkey"), MISSING).otherwise(match_status(is_match))
