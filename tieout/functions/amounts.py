"""Amount parsing and aggregation. Decimals keep totals exact and independent of partitioning."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.text import PADDING_PATTERN, is_filled, trim_whitespace

MEASURES = ("charges", "payments", "adjustments")

AMOUNT_TYPE = "decimal(18,4)"
TOTAL = "decimal(28,4)"
DIFFERENCE_TYPE = "decimal(29,4)"

# Scales an amount to an integer so a long or a double can represent it exactly.
SCALE_FACTOR = 10_000

_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = rf"^{PADDING_PATTERN}{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,4}})?{PADDING_PATTERN}\z"
# Matches zero with any exponent, or a number so small that rescaling it to a decimal would hang.
_ZERO_OR_UNDERFLOW_PATTERN = rf"^{PADDING_PATTERN}(?:[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d+|{_MANTISSA_PATTERN}[eE]-0*+\d{{5,}}){PADDING_PATTERN}\z"


def prefix_measures(prefix: str, measures: Sequence[str] = MEASURES) -> list[str]:
    """Return a prefixed column name for each measure, such as ``ledger_charges``."""
    return [f"{prefix}_{measure}" for measure in measures]


def columns_ddl(names: Sequence[str], data_type: str) -> str:
    """Build a DDL schema fragment for columns of the same data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


def parse_amount(cell: Column, amount_type: str = AMOUNT_TYPE) -> Column:
    """Parse a string column as a plain decimal number, returning null for invalid values.

    Accepts a sign, an exponent and surrounding whitespace. Formatted values such as ``$1,200`` and
    ``(45.00)`` return null, as do numbers that overflow ``amount_type``.
    """
    return (
        F.when(cell.rlike(rf"^{_MANTISSA_PATTERN}\z"), cell)
        .when(cell.rlike(_ZERO_OR_UNDERFLOW_PATTERN), "0")
        .when(cell.rlike(_NUMBER_PATTERN), trim_whitespace(cell))
        .try_cast(amount_type)
    )


def parse_accounting_amount(cell: Column) -> Column:
    """Parse accounting formats: ``$1,200.00`` and the negatives ``(45.00)``, ``45.00-`` and ``45.00 CR``.

    Returns null for anything else, including ambiguous values such as ``12,50`` or ``-45.00 CR``.
    """
    trimmed = trim_whitespace(cell)
    number_pattern = r"(?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d+)?"
    magnitude = F.regexp_replace(trimmed, r"[^\d.]", "").try_cast(AMOUNT_TYPE)
    negative_pattern = rf"^(?:(?:-\$?|\$-){number_pattern}|\(\$?{number_pattern}\)|\$?{number_pattern}(?:-| ?CR))\z"
    return F.when(trimmed.rlike(rf"^\$?{number_pattern}\z"), magnitude).when(
        trimmed.rlike(negative_pattern), -magnitude
    )


def amount_failed(measure: str) -> Column:
    """Return whether the measure's raw value is non-blank but failed to parse as an amount."""
    return F.isnull(measure) & is_filled(F.col(f"{measure}_cell"))


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Sum a group's amounts, returning 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount))


def sum_measures(condition: Column | None = None) -> list[Column]:
    """Sum each measure, aliased to its name, optionally over only the rows matching ``condition``."""
    return [
        total(m if condition is None else F.when(condition, F.col(m))).alias(m)
        for m in MEASURES
    ]


def unpivot_measures(build_fields: Callable[[str], Mapping[str, Column]]) -> Column:
    """Unpivot each row into one row per measure, with ``measure`` and the columns from ``build_fields``."""
    structs = [
        F.struct(
            F.lit(m).alias("measure"),
            *(v.alias(name) for name, v in build_fields(m).items()),
        )
        for m in MEASURES
    ]
    return F.inline(F.array(*structs))
