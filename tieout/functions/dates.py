"""Column expressions for parsing dates in multiple formats and formatting period labels."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.text import PADDING_PATTERN, ascii_lower

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

# Fallback formats, tried in order after yyyy-M-d. MMM matches a three-letter month name, and MMMM
# matches a full or three-letter name. A missing day defaults to the first of the month.
# Configured patterns may use any field in _FIELD_PATTERNS.
DATE_PATTERNS = (
    "M/d/yyyy",
    "M-d-yyyy",
    "yyyy/M/d",
    "d-MMM-yyyy",
    "yyyy-M",
    "M-yyyy",
    "MMMM-yyyy",
    "MMMM yyyy",
    "yyyy-MMMM",
)

ISO_MONTH = "%Y-%m"
NAMED_MONTH = "%B_%Y"

# Month-end close is at 00:00 on this day of the following month.
CLOSING_DAY = 16

# The strftime directives supported in period labels, mapped to their Spark equivalents.
_STRFTIME_TO_SPARK = {
    "Y": "yyyy",
    "y": "yy",
    "m": "MM",
    "B": "MMMM",
    "b": "MMM",
    "d": "dd",
    "j": "DDD",
}
_STRFTIME_TO_SPARK |= {"-m": "M", "-d": "d", "-j": "D"}
# Spark has no week pattern, so %W maps to this placeholder, later replaced with the week number.
_WEEK_PLACEHOLDER = "\0"

_MONTH_ABBREVIATIONS = [name[:3] for name in MONTH_NAMES]
_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)?"
_FIELD_PATTERNS = {
    "yyyy": f"({_YEAR_PATTERN})",
    "yy": r"(\d\d)",
    "M": r"(\d\d?)",
    "MM": r"(\d\d)",
    "d": r"(\d\d?)",
    "dd": r"(\d\d)",
    "MMM": f"(?i:{'|'.join(_MONTH_ABBREVIATIONS)})",
    "MMMM": "(?i:"
    + "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTH_NAMES)
    + ")",
    # Time fields are validated and then discarded.
    "H": r"(?:[01]?\d|2[0-3])",
    "HH": r"(?:[01]\d|2[0-3])",
    "h": "(?:0?[1-9]|1[0-2])",
    "hh": "(?:0[1-9]|1[0-2])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d(?:\.\d+)?",
    "a": "(?i:[ap]m)",
    "T": "T",
}
_NUMERIC_FIELDS = {"yyyy", "yy", "M", "MM", "d", "dd"}


def _tokenize_pattern(pattern: str) -> list[str]:
    return [
        match[0]
        for match in re.finditer(
            r"([A-Za-z])\1*|[^A-Za-z]+", pattern.replace("'T'", "T")
        )
    ]


def validate_date_pattern(pattern: str) -> None:
    """Raise ``ValueError`` unless the pattern has one year, one month and at most one day."""
    tokens = _tokenize_pattern(pattern)
    fields = [token for token in tokens if token.isascii() and token.isalpha()]
    initials = "".join(sorted(field[0] for field in fields if field[0] in "yMd"))
    is_ambiguous = any(
        {*pair} <= _NUMERIC_FIELDS and {*pair} & {"M", "d"} for pair in pairwise(tokens)
    )
    if (
        not set(fields) <= set(_FIELD_PATTERNS)
        or initials not in ("My", "Mdy")
        or is_ambiguous
    ):
        raise ValueError(
            f"date pattern {pattern!r} must have a year, a month and optionally a day and a time, "
            f"made of {', '.join(_FIELD_PATTERNS)}, with separators around M and d"
        )


def _build_rewrite_rule(patterns: Sequence[str]) -> tuple[str, str]:
    """Return a regex matching any of the patterns and a replacement string that produces ``y-m-d``.

    Capture groups in unmatched alternatives are empty, so the replacement can reference all of them.
    A missing day or a month given by name leaves that component empty.
    """
    alternatives = []
    group_refs = {"y": "", "M": "", "d": ""}
    group_count = 0
    for pattern in patterns:
        tokens = _tokenize_pattern(pattern)
        for token in filter(_NUMERIC_FIELDS.__contains__, tokens):
            group_count += 1
            group_refs[token[0]] += f"${group_count}"
        regex = "".join(
            _FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens
        )
        alternatives.append(regex + (_TIME_PATTERN if pattern == "yyyy-M-d" else ""))
    return (
        rf"^{PADDING_PATTERN}(?:{'|'.join(alternatives)}){PADDING_PATTERN}\z",
        "-".join(group_refs.values()),
    )


def _rewrite_common_formats(cell: Column, patterns: Sequence[str]) -> Column:
    """Build fast-path ``when`` branches for common formats that need only substring operations."""
    iso = F.when(cell.rlike(rf"^{_YEAR_PATTERN}-\d\d?-\d\d?{_TIME_PATTERN}\z"), cell)
    if set(patterns[:2]) != {"M/d/yyyy", "M-d-yyyy"}:
        return iso
    month_and_day = F.substring_index(F.replace(cell, F.lit("/"), F.lit("-")), "-", 2)
    is_month_first = cell.rlike(rf"^\d\d?([-/])\d\d?\1{_YEAR_PATTERN}\z")
    return iso.when(
        is_month_first, F.concat_ws("-", F.substring(cell, -4, 4), month_and_day)
    )


def parse_date(cell: Column, patterns: Sequence[str] = DATE_PATTERNS) -> Column:
    """Parse a string column to dates, detecting the format per value. Invalid values become null.

    ``yyyy-M-d``, with or without a time of day, is always accepted. All other formats are
    normalized to it and cast once, because calling ``try_to_date`` for each pattern would cost a
    JVM exception per failed attempt. Two-digit years map to 1969 through 2068.
    """

    def apply_rewrite(regex: str, replacement: str) -> Column:
        text = F.regexp_replace(cell, regex, replacement)
        if any("yy" in _tokenize_pattern(pattern) for pattern in patterns):
            return F.regexp_replace(
                F.regexp_replace(text, r"^(?=(69|[7-9]\d)-)", "19"), r"^(?=\d\d-)", "20"
            )
        return text

    numeric_regex, numeric_replacement = _build_rewrite_rule(
        ["yyyy-M-d", *(p for p in patterns if "MMM" not in p)]
    )
    iso = _rewrite_common_formats(cell, patterns).when(
        cell.rlike(numeric_regex),
        F.rtrim(apply_rewrite(numeric_regex, numeric_replacement), F.lit("-")),
    )
    if named_patterns := [pattern for pattern in patterns if "MMM" in pattern]:
        named_regex, named_replacement = _build_rewrite_rule(named_patterns)
        month = month_number(F.regexp_extract(cell, "[A-Za-z]{3}", 0)).cast("string")
        numeric_date = F.overlay(
            apply_rewrite(named_regex, named_replacement), month, len("yyyy-M"), 0
        )
        iso = iso.when(cell.rlike(named_regex), F.rtrim(numeric_date, F.lit("-")))
    return iso.try_cast("date")


def clean_month_text(cell: Column) -> Column:
    """Replace ``_`` with ``-`` so that month values such as ``2025_01`` or ``Jan_2025`` parse."""
    return F.replace(cell.cast("string"), F.lit("_"), F.lit("-"))


def month_number(name: Column) -> Column:
    """Return 1 to 12 if the text starts with an English month abbreviation (case-insensitive), else 0."""
    return F.find_in_set(
        ascii_lower(name.substr(1, 3)), F.lit(",".join(_MONTH_ABBREVIATIONS).lower())
    )


def to_spark_date_format(date_format: str) -> str:
    """Convert a strftime format to a Spark datetime pattern; raise ``ValueError`` if unsupported."""
    tokens = re.findall(r"(?:[^%]|%%)+|%-?.?", date_format, flags=re.DOTALL)
    pattern = ""
    for token in tokens:
        if not token.startswith("%") or token.startswith("%%"):
            literal = token.replace("%%", "%").replace("'", "''")
            pattern += f"'{literal}'" if literal.strip("'") else literal
        elif token == "%W":
            pattern += _WEEK_PLACEHOLDER
        elif token[1:] not in _STRFTIME_TO_SPARK or pattern.endswith(
            _STRFTIME_TO_SPARK[token[1:]][0]
        ):
            raise ValueError(
                f"date format {date_format!r} has an unsupported directive {token!r}"
            )
        else:
            pattern += _STRFTIME_TO_SPARK[token[1:]]
    if not _extract_directives(date_format):
        raise ValueError(f"date format {date_format!r} shows no part of the date")
    return pattern


def _extract_directives(date_format: str) -> set[str]:
    return set(re.findall("%-?(.)", date_format)) - {"%"}


def format_period(date: Column | str, date_format: str = ISO_MONTH) -> Column:
    """Format a date as a period label, such as ``2025-01`` or ``January_2025``."""
    label = F.date_format(date, to_spark_date_format(date_format))
    if "W" not in _extract_directives(date_format):
        return label
    week_number = F.floor((F.dayofyear(date) + 6 - F.weekday(date)) / 7)
    return F.replace(
        label, F.lit(_WEEK_PLACEHOLDER), F.lpad(week_number.cast("string"), 2, "0")
    )


def period_start(date: Column, date_format: str) -> Column | None:
    """Truncate a date to the start of its period, or return None for weekly or non-contiguous periods.

    Grouping by this before formatting the label formats one date per group instead of one per row.
    """
    directives = _extract_directives(date_format)
    has_month = bool(directives & set("mBb"))
    if (
        "Y" not in directives
        or "W" in directives
        or ("d" in directives and not has_month)
    ):
        return None
    return (
        date
        if directives & set("dj")
        else F.trunc(date, "month" if has_month else "year")
    )


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def month_close_timestamp(date: Column | str) -> Column:
    """Return the month-end close timestamp for the date's month."""
    return F.date_add(F.last_day(date), CLOSING_DAY).cast("timestamp_ntz")
