"""String helpers for handling whitespace and normalizing headers and names."""

from __future__ import annotations

import re
import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The code points with the Unicode White_Space property. Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
PADDING_PATTERN = r"\p{IsWhite_Space}*+"

_WHITE_SPACE_RUN = re.compile(f"[{WHITE_SPACE}]+")


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier. Headers may contain spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quote_identifier(name))


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_filled(cell: Column) -> Column:
    """Check whether the cell contains a non-whitespace character. Never returns null."""
    return cell.isNotNull() & cell.cast("string").rlike(r"\P{IsWhite_Space}")


def is_footer(date_cell: Column) -> Column:
    """Check whether a date cell is ``Total``, which marks the footer row of an export."""
    return date_cell.rlike(rf"(?i)^{PADDING_PATTERN}total{PADDING_PATTERN}\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, regardless of the cluster's locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_header(header: str | None) -> str | None:
    """Trim and title-case a header (``net-balance`` becomes ``Net-Balance``); return None if blank."""
    return (header or "").strip(WHITE_SPACE).title() or None


def _normalize_names(names: pa.Array) -> pa.Array:
    def normalize(name: str) -> str:
        return _WHITE_SPACE_RUN.sub(
            " ", unicodedata.normalize("NFC", name).lower()
        ).strip(" ")

    return pa.array(
        [name and normalize(name) for name in names.to_pylist()], pa.string()
    )


def folded(name: Column) -> Column:
    """Normalize a name for comparison: apply NFC, lowercase, and collapse and trim whitespace.

    Spark has no built-in Unicode normalization, so this runs as a Python UDF. Apply it to distinct
    names rather than to every row.
    """
    return F.arrow_udf(_normalize_names, StringType())(name)
