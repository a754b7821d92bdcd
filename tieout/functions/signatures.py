"""Deduplication keys that identify the same posting regardless of its source file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.amounts import MEASURES

POSTING_COLUMNS = ("account_id", "procedure_code")

# A line's signature is its content columns plus the practitioner folder. Comparison is null-safe.
CONTENT_COLUMNS = ("line_date", *POSTING_COLUMNS, *MEASURES)
SIGNATURE_COLUMNS = ("practitioner", *CONTENT_COLUMNS)

DIGEST_COLUMNS = ["digest_high", "digest_low"]


def has_signature() -> Column:
    """Check that a line has a date and an account. Without both, identical lines may be distinct postings."""
    return F.isnotnull("line_date") & F.isnotnull("account_id")


def digest(columns: Sequence[str]) -> list[Column]:
    """Hash the columns into a 128-bit shuffle key. Collision probability is about 1e-15 for a trillion rows.

    Spark's hash functions skip nulls, so each column is preceded by a null indicator.
    """
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return [
        F.xxhash64(F.lit(name), *hash_inputs).alias(name) for name in DIGEST_COLUMNS
    ]
