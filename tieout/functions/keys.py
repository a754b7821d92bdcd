"""Build and parse the ``<practitioner>_<period>`` join key between totals and ledger entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.dates import MONTH_NAMES, month_number
from tieout.functions.text import trim_whitespace

# Placeholder for a null key component.
NULL_KEY_PART = "nan"

_ISO_KEY_PATTERN = r"(?s)^(.+)_(\d{4}-(?:0[1-9]|1[0-2]))\z"
_NAMED_KEY_PATTERN = rf"(?s)^(.+)_((?i:{'|'.join(MONTH_NAMES)}))_(\d{{4}})\z"


def concat_key(
    practitioner: Column | str = "practitioner", period: Column | str = "period"
) -> Column:
    """Build the expected ledger join key for a practitioner and period."""
    parts = (F.coalesce(part, F.lit(NULL_KEY_PART)) for part in (practitioner, period))
    return F.concat_ws("_", *parts)


def parse_match_key(match_key: Column) -> dict[str, Column]:
    """Parse a ledger key into ``style``, ``practitioner`` and ``period`` (``yyyy-MM``) columns.

    The style is ``iso`` for ``Name_2025-04`` and ``named`` for ``Name_April_2025``. Any other key is
    ``invalid``, with a null practitioner and period. Leading and trailing whitespace is ignored.
    """
    key = trim_whitespace(match_key)
    is_iso = key.rlike(_ISO_KEY_PATTERN)
    is_named = key.rlike(_NAMED_KEY_PATTERN)
    month = F.lpad(
        month_number(F.regexp_extract(key, _NAMED_KEY_PATTERN, 2)).cast("string"),
        2,
        "0",
    )
    return {
        "style": F.when(is_iso, "iso").when(is_named, "named").otherwise("invalid"),
        "practitioner": F.when(is_iso, F.regexp_extract(key, _ISO_KEY_PATTERN, 1)).when(
            is_named, F.regexp_extract(key, _NAMED_KEY_PATTERN, 1)
        ),
        "period": F.when(is_iso, F.regexp_extract(key, _ISO_KEY_PATTERN, 2)).when(
            is_named,
            F.concat_ws("-", F.regexp_extract(key, _NAMED_KEY_PATTERN, 3), month),
        ),
    }
