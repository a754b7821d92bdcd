"""Date column parsing, which dominates the cost of standardizing a row."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import DATE_PATTERNS, parse_date
from tieout.operators.joins import estimate_size_bytes

CALENDAR_SETTING = "spark.tieout.calendar.minInputBytes"
_CALENDAR_MIN_INPUT_BYTES = 16 << 20
_CALENDAR_DAYS = 3_660


def parse_date_column(
    df: DataFrame,
    output_column: str,
    date_text: Column,
    patterns: Sequence[str] = DATE_PATTERNS,
    postprocess: Callable[[Column], Column] = lambda day: day,
) -> DataFrame:
    """Parse ``date_text`` as a date, apply ``postprocess`` and store the result in ``output_column``.

    Billions of rows contain only a few thousand distinct dates. For large inputs, the common date
    strings of the last ten years are therefore parsed once and broadcast as a lookup table, and only
    unmatched values are parsed row by row. The result is the same either way.
    """
    value = postprocess(parse_date(F.col("_text"), patterns))
    df = df.withColumn("_text", date_text)
    spark = df.sparkSession
    min_input_bytes = int(
        spark.conf.get(CALENDAR_SETTING, str(_CALENDAR_MIN_INPUT_BYTES))
    )
    if not df.isStreaming and estimate_size_bytes(df) >= min_input_bytes:
        date_lookup = _build_date_lookup(spark, patterns).withColumn("_known", value)
        df = df.join(F.broadcast(date_lookup), "_text", "left")
        value = F.coalesce("_known", value)
    # The generator blocks predicate pushdown, which would evaluate the expression a second time.
    return df.withColumn(output_column, F.explode(F.array(value))).drop(
        "_text", "_known"
    )


def _build_date_lookup(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Build up to three distinct date strings per day and pattern: as given, zero-padded and abbreviated."""
    formats = {
        variant
        for pattern in ("yyyy-M-d", *patterns)
        if re.fullmatch(r"[-/., _yMd]+", pattern)
        for variant in (
            pattern,
            re.sub(r"\b([Md])\b", r"\1\1", pattern),
            pattern.replace("MMMM", "MMM"),
        )
    }
    day = F.date_sub(F.lit(date.today() + timedelta(days=31)), F.col("id").cast("int"))
    date_strings = F.array(*(F.date_format(day, fmt) for fmt in sorted(formats)))
    return (
        spark.range(_CALENDAR_DAYS, numPartitions=4)
        .select(F.explode(date_strings).alias("_text"))
        .distinct()
    )
