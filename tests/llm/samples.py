"""Synthetic documents and helpers for testing the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from random import Random
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion wh".split(),
    "de": "sch ein ich ung keit ver ge zu pf tz ü ö ä ß".split(),
    "fr": "eau eux oi ai é è ê ç ment que elle ou ier aux".split(),
}
COMMON_WORDS = {
    "en": ["the", "of", "and", "to"],
    "de": ["der", "die", "und", "mit"],
    "fr": ["le", "les", "et", "une"],
}

# Column names that the operators use internally, plus two that need escaping.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "result",
    "counts",
    "lines",
    "node",
    "blob",
    "tokens",
    "others",
    "a.b",
    "odd `name`",
)


def generate_text(seed: int, num_words: int = 60, lang: str = "en") -> str:
    rng = Random(f"{seed}/{lang}")

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(COMMON_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(rows: Sequence, *extra_columns: str) -> None:
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
    )


@contextmanager
def rows_dealt(spark: SparkSession) -> Iterator[list[int]]:
    """Record the number of rows shuffled by each ``repartitionById`` call."""
    df_class, row_counts = type(spark.range(0)), []
    original_repartition = df_class.repartitionById

    def count_and_repartition(df: DataFrame, *args) -> DataFrame:
        row_counts.append(df.count())
        return original_repartition(df, *args)

    with patch.object(df_class, "repartitionById", count_and_repartition):
        yield row_counts
