"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Nothing is shuffled and no Python runs in tasks. A *word* is a run of characters other than ASCII
white space, and a *line* is a part between line feeds that holds a word.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.documents import nest_row, unnest_row
from tieout.llm.words import STOP_WORDS

_WINDOW_SIZE = 5
_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRule:
    """A text fails if its ``count``, divided by ``per`` if given, is below ``low`` or above ``high``.

    ``count`` and ``per`` name fields of ``text_counts``. A ratio says little about a short text, so
    it is judged only where ``per`` is at least ``min_per``. A value on a bound passes.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    min_per: int = 1

    def fails(self, counts: Column) -> Column:
        per = counts[self.per] if self.per else F.lit(1)
        value = F.try_divide(counts[self.count], per)
        outside = (value < F.lit(self.low)) | (value > F.lit(self.high))
        return F.coalesce((per >= self.min_per) & outside, F.lit(False))


# What no text for training should fail, whatever the other rules are.
BASE_RULES = (
    QualityRule("too_few_words", "n_words", low=10),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", high=0.2),
)

RULES = (
    QualityRule("word_length", "word_chars", per="n_words", low=2, high=12),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.25),
    QualityRule("few_alphabetic_words", "n_letterless_words", per="n_words", high=0.4),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", low=0.02, min_per=50),
    QualityRule("shouting", "n_upper_words", per="n_words", high=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", high=0.4, min_per=5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9, min_per=3),
    QualityRule(
        "cut_off_lines", "n_ellipsis_lines", per="n_lines", high=0.3, min_per=3
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add five counts, ``base_failed``, ``kept`` and the names of the ``failed_rules``.

    A text is kept if it fails none of ``BASE_RULES`` and ``rules``. A null or empty text has counts
    of 0 and too few words; there is no upper limit on length. Each row is judged by its text alone,
    so ids, repeated rows and other columns play no part. A column of an added name is replaced, and
    no rows give no rows.
    """
    counts = F.col("counts")

    def failed(table: Sequence[QualityRule]) -> Column:
        return F.array_compact(
            F.array(*(F.when(rule.fails(counts), rule.name) for rule in table))
        )

    all_failed = failed([*BASE_RULES, *rules])
    return unnest_row(
        nest_row(docs, text_counts(F.col("text"), stop_words).alias("counts")),
        {
            **{name: counts[name] for name in _REPORTED_COUNTS},
            "base_failed": F.size(failed(BASE_RULES)) > 0,
            "kept": F.size(all_failed) == 0,
            "failed_rules": all_failed,
        },
    )


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """A struct of everything that a rule can name."""
    text = F.coalesce(text, F.lit(""))

    def matching(items: Column, test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(items, test))

    def counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, "[#*$%&|<>]+", "")),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_stop_words": matching(words, lambda word: word.isin(sorted(stop_words))),
            "n_upper_words": matching(
                words, lambda word: word.rlike(r"^\p{Lu}{2}\P{Ll}*\z")
            ),
            "n_letterless_words": matching(words, lambda word: ~word.rlike(r"\p{L}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": matching(
                lines, lambda line: line.rlike(r"^\s*+[-*•·‣◦]\s")
            ),
            "n_ellipsis_lines": matching(lines, _ends_with_ellipsis),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in found.items())
        )

    words = F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return _evaluate_once(F.struct(words.alias("words"), lines.alias("lines")), counts)


def _ends_with_ellipsis(line: Column) -> Column:
    line = F.rtrim(line, F.lit(" \t\r"))
    return line.endswith("...") | line.endswith("…")


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute a value once. Used in a lambda directly, it would be computed again for each element."""
    return F.transform(F.array(value), body)[0]


def _count_words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a five-word window that occurs more than once."""

    def covered(starts: Column) -> Column:
        reach = F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(_WINDOW_SIZE)
            ),
        )
        return F.aggregate(reach, F.lit(0), lambda total, one: total + one)

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(one: Column, at: Column) -> Column:
            return one["window"].isin(
                F.get(ordered, at - 1)["window"], F.get(ordered, at + 1)["window"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def count(windows: Column) -> Column:
        placed = F.transform(
            windows, lambda one, at: F.struct(one.alias("window"), at.alias("start"))
        )
        # Most texts repeat nothing, which a hash set shows without the sort.
        repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            repeats,
            _evaluate_once(
                _evaluate_once(F.sort_array(placed), repeated_starts), covered
            ),
        ).otherwise(0)

    # Within a lambda, ``slice`` would copy all the words for every window.
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_SIZE)
    windows = F.transform(
        starts,
        lambda at: F.concat_ws(
            " ", *(F.get(words, at + n) for n in range(_WINDOW_SIZE))
        ),
    )
    return F.when(
        F.size(words) > _WINDOW_SIZE, _evaluate_once(windows, count)
    ).otherwise(0)
