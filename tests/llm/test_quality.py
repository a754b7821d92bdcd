from __future__ import annotations

import re
from collections import Counter
from random import Random

from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir
from tieout.llm.quality import QualityRule, apply_quality_rules
from tieout.llm.queries import quality_rules, read_corpus_table

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall("[^ \t-\r]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_python_reference_on_edge_case_texts(spark):
    rng = Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#",
        "<x>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\v",
        "\xa0",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(200)]
    texts += [
        None,
        "",
        " \n ",
        "a " * 5,
        "a " * 6,
        "a b c d e " * 3 + "f",
        generate_text(1, 100_000) + " " + generate_text(1, 50),
    ]
    rows = [*enumerate(texts), (None, "x y"), (None, "x y")]
    assert_rows_equal(
        apply_quality_rules(documents(spark, rows)).select(*BASE_COLUMNS),
        [compute_expected_counts(*row) for row in rows],
    )


def test_reports_each_failed_rule_by_name(spark):
    words = generate_text(2, 120).split()
    cases = {
        "too_few_words": generate_text(2, 9),
        "repeated_passages": " ".join(words + words[:20]),
        "word_length": " ".join(word if len(word) < 4 else word * 4 for word in words),
        "symbols": " ".join(word if len(word) < 4 else f"#{word}" for word in words),
        "few_alphabetic_words": " ".join(
            f"{word} {number}" for number, word in enumerate(words)
        ),
        "few_stop_words": " ".join(word for word in words if len(word) > 4),
        "shouting": " ".join(word if len(word) < 4 else word.upper() for word in words),
        "repeated_lines": " ".join(words) + "\nhome" * 5,
        "bullet_lines": "\n".join(f"- {generate_text(seed, 20)}" for seed in range(4)),
        "cut_off_lines": "\n".join(
            f"{generate_text(seed, 20)}…\r" for seed in range(4)
        ),
        None: " ".join(words),
    }
    results = apply_quality_rules(documents(spark, enumerate(cases.values()))).collect()
    expected = [([name], False) if name else ([], True) for name in cases]
    assert [(row.failed_rules, row.kept) for row in results] == expected


def test_bounds_are_inclusive_and_rules_are_configurable(spark):
    text_at_repeat_limit = (
        "a b c d e " + " ".join(f"w{n}" for n in range(40)) + " a b c d e"
    )
    docs_df = documents(
        spark,
        [
            (1, text_at_repeat_limit),
            (2, generate_text(1, 10)),
            (3, generate_text(1, 51)),
        ],
    )
    result_df = apply_quality_rules(
        docs_df, [QualityRule("too_long", "n_words", high=50)]
    )
    assert_rows_equal(
        result_df.select("doc_id", "kept"), [(1, True), (2, True), (3, False)]
    )


def test_handles_extra_columns_and_empty_input(spark):
    results = apply_quality_rules(
        add_conflicting_columns(documents(spark, [(1, generate_text(1))]), "KEPT")
    ).collect()
    assert_conflicting_columns_preserved(results)
    assert results[0]["KEPT"] is True
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_job_uses_native_projection_and_matches_labels(spark):
    corpus_dir = data_dir("sf0.01")
    result_df = quality_rules(spark, corpus_dir)
    assert not re.search(
        "Exchange|Python|Arrow|Generate",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    docs = (
        read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        result_df.select(*BASE_COLUMNS), [compute_expected_counts(*row) for row in docs]
    )
    labelled_rows = result_df.join(
        read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    ).collect()
    assert sum(row.kept == row.quality for row in labelled_rows) > 0.95 * len(
        labelled_rows
    )
