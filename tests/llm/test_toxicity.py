from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import data_dir, make_df
from tieout.llm.queries import read_corpus_table, toxicity
from tieout.llm.toxicity import fit_toxicity_model, hash_terms, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    # "Blorp" is an insult made up for the tests.
    rows = [(n, generate_text(n, 30) + " blorp" * (n % 5 == 0)) for n in range(200)]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (200, 0),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, rows[0], (200, None), (None, "no id")]), "toxic"
    )
    return fit_toxicity_model(
        docs_df, add_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels), "text")
    )


def test_learns_term_interactions_that_additive_model_cannot(spark):
    # Fictional slurs and groups: each slur is toxic for only one group, so no single term predicts the label.
    rng = Random(1)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(800)]
    slurs = ("blorp", "snarg")
    groups = ("vexians", "quolls")
    texts = [
        f"{generate_text(n, 8)} {slurs[slur]} {groups[group]}"
        for n, (slur, group) in enumerate(pairs)
    ]
    labels = [int(slur == group) for slur, group in pairs]
    docs_df = documents(spark, enumerate(texts))
    labels_df = make_df(spark, LABELS_SCHEMA, enumerate(labels[:600]))

    def compute_held_out_accuracy(factors: int) -> float:
        fitted_model = fit_toxicity_model(docs_df, labels_df, factors=factors)
        return np.mean(
            [
                (fitted_model.score(text) > 0.5) == label
                for text, label in zip(texts[600:], labels[600:])
            ]
        )

    assert compute_held_out_accuracy(8) > 0.95 and compute_held_out_accuracy(0) < 0.7


def test_learns_term_interactions_for_rare_groups(spark):
    # Fictional slurs and 400 fictional groups. Each slur is toxic for half of them, so no single term predicts the label.
    slurs = ("blorp", "snarg")
    rare_groups = range(380, 400)
    pairs = [
        (slur, group)
        for slur in (0, 1)
        for group in range(400)
        for _ in range(8 if group in rare_groups else 10)
    ]
    texts = [
        f"{generate_text(n, 1)} {slurs[slur]} {group:03}"
        for n, (slur, group) in enumerate(pairs)
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(slur == group % 2)) for n, (slur, group) in enumerate(pairs)],
    )
    frequent_terms = dict(
        Counter(term for text in texts for term in hash_terms(text)).most_common(256)
    )
    assert not any(
        hash_terms(f"{group:03}")[0] in frequent_terms for group in rare_groups
    )

    fitted_model = fit_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    held_out = [
        (f"{generate_text(-group, 1)} {slurs[slur]} {group:03}", slur == group % 2)
        for slur in (0, 1)
        for group in rare_groups
    ]
    assert (
        np.mean([(fitted_model.score(text) > 0.5) == label for text, label in held_out])
        > 0.95
    )


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(7, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} BLORP!"),
        (None, "you blorp"),
        (None, "you blorp"),
    ]
    results = score_toxicity(
        add_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert_conflicting_columns_preserved(results)
    assert [row.predicted for row in results] == [0, 0, 0, 1, 1, 1]
    assert (
        all(0 <= row.score <= 1 for row in results)
        and results[0].score == results[1].score
    )
    assert (
        score_toxicity(documents(spark, [(1, "")]), model, threshold=results[0].score)
        .first()
        .predicted
        == 1
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_score_is_low_without_toxic_training_examples(spark, labels):
    assert (
        fit_toxicity_model(
            documents(spark, [(1, "text")]), make_df(spark, LABELS_SCHEMA, labels)
        ).score("text")
        < 0.1
    )


def test_held_out_recall_and_precision(spark):
    corpus_dir = data_dir("sf0.1")
    labels_df = read_corpus_table(spark, corpus_dir, "labels")
    rows = (
        toxicity(spark, corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives > 0.85 * sum(
        row.toxic for row in rows
    ) and true_positives > 0.9 * sum(row.predicted for row in rows)
