from __future__ import annotations

import numpy as np
import pytest

from tests.llm.samples import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import data_dir, make_df
from tieout.llm.language import MAX_LANGUAGES, fit_language_model, identify_languages
from tieout.llm.queries import language_id, read_corpus_table

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 5 + 4 * seed, lang), lang)
    for lang in SYLLABLES
    for seed in range(45)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "en"),
        ("", "xx"),
        ("12 34", "xx"),
        (generate_text(1), None),
        TRAINING_ROWS[0],
    ]
    return fit_language_model(
        make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS + edge_cases)
    )


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert set(model.languages) == set(SYLLABLES)
    assert all(model.languages.count(lang) > 1 for lang in SYLLABLES)
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1)


def test_classifies_unseen_texts_of_any_length(spark, model):
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (4, 40, 60_000)]
    rows = [
        (doc_id, generate_text(900, n_words, lang))
        for doc_id, (lang, n_words) in enumerate(cases)
    ]
    for row in identify_languages(documents(spark, rows), model).collect():
        assert (row.lang_pred, row.rejected) == (
            cases[row.doc_id][0],
            False,
        ) and 0 < row.score <= 1


def test_prediction_uses_full_text(model):
    assert (
        model.predict(
            generate_text(1, 300, "de") + " " + generate_text(1, 9000, "fr"), 0.4
        )[0]
        == "fr"
    )


def test_out_of_distribution_text_is_rejected_but_assigned_known_language(model):
    lang, _, rejected = model.predict(
        "это совсем другой язык и другая письменность " * 5, 0.4
    )
    assert rejected and lang in SYLLABLES


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² … !"),
        (None, generate_text(5)),
        (None, generate_text(5)),
    ]
    results = identify_languages(
        add_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert_conflicting_columns_preserved(results)
    assert [(row.lang_pred, row.score, row.rejected) for row in results[:3]] == [
        ("und", 0, True)
    ] * 3
    assert results[3] == results[4] and results[3].lang_pred == "en"
    assert identify_languages(documents(spark, []), model).collect() == []


def test_model_without_labels_does_not_reject_alphabetic_text(spark):
    assert fit_language_model(make_df(spark, LABELLED_SCHEMA, [])).predict(
        "some text", 0.4
    ) == ("und", 0, False)


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [("same words", "zz"), ("same words", "aa")])
    )
    assert tied_model.predict("same words", 0.4)[0] == "aa"


def test_sampling_is_independent_of_row_order_and_partitioning(spark):
    baseline_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS), sample_size=20
    )
    reordered_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, TRAINING_ROWS[::-1]).repartition(3),
        sample_size=20,
    )
    assert np.array_equal(baseline_model.centroids, reordered_model.centroids)


def test_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_language_model(
            make_df(
                spark,
                LABELLED_SCHEMA,
                [("text", str(n)) for n in range(MAX_LANGUAGES + 1)],
            )
        )


def test_held_out_accuracy(spark):
    corpus_dir = data_dir("sf0.01")
    rows = (
        language_id(spark, corpus_dir)
        .join(read_corpus_table(spark, corpus_dir, "documents"), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert 0.25 < len(held_out) / len(rows) < 0.42
    assert np.mean([row.lang == row.lang_pred for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in rows]) < 0.01
