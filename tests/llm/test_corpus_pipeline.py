from __future__ import annotations

from functools import partial

import pytest

import corpus_pipeline
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    generate_text,
    rows_dealt,
    add_conflicting_columns,
)
from tests.support import make_df
from tieout.llm.line_dedup import remove_repeated_lines
from tieout.storage import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Synthetic benchmark item.
BENCHMARK_ITEM = generate_text(777, 30)
ADDED_COLUMNS = (
    "score",
    "rejected",
    "n_lines",
    "component_id",
    "contaminated",
    "length",
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    make_df(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def corpus(spark, rows):
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, lang, None, text and len(text) or 0)
            for doc_id, text, lang in rows
        ],
    )


def test_each_stage_drops_only_expected_documents(spark, folder):
    clean_rows = [
        (n, f"{generate_text(n, 100)}\nall rights reserved", "en") for n in range(20)
    ]
    clean_rows += [
        (None, generate_text(50), None),
        (21, generate_text(51, 30_000), "en"),
    ]
    drops_by_stage = {
        "language_id": [
            (30, None, "en"),
            (31, "", None),
            (32, "совсем другой язык и письмо " * 9, None),
        ],
        "line_dedup": [
            (40, clean_rows[1][1], "en"),
            (41, f"{generate_text(2, 100)} with a longer end", "en"),
        ],
        "near_duplicates": [
            (43, f"{generate_text(4, 100)} {generate_text(53, 15)}", "en"),
            clean_rows[3],
        ],
        "decontamination": [(42, f"{generate_text(52)} {BENCHMARK_ITEM}", "en")],
    }
    docs = add_conflicting_columns(
        corpus(spark, clean_rows + sum(drops_by_stage.values(), [])), *ADDED_COLUMNS
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, folder), name)
        assert result_df.dtypes == docs.dtypes
        del drops_by_stage[name]
        docs, rows = result_df, result_df.collect()
        assert_conflicting_columns_preserved(rows, *ADDED_COLUMNS)
        assert sorted(str(row.doc_id) for row in rows) == sorted(
            str(row[0]) for row in sum(drops_by_stage.values(), clean_rows)
        )
    assert [row.doc_id for row in rows if "rights" in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in rows)
    chunks = corpus_pipeline.pack_documents(spark, docs, folder).collect()
    assert {row.doc_id for row in chunks} == {row[0] for row in clean_rows}


def test_fully_removes_near_duplicate_with_edits_in_most_lines(spark, folder):
    # A synthetic document and a near-duplicate with one word changed in four of its six paragraphs.
    original = [
        f"{generate_text(n, 50)} yesterday {generate_text(n + 10, 50)}"
        for n in range(6)
    ]
    near_duplicate = [
        line.replace("yesterday", "soon") for line in original[:4]
    ] + original[4:]
    rows = [
        (n, "\n".join(lines), "en")
        for n, lines in enumerate((original, near_duplicate, [generate_text(99, 100)]))
    ]
    corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == {
        0,
        2,
    }


def test_equal_length_lines_are_fully_deduplicated_with_bounded_shuffles(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline,
        "remove_repeated_lines",
        partial(remove_repeated_lines, block_lines=30),
    )
    # Synthetic paragraphs, each with a near-duplicate that differs in the first character.
    lines = [generate_text(n, 150)[:416] for n in range(120)]
    lines += [f"#{line[1:]}" for line in lines]
    docs = corpus(spark, [(n, line, "en") for n, line in enumerate(lines)])
    with rows_dealt(spark) as shuffle_row_counts:
        results = corpus_pipeline.drop_repeated_lines(spark, docs, folder).collect()
    assert sorted(row.doc_id for row in results) == list(range(120))
    assert max(shuffle_row_counts) <= 2.5 * len(lines)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_later_stages_keep_null_and_empty_texts(spark, folder, name, stage):
    docs = corpus(
        spark, [(1, None, None), (2, "", None), (3, "", "en"), (None, None, None)]
    )
    assert stage(spark, docs, folder).count() == 4


@pytest.mark.parametrize(
    "texts",
    [[], [generate_text(1), generate_text(1), BENCHMARK_ITEM, "123", generate_text(2)]],
)
def test_run_applies_all_stages(spark, folder, texts):
    corpus(spark, [(n, text, "en") for n, text in enumerate(texts)]).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, folder).collect()
    ) == ([0, 4] if texts else [])
