from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, make_df
from tieout.llm.decontamination import (
    _build_token_windows,
    find_leaks,
    flag_contaminated,
)
from tieout.llm.queries import decontamination, read_corpus_table

BENCHMARK_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and then {3} {4} to see {1}. If {5} walks back the same {7} {4} "
    "with {6}, how far has each of them gone altogether?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", "Anna", 3, 5, "miles", "Anna", "Tom", 3
)
SHORT_BENCHMARK_ITEM = "name the largest moon of any planet"


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_flags_copies_and_consistent_variants(spark_at_scale, broadcast_bytes):
    cases = [
        (BENCHMARK_ITEM, [1], 0),
        (BENCHMARK_ITEM.upper(), [1], 0),
        (BENCHMARK_ITEM.lower().replace(" ", " ,\n"), [1], 0),
        (BENCHMARK_ITEM.title(), [1], 0),
        (" ".join(BENCHMARK_ITEM.split()[5:20]), [1], 0),
        (
            QUESTION_TEMPLATE.format(
                "Maria", "Li", "1,200.5", 7, "km", "Li", "Maria", "1,200.5"
            ),
            [1],
            10,
        ),
        (
            f"{SHORT_BENCHMARK_ITEM} {generate_text(3)} {BENCHMARK_ITEM} {BENCHMARK_ITEM}",
            [1, 2],
            0,
        ),
        (
            QUESTION_TEMPLATE.format("Maria", "Li", 12, 7, "km", "Omar", "Eva", 40),
            [],
            0,
        ),
        (" ".join(BENCHMARK_ITEM.split()[5:14]), [], 0),
        ("yes " + " ".join(reversed(BENCHMARK_ITEM.split())), [], 0),
        (" ".join(map(str, range(100, 130))), [], 0),
        (" ".join(map(str, range(20))), [4], 0),
    ]
    docs = documents(
        spark_at_scale,
        [
            (n, f"{generate_text(n)} {case[0]} {generate_text(-n)}")
            for n, case in enumerate(cases)
        ],
    )
    benchmark = make_df(
        spark_at_scale,
        BENCHMARK_SCHEMA,
        [(1, BENCHMARK_ITEM), (2, SHORT_BENCHMARK_ITEM), (3, "yes"), (4, cases[-1][0])],
    )
    results = (
        flag_contaminated(docs, benchmark, broadcast_bytes=broadcast_bytes)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.item_ids, row.changed_slots) for row in results] == [
        case[1:] for case in cases
    ]
    assert all(row.contaminated == bool(row.item_ids) for row in results)
    assert results[0].coverage == 1 and 0.4 < results[4].coverage < 0.6


def test_flags_variants_when_windows_contain_only_slot_tokens(spark):
    # Each case is a synthetic benchmark question, a matching variant, and a non-matching text.
    cases = [
        (
            "What is 15% of 240 dollars?",
            "What is 20% of 90 euros?",
            "What is 20% in 90 euros?",
        ),
        (
            "Convert 12 miles to kilometers",
            "Convert 7 feet to meters",
            "Convert 7 to meters",
        ),
        (
            "Tom has 5 dollars and Anna has 7 dollars. How much altogether?",
            "Li has 8 euros and Omar has 2 euros. How much altogether?",
            "Li has 8 euros and Omar has 2 miles. How much altogether?",
        ),
        (
            "find the median of " + " ".join(map(str, range(20))),
            "find the median of " + " ".join(map(str, range(50, 70))),
            " ".join(map(str, range(50, 70))),
        ),
        (
            SHORT_BENCHMARK_ITEM,
            SHORT_BENCHMARK_ITEM.title(),
            "Visit The Oldest Town Of Any Country",
        ),
    ]
    benchmark = make_df(
        spark, BENCHMARK_SCHEMA, [(n, case[0]) for n, case in enumerate(cases)]
    )
    texts = [
        f"{generate_text(1)} {text} {generate_text(2)}"
        for case in cases
        for text in case[1:]
    ]
    results = (
        flag_contaminated(documents(spark, enumerate(texts)), benchmark)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.item_ids, row.coverage) for row in results[::2]] == [
        ([n], 1) for n in range(len(cases))
    ]
    assert not any(row.contaminated for row in results[1::2])


def test_reports_partial_coverage_when_document_is_substring_of_item(spark):
    docs = documents(spark, [(1, " ".join(BENCHMARK_ITEM.split()[5:20]))])
    assert flag_contaminated(
        docs, make_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)])
    ).first().coverage == 15 / len(BENCHMARK_ITEM.split())


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (4, "clean"),
        (5, f"{generate_text(1, 100_000)} {BENCHMARK_ITEM}"),
    ]
    benchmark = add_conflicting_columns(
        make_df(
            spark,
            BENCHMARK_SCHEMA,
            [
                (1, BENCHMARK_ITEM),
                (1, BENCHMARK_ITEM),
                (None, BENCHMARK_ITEM),
                (2, None),
                (3, ""),
            ],
        ),
        "doc_id",
    )
    results = flag_contaminated(
        add_conflicting_columns(documents(spark, rows), "coverage"), benchmark
    ).collect()
    assert_conflicting_columns_preserved(results)
    expected = [
        (doc_id, text, (None, 1) if BENCHMARK_ITEM in (text or "") else ())
        for doc_id, text in rows
    ]
    assert_rows_equal(
        [(row.doc_id, row.text, tuple(row.item_ids)) for row in results], expected
    )


def test_name_only_windows_match_only_exact_duplicates(spark):
    texts = [
        " ".join(f"{name}{suffix}" for suffix in "abcdefghij")
        for name in ("Ann", "Bob", "Bob")
    ]
    tokens_df = documents(spark, enumerate(texts)).select(
        "doc_id", F.split("text", " ").alias("tokens")
    )
    doc_id_sums_df = (
        _build_token_windows(tokens_df, F.lit(8), "doc_id")
        .groupBy("window")
        .agg(F.sum("doc_id"))
    )
    assert sorted(row[1] for row in doc_id_sums_df.collect()) == [0, 0, 0, 3, 3, 3]


def test_handles_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []),
            make_df(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM)]),
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]),
            make_df(spark, BENCHMARK_SCHEMA, []),
        )
        .first()
        .contaminated
    )


def test_job_flags_sample_leaks_using_native_broadcast_hash_join(spark):
    sf_dir = data_dir("sf0.01")
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    plan = find_leaks(docs, benchmark)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|NestedLoop|Cartesian", plan
    )
    passages = [row.text.casefold() for row in benchmark.collect()]
    expected = [
        (row.doc_id, any(passage in row.text.casefold() for passage in passages))
        for row in docs.collect()
    ]
    assert_rows_equal(
        decontamination(spark, sf_dir).select("doc_id", "contaminated"), expected
    )
