from __future__ import annotations

from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    rows_dealt,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir
from tieout.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    pairs_within_edits,
    sketch,
    within_edit_distance,
)
from tieout.llm.line_dedup import EditBound, find_repeated_lines, remove_repeated_lines
from tieout.llm.queries import line_dedup, read_corpus_table
from tieout.llm.segment_join import SegmentIndex


def distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left):
        prev_row, row = row, [i + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@settings(max_examples=1000)
@given(
    st.text("ab😀", max_size=14),
    st.integers(0, 6),
    st.integers(0, 4),
    st.randoms(use_true_random=False),
)
def test_banded_edit_distance_and_filters_have_no_false_negatives(
    text, n_edits, max_edits, rng
):
    edited = apply_random_edits(text, n_edits, rng)
    true_distance = distance(text, edited)
    assert within_edit_distance(text, edited, max_edits) == (true_distance <= max_edits)
    assert (
        (sketch(text) ^ sketch(edited)) % 2**64
    ).bit_count() <= SKETCH_BITS_PER_EDIT * true_distance

    bound = EditBound(2)
    for indexed, probe in [(text, edited), (edited, text)] if text and edited else []:
        matches = list(
            SegmentIndex([indexed], bound).first_matches(["x", probe], [1, 1])
        )
        assert matches == [(1, 0)] * (
            true_distance <= bound.edits(min(len(text), len(edited)))
        )


@pytest.mark.parametrize(
    ("bound", "block_lines", "broadcast"),
    [(EditBound(), 1024, 10**6), (EditBound(6), 4, 0)],
)
def test_repeated_lines_match_brute_force(
    spark_at_scale, monkeypatch, bound, block_lines, broadcast
):
    monkeypatch.setattr("tieout.llm.line_dedup._BROADCAST_BYTES", broadcast)
    rng = Random(3)
    base_lines = [
        "".join(rng.choices("abcd é", k=length))
        for length in (3, 15, 16, 17, 31, 32, 33, 48)
    ]
    lines = [
        apply_random_edits(rng.choice(base_lines), rng.randint(0, 4), rng)
        for _ in range(150)
    ]
    lines += [
        f"one template with a changing end {rng.randrange(3000):04}" for _ in range(50)
    ]
    line_records = [
        (i // 5, i % 5, line) for i, line in enumerate(lines) if line.strip()
    ]

    def is_near_duplicate(left: str, right: str) -> bool:
        max_edits = bound.edits(min(len(left), len(right)))
        return (
            abs(len(left) - len(right)) <= max_edits
            and distance(left, right) <= max_edits
        )

    expected = []
    for i, (*position, line) in enumerate(line_records):
        exact_matches = [earlier for earlier in line_records[:i] if earlier[2] == line]
        if matches := exact_matches or [
            earlier
            for earlier in line_records[:i]
            if is_near_duplicate(earlier[2], line)
        ]:
            expected.append((*position, *matches[0][:2], bool(exact_matches)))
    docs_df = documents(
        spark_at_scale, [(n, "\n".join(lines[5 * n : 5 * n + 5])) for n in range(40)]
    ).repartition(3)
    duplicates_df = find_repeated_lines(docs_df, bound, block_lines)
    columns = (
        "place.doc_id",
        "place.line_no",
        "earlier.doc_id",
        "earlier.line_no",
        "is_exact",
    )
    assert_rows_equal(duplicates_df.select(*columns), expected)


@pytest.mark.parametrize("block_lines", [1024, 4])
def test_edit_bound_scales_with_line_length(spark, block_lines):
    # Synthetic paragraphs, edited up to the edit distance bound and just beyond it.
    def apply_evenly_spaced_edits(
        line: str, n_edits: int, n_deleted: int, replacement: str
    ) -> str:
        offsets = [len(line) * i // n_edits for i in range(n_edits + 1)]
        return "".join(
            replacement + line[start + n_deleted : end]
            for start, end in zip(offsets, offsets[1:])
        )

    cases = []
    for length in (48, 170, 816, 3000):
        for n_deleted, replacement, max_edits in (
            (1, "#", length // 16),
            (0, "#", length // 16),
            (1, "", length // 17),
        ):
            for extra_edits in (0, 1):
                line = generate_text(len(cases), length)[:length]
                cases.append(
                    (
                        line,
                        apply_evenly_spaced_edits(
                            line, max_edits + extra_edits, n_deleted, replacement
                        ),
                        1 - extra_edits,
                    )
                )
    cases.append(
        (
            *(
                f"{generate_text(-1, 30)} {word} {generate_text(-2, 30)}"
                for word in ("yesterday", "soon")
            ),
            1,
        )
    )
    docs_df = documents(
        spark, [(n, f"{line}\n{edited}") for n, (line, edited, _) in enumerate(cases)]
    )
    expected = [
        (line if n_near else f"{line}\n{edited}", n_near)
        for line, edited, n_near in cases
    ]
    assert_rows_equal(
        remove_repeated_lines(docs_df, block_lines=block_lines).select(
            "text", "n_near"
        ),
        expected,
    )


@pytest.mark.parametrize("length", [5, 70, 200])
def test_batched_pairs_are_verified_independently(length):
    rng = Random(length)
    texts = [
        "".join(rng.choices("ab\0😀", k=rng.randint(0, length))) for _ in range(60)
    ]
    pairs = [
        (text, apply_random_edits(text, rng.choice([1, 3, length // 2]), rng))
        for text in texts
    ]
    true_distances = np.array([distance(*pair) for pair in pairs])
    for max_edits in (
        true_distances,
        np.maximum(true_distances - 1, 0),
        true_distances[::-1],
    ):
        assert (
            pairs_within_edits(pairs, max_edits).tolist()
            == (true_distances <= max_edits).tolist()
        )


def test_finds_first_match_for_both_probe_and_indexed_lines(monkeypatch):
    monkeypatch.setattr("tieout.llm.segment_join._TEXT_AT_ONCE", 300)
    rng, bound = Random(5), EditBound(8)
    lines = [
        apply_random_edits(generate_text(rng.randrange(4), 6), rng.randint(0, 6), rng)
        for _ in range(90)
    ]
    all_matches = [
        (later, earlier)
        for later, later_line in enumerate(lines)
        for earlier, earlier_line in enumerate(lines[:later])
        if (later - earlier) % 2
        and distance(later_line, earlier_line)
        <= bound.edits(min(len(later_line), len(earlier_line)))
    ]
    first_matches = SegmentIndex(lines[1::2], bound).first_matches(
        lines[::2], range(45), both_ways=True
    )
    pairs = [
        sorted((2 * probe_pos, 2 * indexed_pos + 1), reverse=True)
        for probe_pos, indexed_pos in first_matches
    ]
    assert_rows_equal(pairs, dict(reversed(all_matches)).items())


def test_shared_prefix_alone_does_not_trigger_pairwise_verification():
    lines = [
        f"{generate_text(-1, 15)} {generate_text(n, 100)}"[:400] for n in range(100)
    ]
    with patch(
        "tieout.llm.segment_join.pairs_within_edits", side_effect=AssertionError
    ):
        assert (
            list(SegmentIndex(lines, EditBound()).first_matches(lines, range(100)))
            == []
        )


def test_repeated_phrase_does_not_multiply_candidate_pairs():
    # Synthetic lines that end in the same repeated two-word phrase, plus one near-duplicate.
    lines = [generate_text(n, 60)[:200] + " buy now." * 100 for n in range(30)]
    lines.append(lines[7].replace("now", "new", 40))
    with patch.object(
        SegmentIndex, "_in_reach", autospec=True, side_effect=SegmentIndex._in_reach
    ) as filter_spy:
        assert list(
            SegmentIndex(lines, EditBound()).first_matches(lines, range(31))
        ) == [(30, 7)]
    assert sum(len(call.args[1]) for call in filter_spy.call_args_list) < 10 * 31**2


def test_variable_length_lines_are_shuffled_less_than_twice_on_average(spark):
    docs_df = documents(
        spark, [(n, generate_text(n, 300)[: int(60 * 1.005**n)]) for n in range(600)]
    )
    with rows_dealt(spark) as shuffle_counts:
        assert find_repeated_lines(docs_df).count() == 0
    assert 600 <= sum(shuffle_counts) < 1000


def test_shuffles_large_corpus_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr("tieout.llm.line_dedup._BROADCAST_BYTES", 0)
    # Synthetic lines, each with a copy extended by the maximum allowed edits. Either may come first.
    lines = [generate_text(n, 300)[: int(100 * 1.003**n)] for n in range(600)]
    pairs = [
        (line, line + "#" * (len(line) // 16))[:: (-1) ** n]
        for n, line in enumerate(lines)
    ]
    earlier_rows = [
        (-n or None, f"{first}\n{first}") for n, (first, _) in enumerate(pairs)
    ]
    docs_df = documents(
        spark, earlier_rows + [(n, second) for n, (_, second) in enumerate(pairs)]
    )
    with rows_dealt(spark) as shuffle_counts:
        duplicates_df = find_repeated_lines(docs_df, block_lines=16)
    expected = [
        row
        for n in range(600)
        for row in [(-n or None, -n or None, True), (n, -n or None, False)]
    ]
    assert_rows_equal(
        duplicates_df.select("place.doc_id", "earlier.doc_id", "is_exact"), expected
    )
    assert sum(shuffle_counts) > 2 * 1200 and max(shuffle_counts) < 1200 / 2


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 30_000)
    cases = [
        (None, "menu", "menu", 1, 0, 0),
        (1, None, None, 0, 0, 0),
        (2, "", "", 0, 0, 0),
        (3, "own\n\nmenu\n \n\nown\n", "own\n\n \n\n", 3, 2, 0),
        (4, "menu", "", 1, 1, 0),
        *[(5, "twice\nmenu", "twice", 2, 1, 0)] * 2,
        (6, long_text, long_text, 1, 0, 0),
        (7, f"new\n{long_text[:-1]}!", "new", 2, 0, 1),
    ]
    results = remove_repeated_lines(
        add_conflicting_columns(documents(spark, cases), "removed", "n_near")
    ).collect()
    assert_conflicting_columns_preserved(results, "removed")
    assert_rows_equal(
        [
            (row.doc_id, row.text, row.n_lines, row.n_exact, row.n_near)
            for row in results
        ],
        [(case[0], *case[2:]) for case in cases],
    )


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_job_deduplicates_sample_lines(spark):
    corpus_dir = data_dir("sf0.01")

    def get_nonblank_lines(rows: list) -> list[str]:
        return [line for row in rows for line in row.text.split("\n") if line.strip()]

    input_lines = get_nonblank_lines(
        read_corpus_table(spark, corpus_dir, "documents").collect()
    )
    results = line_dedup(spark, corpus_dir).collect()
    output_lines = get_nonblank_lines(results)
    n_near = sum(row.n_near for row in results)
    assert sum(row.n_exact for row in results) == len(input_lines) - len(
        set(input_lines)
    )
    assert len(output_lines) == len(set(output_lines)) == len(
        set(input_lines)
    ) - n_near and set(output_lines) <= set(input_lines)
