from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df
from tieout.llm import voronoi
from tieout.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tieout.llm.shared_keys import find_shared_keys
from tieout.llm.tiles import compare_blocks, assign_blocks

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(texts: list[str], config: JaccardJoinConfig) -> list[tuple]:
    def build_shingles(text: str) -> set:
        words = text.encode().lower().split()
        return {
            tuple(words[i : i + config.words])
            for i in range(max(len(words) - config.words + 1, bool(words)))
        }

    sets, components, link_counts = (
        list(map(build_shingles, texts)),
        list(range(len(texts))),
        Counter(),
    )
    for left, right in combinations(range(len(sets)), 2):
        if sets[left] and 100 * len(sets[left] & sets[right]) >= config.percent * len(
            sets[left] | sets[right]
        ):
            link_counts.update((left, right))
            min_id, max_id = sorted((components[left], components[right]))
            components = [
                min_id if component_id == max_id else component_id
                for component_id in components
            ]
    return [(i, len(sets[i]), components[i], link_counts[i]) for i in range(len(sets))]


def generate_similar_texts() -> list[str]:
    """Generate dense clusters, a long chain of overlapping texts, texts with a shared passage and very short texts."""
    rng, texts = Random(5), []
    for seed in range(4):
        for _ in range(25):
            words = generate_text(seed, 100).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(100)] = f"changed{rng.randrange(3)}"
            texts.append(" ".join(words))
    chain_words = generate_text(9, 900).split()
    start = 0
    while (start := start + rng.randint(1, 8)) < 700:
        texts.append(" ".join(chain_words[start : start + 90]))
    texts += [f"{generate_text(20, 60)} {generate_text(30 + n, n)}" for n in range(20)]
    texts += [" ".join(rng.choices("abAéÉ", k=rng.randrange(6))) for _ in range(50)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(4, 85, leaf_size=4, block_sets=8),
        JaccardJoinConfig(),
        JaccardJoinConfig(1, 50),
    ],
)
def test_components_and_link_counts_match_brute_force(spark_at_scale, join):
    texts = generate_similar_texts()
    result_df = group_near_duplicates(
        documents(spark_at_scale, enumerate(texts)).repartition(3), join
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), brute_force_components(texts, join)
    )


def test_recursive_voronoi_partitioning_counts_each_pair_once(spark, monkeypatch):
    sets = [np.arange(start, start + 40) for start in range(0, 6000, 4)]
    sets_df = make_df(
        spark,
        "node bigint, shingles binary",
        [(i, shingles.tobytes()) for i, shingles in enumerate(sets)],
    )
    original_divide, levels = voronoi._divide, []
    monkeypatch.setattr(
        voronoi,
        "_divide",
        lambda *args: levels.append(original_divide(*args)) or levels[-1],
    )
    members_df = sets_df.select(
        "node", F.lit(0).alias("group"), F.lit(40).cast("long").alias("n_shingles")
    )
    result_df = voronoi.similarity_join_by_region(
        members_df, sets_df.withColumn("copies", F.lit(1)), 80, 16, 1024
    )
    assert_rows_equal(
        result_df.groupBy("node").sum("n_links"),
        [(i, 1 + (0 < i < len(sets) - 1)) for i in range(len(sets))],
    )
    assert len(levels) > 1 and levels[0].filter("guest <> 0").count() > 0


def test_links_dense_cluster_core_without_pairwise_comparison(spark, monkeypatch):
    texts = [f"{generate_text(1, 200)} copy{n}" for n in range(300)] + [
        f"{generate_text(1, 200)} {generate_text(n, n)}" for n in (30, 45, 48)
    ]
    pair_counts = []
    original_compare = voronoi.compare_blocks

    def compare_and_count(blocks_df, *args):
        pair_counts.extend(
            original_compare(
                blocks_df, lambda left, right: [(len(left) * len(right),)], "pairs int"
            ).collect()
        )
        return original_compare(blocks_df, *args)

    monkeypatch.setattr(voronoi, "compare_blocks", compare_and_count)
    result_df = group_near_duplicates(documents(spark, enumerate(texts)))
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS),
        brute_force_components(texts, JaccardJoinConfig()),
    )
    assert sum(row.pairs for row in pair_counts) == 3 * len(texts)


def test_compares_large_group_in_bounded_tiles(spark):
    members_df = spark.range(300).select("id", F.lit(1).alias("group"))

    def measure_tile(left: list, right: list) -> list[tuple]:
        n_pairs = (
            len(left) * (len(left) - 1) // 2
            if right is left
            else len(left) * len(right)
        )
        return [(max(len(left), len(right)), n_pairs)]

    tiles = compare_blocks(
        assign_blocks(members_df, "id", F.lit(1 / 30)),
        measure_tile,
        "largest int, pairs int",
    ).collect()
    assert (
        max(row.largest for row in tiles) < 60
        and sum(row.pairs for row in tiles) == 300 * 299 // 2
    )


def test_finds_shared_keys_within_and_across_partitions(spark):
    rng = Random(2)
    keys_by_owner = {
        owner: {rng.randrange(-400, 400) for _ in range(owner % 9)}
        for owner in range(90)
    }
    rows = [
        (owner, np.array(list(keys), np.int64).tobytes())
        for owner, keys in keys_by_owner.items()
    ]
    key_counts = Counter(key for keys in keys_by_owner.values() for key in keys)
    result_df = find_shared_keys(
        make_df(spark, "owner bigint, keys binary", rows + rows[:30]).repartition(4),
        400,
    )
    assert_rows_equal(
        result_df.distinct(),
        [
            (owner, key)
            for owner, keys in keys_by_owner.items()
            for key in keys
            if key_counts[key] > 1
        ],
    )


WORDS = [f"w{n}" for n in range(24)]
LONG_TEXT = generate_text(1, 50_000)
EDGE_CASES = [
    (1, None, 0, 1, 0),
    (2, " \n", 0, 2, 0),
    (3, " \n", 0, 3, 0),
    (None, "Two\twords", 1, 4, 1),
    (4, "two words", 1, 4, 1),
    (4, "two words", 1, 4, 1),
    (5, " ".join(WORDS), 20, 5, 1),
    (6, " ".join(WORDS[:20]), 16, 5, 1),
    (6, " ".join(WORDS[5:]), 15, 6, 0),
    (8, LONG_TEXT, None, 7, 1),
    (7, f"{LONG_TEXT} more", None, 7, 1),
    (9, f"{LONG_TEXT} {generate_text(2, 20_000)}", None, 9, 0),
]


def test_handles_edge_case_rows(spark):
    results = group_near_duplicates(
        add_conflicting_columns(documents(spark, EDGE_CASES), "component_id")
    ).collect()
    assert_conflicting_columns_preserved(results)
    assert_rows_equal(
        [
            (
                row.doc_id,
                row.n_shingles if row.n_shingles < 99 else None,
                row.component_id,
                row.n_links,
            )
            for row in results
        ],
        [(case[0], *case[2:]) for case in EDGE_CASES],
    )


def test_deduplication_keeps_one_row_per_component(spark):
    results = drop_near_duplicates(
        add_conflicting_columns(documents(spark, EDGE_CASES), "is_first")
    ).collect()
    assert_conflicting_columns_preserved(results, "is_first")
    assert_rows_equal(
        [row[:2] for row in results],
        [EDGE_CASES[i][:2] for i in (0, 1, 2, 3, 6, 8, 10, 11)],
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
