"""Tests for the skew-handling operators against naive reference implementations."""

from __future__ import annotations

import random
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, make_df
from tieout.operators import pairs
from tieout.operators.graph import connected_components
from tieout.operators.joins import join_skewed
from tieout.operators.ordering import add_window_columns
from tieout.operators.spelling import (
    long_candidates,
    build_one_edit_edges,
    match_within_two_edits,
)


def skewed_df(spark):
    """Build a skewed DataFrame: 50% of rows have key 0, 10% have a null key, and other keys have few rows each."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 > 1 THEN id div 4 END AS key"
    return spark.range(600, numPartitions=6).selectExpr(
        key_expr, "id", "nullif(id % 7, 3) AS value"
    )


@pytest.mark.parametrize(
    ("keep", "how"), [("matched", "inner"), ("few", "left"), ("many", "right")]
)
def test_salted_join_matches_unsalted_join(spark_at_scale, keep, how):
    small_df = make_df(
        spark_at_scale,
        "key bigint, tag int",
        [(0, 1), (0, 2), (5, 3), (999, 4), (None, 5)],
    )
    large_df = skewed_df(spark_at_scale)
    for right_df in (large_df, large_df.coalesce(1)):
        assert_rows_equal(
            join_skewed(small_df, right_df, ["key"], keep),
            small_df.join(right_df, "key", how).collect(),
        )


def test_salted_join_distributes_hot_key_across_partitions(spark_at_scale):
    small_df = spark_at_scale.range(1).toDF("key")
    joined_df = join_skewed(small_df, skewed_df(spark_at_scale), ["key"], keep="few")
    assert_rows_equal(
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count") < 300),
        [(True,)],
    )


@pytest.mark.parametrize("group", [["key"], []])
def test_sliced_windows_match_native_window_functions(spark_at_scale, group):
    df = skewed_df(spark_at_scale)
    value = F.col("value")
    window = Window.partitionBy(F.lit(0), *group).orderBy("id")
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.coalesce(F.sum(value).over(window), F.lit(0)),
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        F.lag(value).over(window),
        F.lead(value).over(window),
    )
    running_sums = {"number": F.lit(1), "sum": value}
    result_df = add_window_columns(
        df,
        group,
        ["id"],
        running_sums,
        {"all": value},
        {"before": value},
        {"after": value},
    )
    assert_rows_equal(result_df, expected_df.collect())


def brute_force_components(edges) -> list[tuple]:
    components: list[set] = []
    for edge in map(set, edges):
        merged = edge.union(
            *(component for component in components if component & edge)
        )
        components = [component for component in components if not component & edge] + [
            merged
        ]
    return [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]


def test_connected_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(150, 250)),
        (300, 300),
        (None, 1),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    result_df = connected_components(
        make_df(spark, "one bigint, other bigint", edges + edges[:9])
    )
    assert_rows_equal(
        result_df, brute_force_components(edge for edge in edges if None not in edge)
    )
    assert connected_components(
        make_df(spark, "one bigint, other bigint", [])
    ).isEmpty()


def test_each_pair_is_emitted_once_when_groups_are_split_into_blocks(
    spark_at_scale, monkeypatch
):
    monkeypatch.setattr(pairs, "BLOCK_FILES", 4)
    groups = {"big": range(20), "small": range(18, 21), "alone": [30]}
    rows = [(key, file_id) for key, file_ids in groups.items() for file_id in file_ids]
    file_keys_df = make_df(spark_at_scale, "key string, file_id bigint", rows)
    expected = [
        (key, *pair)
        for key, file_ids in groups.items()
        for pair in combinations(file_ids, 2)
    ]
    assert_rows_equal(pairs.self_join_on_key(file_keys_df, ["key"]), expected)

    duplicates = pairs.DuplicateFileGroups(
        spark_at_scale.range(40).selectExpr("id AS file_id", "id % 3 AS fingerprint")
    )
    result_df = duplicates.expand(
        make_df(
            spark_at_scale, "file_id bigint, other_file_id bigint", [(0, 0), (0, 2)]
        )
    )
    assert_rows_equal(
        result_df,
        [
            p
            for p in combinations(range(40), 2)
            if {p[0] % 3, p[1] % 3} in ({0}, {0, 2})
        ],
    )


def test_unchanged_lines_yield_one_weighted_row_per_revision_pair(spark):
    lines_df = spark.range(200 * 100).selectExpr(
        "id div 100 AS file_id", "if(id % 100 < 97, id % 100, -id) AS key"
    )
    pairs_df = pairs.self_join_on_key(
        pairs.merge_equivalent_keys(lines_df, ["key"]), ["key"]
    )
    assert_rows_equal(pairs_df.groupBy("weight").count(), [(97, 200 * 199 // 2)])


def test_long_names_with_common_prefix_are_distributed_across_partitions(spark):
    names_df = spark.range(600).selectExpr(
        "repeat('x', 100) || md5(string(id)) AS name", "xxhash64(name) AS id"
    )
    counts = [
        row[1]
        for row in long_candidates(names_df, names_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert max(counts) < sum(counts) / 3


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def add_typos(rng: random.Random, name: str) -> str:
    for _ in range(rng.randint(0, 2)):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos]
            + rng.choice(["", "x", "\U0001f3e5"])
            + name[pos + rng.randint(0, 1) :]
        )
    return name


@pytest.fixture(scope="module")
def names() -> list[str]:
    rng = random.Random(2)
    long_name = "".join(rng.choices("abcdef", k=300))
    stems = ["", "ab", "aaaa", "dr ames", "dr amos"] * 3 + [
        long_name[:size] for size in (46, 48, 50, 254, 256, 300)
    ]
    return sorted({add_typos(rng, stem) for stem in stems for _ in range(4)})


def test_matches_all_names_within_two_edits(spark, names):
    names_df = make_df(spark, "name string", [(name,) for name in names])
    distances = (
        (a, b, edit_distance(a, b))
        for a, b in product(names, names)
        if abs(len(a) - len(b)) < 3
    )
    assert_rows_equal(
        match_within_two_edits(names_df, names_df),
        [row for row in distances if row[2] <= 2],
    )


def test_one_edit_edges_yield_same_components_as_all_pairs_comparison(spark, names):
    edges = build_one_edit_edges(
        make_df(spark, "name string", [(name,) for name in names])
    ).collect()
    candidates = [(a, b) for a, b in combinations(names, 2) if abs(len(a) - len(b)) < 2]
    assert_rows_equal(
        brute_force_components(edges),
        brute_force_components(p for p in candidates if edit_distance(*p) == 1),
    )
