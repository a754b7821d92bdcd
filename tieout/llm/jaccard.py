"""Group near-duplicate documents with an exact metric-space join on their word shingle sets.

Unrelated texts are all at Jaccard distance 1 from each other and from every pivot, so pivots alone
cannot partition them. The ``voronoi`` join therefore starts from regions that no match can cross:

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Nodes that share too few shingles with the rest of the corpus to have a match are pruned.
3. Nodes are assigned to the same initial region if they are transitively connected by shingles that
   are among the rarest of both (prefix filtering). Every matching pair shares such a shingle.

These steps introduce no false positives or false negatives. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tieout.llm.batches import chunk_rows, map_rows, iter_rows, small_batches
from tieout.llm.documents import nest_row, document_key, join_document_results
from tieout.llm.shared_keys import find_shared_keys
from tieout.llm.shingles import shingle_set
from tieout.llm.voronoi import similarity_join_by_region
from tieout.operators.graph import connected_components
from tieout.storage import materialize, scratch

_PROFILE_SCHEMA = """document struct<doc_id: long, text_hash: long>, owner long, check long, n_shingles long,
    keys binary"""


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings: documents match if their ``words``-word shingles have at least ``percent``% Jaccard similarity.

    ``leaf_size`` and ``block_sets`` are passed to ``similarity_join_by_region`` and only affect performance.
    """

    words: int = 5
    percent: int = 80
    leaf_size: int = 32
    block_sets: int = 1024

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100")

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles that a set of this size must share with a match."""
        return F.call_function("div", size * self.percent + 99, F.lit(100))


def group_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` (the number of other matching documents) and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component, or null if all its ids
    are null. A text shorter than the shingle size forms a single shingle. Null or blank text has no
    shingles and matches nothing. Texts are never truncated, and the threshold is inclusive. Rows
    with the same id and text count as one document; rows that share only an id are distinct.
    Existing columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    output_columns = {
        "n_shingles": F.coalesce("n_shingles", F.lit(0)),
        "component_id": F.coalesce("component_id", "document.doc_id"),
        "n_links": F.coalesce("n_links", F.lit(0)),
    }
    return join_document_results(
        docs, _find_document_components(docs, config), output_columns
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls first) in each ``group_near_duplicates`` group, unchanged.

    Rows with the same id and text are deduplicated. All other rows with blank or null text are kept.
    """
    first_flags = _find_document_components(docs, config).select("document", "is_first")
    joined = (
        nest_row(docs, document_key())
        .dropDuplicates(["document"])
        .join(first_flags, "document", "left")
    )
    return joined.filter(F.coalesce("is_first", F.lit(True))).select("row.*")


def _find_document_components(docs: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return one row for each ``document`` that has shingles, with its component and match count.

    Aggregates are materialized before they are joined back, so that adaptive query execution (AQE)
    can split skewed join keys.
    """
    texts = docs.select(document_key(), F.col("text").cast("binary"))
    with scratch(docs.sparkSession) as persist_result, small_batches(docs.sparkSession):
        profiles = _build_profiles(texts, config)
        documents = profiles.groupBy("document", "owner", "check", "n_shingles").agg(
            F.min("node").alias("node")
        )
        documents = materialize(documents, "documents")
        nodes = documents.groupBy("owner", "check", "n_shingles").agg(
            F.min("node").alias("node"),
            F.min("document").alias("first"),
            F.min("document.doc_id").alias("component_id"),
            F.count("*").alias("copies"),
        )
        nodes = materialize(nodes, "nodes")

        sets = _build_shingle_sets(
            texts, _filter_candidate_nodes(profiles, nodes, config), config
        )
        matches = similarity_join_by_region(
            _assign_initial_regions(sets, config),
            sets.drop("n_shingles"),
            config.percent,
            config.leaf_size,
            config.block_sets,
        )
        matches = materialize(matches, "links")
        matched_nodes = (
            matches.groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
            .join(
                connected_components(matches.select("node", "connected")),
                "node",
                "left",
            )
        )
        nodes = nodes.join(matched_nodes, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        nodes = materialize(nodes, "grouped-nodes")
        components = nodes.groupBy("component").agg(
            *(F.min(name).alias(name) for name in ("first", "component_id"))
        )
        nodes = nodes.drop("first", "component_id").join(
            materialize(components, "groups"), "component"
        )
        document_components = documents.join(
            nodes, ["owner", "check", "n_shingles"]
        ).select(
            "document",
            "n_shingles",
            "component_id",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            (F.col("document") == F.col("first")).alias("is_first"),
        )
        return persist_result(document_components, "near-duplicates")


def _build_profiles(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Compute each shingle set's size, digest (``owner`` and ``check``), smallest hashes and unique ``node`` id."""

    def compute_profiles(rows: Iterator) -> Iterator[tuple]:
        for document, text in rows:
            shingles = shingle_set(text, config.words)
            if size := len(shingles):
                max_missing = size * (100 - config.percent) // 100
                digest = memoryview(xxh3_128_digest(shingles)).cast("q")
                yield document, *digest, size, shingles[: 2 * max_missing + 1].tobytes()

    profiles = map_rows(texts, compute_profiles, _PROFILE_SCHEMA).withColumn(
        "node", F.monotonically_increasing_id()
    )
    return materialize(profiles, "profiles")


def _filter_candidate_nodes(
    profiles: DataFrame, nodes: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return the nodes whose prefix (smallest hashes) overlaps other prefixes enough to allow a match.

    If a match can be missing ``m`` of a set's shingles, the set's ``2m + 1`` smallest hashes include the
    ``m + 1`` smallest of the intersection, or the whole intersection. This holds for both sets, so their
    prefix overlap is at least the bound for the smallest possible matching set.
    """
    n_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    shared_keys = find_shared_keys(
        profiles.select("owner", "keys"), n_shingles * (100 - config.percent) // 50
    )
    min_match_size = config.least_overlap(F.col("n_shingles"))
    min_overlap = config.least_overlap(min_match_size)
    nodes_with_counts = nodes.join(shared_keys.groupBy("owner").count(), "owner")
    candidates = nodes_with_counts.filter(
        F.col("count") >= F.least(min_overlap, min_match_size - min_overlap + 1)
    )
    return materialize(
        candidates.select("node", "copies", F.col("first").alias("document")),
        "possible-partners",
    )


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    def compute_shingles(rows: Iterator) -> Iterator[tuple]:
        for node, copies, text in rows:
            shingles = shingle_set(text, config.words)
            yield node, copies, len(shingles), shingles.tobytes()

    # Use a hash join to avoid sorting all texts, since the join drops most of them.
    candidates = texts.join(nodes.hint("shuffle_hash"), "document").dropDuplicates(
        ["document"]
    )
    candidates = candidates.select("node", "copies", "text")
    return materialize(
        map_rows(
            candidates,
            compute_shingles,
            "node long, copies long, n_shingles long, shingles binary",
        ),
        "sets",
    )


def _assign_initial_regions(sets: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return the nodes connected to another node by rare shingles, each with its region as ``group``.

    Shingles are ordered by the number of nodes containing them, then by the smallest such node id.
    Shingles that tie on both form one *class*. From the rarest class that two matching sets share
    onwards, each set's suffix is at least as long as its minimum overlap.
    """

    def explode_shingles(batches: Iterator) -> Iterator:
        for chunk in chunk_rows(iter_rows(batches), 1 << 22):
            nodes = np.repeat(
                [row.node for row in chunk], [row.n_shingles for row in chunk]
            )
            shingles = np.frombuffer(b"".join(row.shingles for row in chunk), np.int64)
            yield pa.record_batch({"node": nodes, "shingle": shingles})

    postings = sets.mapInArrow(explode_shingles, "node long, shingle long")
    class_keys = ["holders", "lowest"]
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("lowest")
    )
    shared_postings = postings.join(
        materialize(shingle_stats.filter("holders > 1"), "shared-shingles"), "shingle"
    )
    suffix_window = Window.partitionBy("node").orderBy(*map(F.desc, class_keys))
    sizes = sets.select("node", "n_shingles")
    prefixes = (
        shared_postings.groupBy("node", *class_keys)
        .count()
        .withColumn("to_come", F.sum("count").over(suffix_window))
        .join(sizes, "node")
        .filter(F.col("to_come") >= config.least_overlap(F.col("n_shingles")))
    )
    prefixes = materialize(prefixes.select("node", *class_keys), "rarest-kinds")
    anchors = materialize(
        prefixes.groupBy(*class_keys).agg(F.min("node").alias("anchor")), "anchors"
    )
    regions = connected_components(
        prefixes.join(anchors, class_keys).select("node", "anchor")
    ).toDF("node", "group")
    return regions.union(regions.select("group", "group").distinct()).join(
        sizes, "node"
    )
