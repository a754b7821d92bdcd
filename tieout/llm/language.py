"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1- to 3-grams.
Spherical k-means fits a few centroids per language, so different writing styles need not share one
mean. A text is assigned the language of the centroid with the highest cosine similarity, and is
rejected if that similarity is too low.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.batches import map_rows, values_of
from tieout.llm.documents import with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = np.uint32(ord(" "))
_KMEANS_PASSES = 8
# Texts are bucketed by log2 of their letter count, and a rejection threshold is learned per bucket.
_LENGTH_BUCKETS = np.arange(32)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def _count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a text's hashed n-gram features, their counts, and its letter count.

    The text is lowercased, and each run of non-letter characters is collapsed to a single space.
    """
    code_points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = np.concatenate(([True], is_letter[1:] | is_letter[:-1]))
    code_points = np.where(is_letter, code_points, _SPACE)[keep_mask]
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        prefix_hashes = ngram_hashes[-1][:-1]
        ngram_hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[length:])
            * _HASH_MULTIPLIER
        )
    features, counts = np.unique(
        np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS), return_counts=True
    )
    return features, counts, int(np.count_nonzero(is_letter))


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[features]
    return (weights / np.linalg.norm(weights)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """A matrix with one centroid per column, plus each centroid's language and ``typical`` cosine similarities.

    Short texts have low similarity to every centroid, so ``typical`` holds a median per length bucket.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    typical: np.ndarray

    def predict(
        self, text: str | None, min_similarity_ratio: float
    ) -> tuple[str, float, bool]:
        features, counts, n_letters = _count_ngrams(text)
        if not n_letters or not self.languages:
            return UNDETERMINED, 0.0, not n_letters
        similarities = _normalized_tfidf(
            features, counts, self.idf
        ) @ self.centroids.take(features, axis=0)
        nearest = int(similarities.argmax())
        similarity = min(float(similarities[nearest]), 1.0)
        median_similarity = np.interp(
            np.log2(n_letters), _LENGTH_BUCKETS, self.typical[nearest]
        )
        return (
            self.languages[nearest],
            similarity,
            bool(similarity < min_similarity_ratio * median_similarity),
        )


def fit_language_model(
    labelled: DataFrame, max_centroids: int = 4, sample_size: int = 2000
) -> LanguageModel:
    """Fit a model on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. Each language is clustered separately within
    a single task. To bound the model size, more than ``MAX_LANGUAGES`` languages raises ``ValueError``.

    Args:
        max_centroids: Maximum number of centroids per language.
        sample_size: Maximum number of distinct texts to cluster per language. Texts are sampled by
            hash, so the model does not depend on ids, row order or partitioning.
    """
    training_df = labelled.filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text", F.pmod(F.xxhash64("text"), F.lit(2**62)).alias("draw"))
    sizes = (
        training_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not sizes:
        return LanguageModel(
            np.ones(_NUM_FEATURES), np.zeros((_NUM_FEATURES, 0)), [], np.zeros(0)
        )
    idf = _inverse_document_frequencies(training_df)

    def vectorize(rows: Iterator) -> Iterator[tuple]:
        seen = set()
        for lang, text, text_hash in rows:
            if (lang, text_hash) not in seen:
                seen.add((lang, text_hash))
                features, counts, n_letters = _count_ngrams(text)
                yield lang, text_hash, n_letters, features.tobytes(), _normalized_tfidf(
                    features, counts, idf
                ).tobytes()

    def cluster(sample: pa.Table) -> pa.Table:
        return _fit_centroids(sample.sort_by("draw"), max_centroids)

    # Pre-sample each language during the scan, with some headroom, so that no task sorts an entire language.
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, size in sizes
            for value in (lang, 1.25 * sample_size / size)
        )
    )
    sampled_df = training_df.filter(F.col("draw") / 2**62 < fractions[F.col("lang")])
    centroid_rows = (
        map_rows(
            sampled_df,
            vectorize,
            "lang string, draw long, letters long, features binary, weights binary",
        )
        .repartition("lang")
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= sample_size)
        .groupBy("lang")
        .applyInArrow(cluster, "lang string, centroid binary, typical array<double>")
        .collect()
    )
    centroid_rows.sort(key=lambda row: (row.lang, row.centroid))
    matrix = np.column_stack(
        [np.frombuffer(row.centroid, np.float32) for row in centroid_rows]
    )
    return LanguageModel(
        idf,
        matrix,
        [row.lang for row in centroid_rows],
        np.array([row.typical for row in centroid_rows]),
    )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(texts: Iterator) -> Iterator[tuple]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(_NUM_FEATURES + 1, np.int64)
        for (text,) in texts:
            doc_freqs[_count_ngrams(text)[0]] += 1
            doc_freqs[_NUM_FEATURES] += 1
        nonzero_indices = np.flatnonzero(doc_freqs)
        return zip(nonzero_indices.tolist(), doc_freqs[nonzero_indices].tolist())

    partial_counts = map_rows(
        docs.select("text"), count_doc_freqs, "feature int, holders long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    return 1 + np.log((1 + doc_freqs[_NUM_FEATURES]) / (1 + doc_freqs[:_NUM_FEATURES]))


def _fit_centroids(sample: pa.Table, max_centroids: int) -> pa.Table:
    """Run spherical k-means on one language's sample, with at most one centroid per ten texts (minimum one)."""
    row_features = [
        np.frombuffer(buffer, np.uint32) for buffer in sample["features"].to_pylist()
    ]
    row_ids = np.repeat(np.arange(len(sample)), list(map(len, row_features)))
    features = np.concatenate(row_features)
    weights = np.frombuffer(b"".join(sample["weights"].to_pylist()), np.float32)

    assignments = np.arange(len(sample)) % max(1, min(max_centroids, len(sample) // 10))
    for _ in range(_KMEANS_PASSES):
        active_clusters, labels = np.unique(assignments, return_inverse=True)
        sums = np.bincount(
            labels[row_ids] * _NUM_FEATURES + features,
            weights,
            len(active_clusters) * _NUM_FEATURES,
        )
        centroids = [
            total / np.linalg.norm(total) for total in sums.reshape(-1, _NUM_FEATURES)
        ]
        similarities = np.array(
            [
                np.bincount(row_ids, centroid[features] * weights)
                for centroid in centroids
            ]
        )
        assignments = similarities.argmax(axis=0)

    median_similarities = _median_cosines_by_length(
        sample["letters"].to_numpy(), similarities.max(axis=0)
    )
    return pa.table(
        {
            "lang": [sample["lang"][0].as_py()] * len(centroids),
            "centroid": [
                centroid.astype(np.float32).tobytes() for centroid in centroids
            ],
            "typical": [median_similarities] * len(centroids),
        }
    )


def _median_cosines_by_length(
    letter_counts: np.ndarray, similarities: np.ndarray
) -> np.ndarray:
    """Return the median similarity per length bucket, scaling with sqrt(length) below the smallest observed bucket."""
    buckets = np.round(np.log2(letter_counts))
    observed = np.unique(buckets)
    medians = np.interp(
        _LENGTH_BUCKETS,
        observed,
        [np.median(similarities[buckets == bucket]) for bucket in observed],
    )
    return medians * np.minimum(1, 2 ** ((_LENGTH_BUCKETS - observed[0]) / 2))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_similarity_ratio: float = 0.4
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity to the nearest centroid) and ``rejected``.

    A text is rejected if its score is below ``min_similarity_ratio`` times the median for that
    language and length; it is still labelled with the nearest language. A text that is null or has
    no letters is labelled ``und`` with score 0 and rejected. An empty model labels all other texts
    ``und`` too, but does not reject them. Ties go to the language that sorts first. Predictions
    depend only on the full text, so duplicate rows get the same result. Existing columns with the
    output names are overwritten. Empty input returns an empty DataFrame.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.predict(text, min_similarity_ratio) for text in values_of(texts)],
            _PREDICTION_TYPE,
        )

    return with_struct_fields(
        docs,
        F.arrow_udf(predict, "lang_pred string, score double, rejected boolean")(
            "text"
        ),
    )
