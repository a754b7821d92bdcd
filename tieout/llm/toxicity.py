"""Toxicity scores from a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector. A text's log-odds combine its terms' weights with
the pairwise dot products of their vectors. This captures interactions that a linear model cannot,
such as an insult and the mention of a group that are harmless alone but toxic together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tieout.llm.batches import map_rows, values_of
from tieout.llm.documents import with_struct_fields

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTHS = (3, 5, 7)
# Critical value of the G-test for independence between a term and the label at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.8
_BATCH_SIZE = 256
_TRAINING_STEPS = 1200
_LEARNING_RATE = 0.5
_FACTOR_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1.0
# Equal to the largest gradient from one example, so it takes several examples to move a weight.
_L1_PENALTY = 1.0
_CAUTION = 2.0
_FACTOR_DECAY = 2.0
_PREDICTION_TYPE = pa.struct({"score": pa.float64(), "predicted": pa.int32()})


def hash_terms(text: str | None) -> np.ndarray:
    """Return the sorted 32-bit hashes of a text's distinct lowercased words and their stems."""
    words = set(_WORD_PATTERN.findall((text or "").lower()))
    stems = {
        f"{word[:length]}-"
        for length in _STEM_LENGTHS
        for word in words
        if len(word) > length
    }
    return np.sort(
        np.fromiter(map(xxh3_64_intdigest, words | stems), np.uint64).astype(np.int32)
    )


def _lookup_term_indices(vocabulary: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the terms' indices in a sorted vocabulary, skipping out-of-vocabulary terms."""
    indices = vocabulary.searchsorted(terms)
    in_bounds = indices < len(vocabulary)
    return indices[in_bounds][vocabulary[indices[in_bounds]] == terms[in_bounds]]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Factorization machine with a weight and a ``factors`` row per hashed term in the sorted ``vocabulary``."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: str | None) -> float:
        terms = _lookup_term_indices(self.vocabulary, hash_terms(text))
        vectors = self.factors[terms]
        # The number of pairs grows quadratically, so normalize their sum by the term count.
        interactions = (np.sum(vectors.sum(axis=0) ** 2) - np.sum(vectors**2)) / (
            2 * max(len(terms), 1)
        )
        return float(_sigmoid(self.bias + self.weights[terms].sum() + interactions))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 30_000,
    factors: int = 8,
) -> ToxicityModel:
    """Train a toxicity model on documents joined by ``doc_id`` to the ``toxic`` column of ``labels``.

    Every term in the training texts gets a weight and a latent vector, with no minimum frequency.

    Null labels and labels with a null or unknown id are ignored. An id with conflicting labels is
    treated as toxic, and only one text is used per id. Without labels, the model scores every text 0.

    Args:
        sample_size: Maximum number of labelled documents, sampled by a hash of their ids. This
            bounds the broadcast size and the optimizer's memory use.
        factors: Dimension of the latent vectors. Use 0 for a linear model.
    """
    sampled_labels = (
        labels.select(
            "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
        )
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
    )

    def hash_texts(rows: Iterator) -> Iterator[tuple]:
        return ((row.doc_id, row.toxic, hash_terms(row.text).tobytes()) for row in rows)

    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    hashed_docs = map_rows(
        labelled_docs, hash_texts, "doc_id long, toxic int, terms binary"
    )
    examples = sorted(
        hashed_docs.groupBy("doc_id", "toxic")
        .agg(F.min("terms").alias("terms"))
        .toLocalIterator()
    )
    if not examples:
        return ToxicityModel(
            np.zeros(0, np.int32), -np.inf, np.zeros(0), np.zeros((0, factors))
        )
    doc_terms = [np.frombuffer(row.terms, np.int32) for row in examples]
    vocabulary, doc_freqs = np.unique(np.concatenate(doc_terms), return_counts=True)
    doc_terms = [vocabulary.searchsorted(terms).astype(np.int32) for terms in doc_terms]
    return _train(
        vocabulary,
        doc_freqs,
        doc_terms,
        np.array([row.toxic for row in examples]),
        factors,
    )


def _log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    return sum(
        count * np.log(np.maximum(count, 1) / np.maximum(trials, 1))
        for count in (successes, trials - successes)
    )


def _compute_prior_weights(
    doc_freqs: np.ndarray,
    doc_terms: Sequence[np.ndarray],
    labels: np.ndarray,
    bias: float,
) -> np.ndarray:
    """Derive each term's prior weight from the Wilson lower bound of its toxic rate, or 0 if not significant.

    Insults tend to co-occur. With zero initialization the weight would be split among them, and a
    single insult would not be enough to flag a text.
    """
    positives = np.zeros_like(doc_freqs)
    for i in np.flatnonzero(labels):
        positives[doc_terms[i]] += 1
    alt_loglik = _log_likelihood(positives, doc_freqs) + _log_likelihood(
        labels.sum() - positives, len(doc_terms) - doc_freqs
    )
    significant = (doc_freqs > 1) & (
        2 * (alt_loglik - _log_likelihood(labels.sum(), len(doc_terms)))
        > _SIGNIFICANCE_THRESHOLD
    )
    margin = _CAUTION * np.sqrt(
        positives * (doc_freqs - positives) / doc_freqs + _CAUTION**2 / 4
    )
    toxic_rate = np.maximum(
        (positives + _CAUTION**2 / 2 - margin) / (doc_freqs + _CAUTION**2),
        _sigmoid(bias),
    )
    return np.where(significant, np.log(toxic_rate / (1 - toxic_rate)) - bias, 0)


def _train(
    vocabulary: np.ndarray,
    doc_freqs: np.ndarray,
    doc_terms: Sequence[np.ndarray],
    labels: np.ndarray,
    rank: int,
) -> ToxicityModel:
    """Minimize log loss with AdaGrad, regularizing factors toward 0 and weights toward their priors.

    Each step updates only the terms in its batch. A term's penalties are split evenly across its documents.
    """
    rng = np.random.default_rng(0)
    vocab_size = len(vocabulary)
    bias = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    priors = _compute_prior_weights(doc_freqs, doc_terms, labels, bias)
    weights = priors.copy()
    factors = 0.1 * rng.standard_normal((vocab_size, rank), np.float32)
    bias_accum = 1e-6
    weight_accum = np.full(vocab_size, 1e-6)
    factor_accum = np.full(vocab_size, 1e-6)

    def update_step_sizes(
        accum: np.ndarray, terms: np.ndarray, squared_grads: np.ndarray, rate: float
    ) -> np.ndarray:
        accum[terms] = updated = accum[terms] + squared_grads
        return rate / np.sqrt(updated)

    for _ in range(_TRAINING_STEPS):
        doc_indices = rng.choice(
            len(doc_terms), min(_BATCH_SIZE, len(doc_terms)), replace=False
        )
        batch = _SparseBatch([doc_terms[i] for i in doc_indices], vocab_size)
        terms, scale = batch.terms, 1 / np.maximum(batch.counts, 1)
        batch_weights, batch_priors, vectors = (
            weights[terms],
            priors[terms],
            factors.take(terms, axis=0).T.copy(),
        )
        sums = np.array([batch.by_text(factor) for factor in vectors]).reshape(
            rank, len(doc_indices)
        )
        interactions = (
            scale
            * (np.sum(sums**2, axis=0) - batch.by_text(np.sum(vectors**2, axis=0)))
            / 2
        )
        errors = (
            _sigmoid(bias + batch.by_text(batch_weights) + interactions)
            - labels[doc_indices]
        ) / len(doc_indices)
        reg_scale = np.bincount(batch.places) / doc_freqs[terms] / len(doc_indices)

        bias_accum += errors.sum() ** 2
        bias -= _LEARNING_RATE * errors.sum() / np.sqrt(bias_accum)
        weight_grads = batch.by_term(errors)
        steps = update_step_sizes(weight_accum, terms, weight_grads**2, _LEARNING_RATE)
        delta = batch_weights - steps * weight_grads - batch_priors
        shrinkage = steps * reg_scale * _L1_PENALTY
        weights[terms] = batch_priors + (delta - delta.clip(-shrinkage, shrinkage)) / (
            1 + steps * reg_scale * _WEIGHT_DECAY
        )
        factor_grads = vectors * (
            reg_scale * _FACTOR_DECAY - batch.by_term(errors * scale)
        ).astype(np.float32)
        for factor_grad, factor_sums in zip(factor_grads, sums):
            factor_grad += batch.by_term(errors * scale * factor_sums)
        steps = update_step_sizes(
            factor_accum,
            terms,
            np.sum(factor_grads**2, axis=0) / max(rank, 1),
            _FACTOR_LEARNING_RATE,
        )
        # Round so that decaying factors do not become subnormal floats, which are slow.
        factors[terms] = (vectors - steps.astype(np.float32) * factor_grads).round(12).T
    return ToxicityModel(vocabulary, float(bias), weights, factors)


class _SparseBatch:
    """Sparse document-term matrix over the distinct ``terms`` in a mini-batch."""

    def __init__(self, doc_terms: Sequence[np.ndarray], size: int):
        flat_terms = np.concatenate(doc_terms, dtype=np.intp)
        term_to_col = np.empty(size, np.intp)
        present = np.zeros(size, bool)
        present[flat_terms] = True
        self.terms = np.flatnonzero(present)
        self.counts = np.array(list(map(len, doc_terms)))
        term_to_col[self.terms] = np.arange(len(self.terms))
        self.places = term_to_col[flat_terms]

    def by_text(self, term_values: np.ndarray) -> np.ndarray:
        """Sum ``term_values`` over the terms in each text."""
        sums = np.zeros(len(self.counts))
        non_empty = self.counts > 0
        sums[non_empty] = np.add.reduceat(
            term_values.take(self.places),
            (np.cumsum(self.counts) - self.counts)[non_empty],
        )
        return sums

    def by_term(self, text_values: np.ndarray) -> np.ndarray:
        """Sum ``text_values`` over the texts containing each term."""
        return np.bincount(self.places, np.repeat(text_values, self.counts))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Scores depend only on the full text, so duplicate rows get the same result. Each term counts once
    regardless of frequency, and its weight is not normalized by text length. Null or empty text scores
    like text with no known terms. Existing output columns are replaced, and empty input gives empty output.
    """

    def predict(texts: pa.Array) -> pa.Array:
        scores = map(model.score, values_of(texts))
        return pa.array(
            [(score, int(score >= threshold)) for score in scores], _PREDICTION_TYPE
        )

    return with_struct_fields(
        docs, F.arrow_udf(predict, "score double, predicted int")("text")
    )
