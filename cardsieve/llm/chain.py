"""Classifier chains of sparse logistic regression models, implemented in NumPy.

Based on Read et al., "Classifier Chains for Multi-label Classification" (2011). Each model's inputs
are a text's terms, a few style features, and the probabilities predicted by earlier models.
Training uses out-of-fold probabilities, to match what the models get for unseen texts at inference.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsieve.llm.arrays import (
    split_by_weight,
    mix64,
    run_starts,
    run_sums,
    unpack_column,
)
from cardsieve.llm.words import ALPHANUMERIC, Words

TERM = np.dtype("<u4")
N_STYLES = 5

# Terms include word prefixes as well as whole words, as a language-agnostic form of stemming.
_STEM_BYTES = (4, 5, 6, 7)
_TERMS_PER_MENTION = 200
_FULL_VALUE = 6.0
_IS_CAPITAL = bytes(chr(code) in string.ascii_uppercase for code in range(256))
_IS_SIGN = bytes(
    chr(code) in set(string.punctuation) - set(".,") for code in range(256)
)
_LONGEST_WORD_BYTES = 20
_SIEVE_BITS = 20
_TERMS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class ChainTrainingConfig:
    """Hyperparameters. Each model selects up to `max_terms` terms and fits with an L1 `penalty`."""

    max_terms: int = 2000
    penalty: float = 0.1
    steps: int = 600
    n_folds: int = 4


@dataclass(frozen=True)
class TextFeatures:
    """Hashed `terms` and `counts` in CSR layout with row `offsets`, plus `dense` features."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    dense: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
        row_bits = np.repeat(
            np.arange(len(texts), dtype=np.uint64) << np.uint64(32), words.counts
        )
        row_term_keys = [row_bits | words.hashes() >> np.uint64(32)]
        for n_bytes in _STEM_BYTES:
            stems = row_bits | mix64(words.beginnings(n_bytes)) >> np.uint64(32)
            row_term_keys.append(stems[words.lengths > n_bytes])
        pairs = np.sort(np.concatenate(row_term_keys))
        starts = run_starts(pairs)
        pairs, counts = pairs[starts], np.diff(starts, append=len(pairs)).clip(max=255)
        offsets = np.searchsorted(
            pairs >> 32, np.arange(len(texts) + 1, dtype=np.uint64)
        )
        style_features = _compute_style_features(texts, words.counts, np.diff(offsets))
        return cls(pairs.astype(TERM), counts.astype(np.uint8), offsets, style_features)

    def with_column(self, values: np.ndarray) -> Self:
        return replace(self, dense=np.column_stack([self.dense, values]))

    def terms_of(self, row_mask: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the terms of the texts selected by `row_mask`, in bounded batches."""
        sizes = np.diff(self.offsets)
        for row_slice in split_by_weight(sizes, _TERMS_AT_ONCE):
            terms = self.terms[
                self.offsets[row_slice.start] : self.offsets[row_slice.stop]
            ]
            yield terms[np.repeat(row_mask[row_slice], sizes[row_slice])]

    def occurrences(
        self, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document-term matrix for a sorted `vocabulary` as COO (rows, cols, values).

        Values are term frequencies with BM25-style saturation and length normalization, so an
        occurrence counts for less in a long text.
        """
        prefilter = np.zeros(1 << _SIEVE_BITS, bool)
        prefilter[vocabulary >> (32 - _SIEVE_BITS)] = True
        parts = np.array_split(self.terms, 1 + len(self.terms) // _TERMS_AT_ONCE)
        hits = np.flatnonzero(
            np.hstack([prefilter[part >> (32 - _SIEVE_BITS)] for part in parts])
        )
        cols = np.searchsorted(vocabulary[:-1], self.terms[hits])
        in_vocabulary = vocabulary[cols] == self.terms[hits]
        hits = hits[in_vocabulary]
        cols = cols[in_vocabulary]
        rows = np.searchsorted(self.offsets, hits, "right") - 1
        counts = self.counts[hits]
        length_norm = 2 + np.diff(self.offsets)[rows] / _TERMS_PER_MENTION
        return rows, cols, _FULL_VALUE * (counts / (counts + length_norm))


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression with non-negative term weights, so benign words cannot cancel others."""

    vocabulary: np.ndarray
    term_weights: np.ndarray
    dense_weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: TextFeatures, labels: np.ndarray, config: ChainTrainingConfig
    ) -> Self:
        """Fit on the rows labelled 0 or 1, using accelerated proximal gradient descent."""
        has_label = ~np.isnan(labels)
        n_rows = np.count_nonzero(has_label)
        n_positive = np.count_nonzero(labels == 1)
        if n_positive in (0, n_rows):
            logit = np.inf if n_positive else -np.inf
            return cls(
                np.empty(0, TERM), np.empty(0), np.zeros(features.dense.shape[1]), logit
            )

        vocabulary, l1_factors = _select_predictive_terms(
            features, labels, config.max_terms
        )
        term_matrix = features.occurrences(vocabulary)
        rows, cols, values = (array[has_label[term_matrix[0]]] for array in term_matrix)
        rows = (np.cumsum(has_label) - 1)[rows]
        dense = features.dense[has_label]
        labels = labels[has_label]
        mean = dense.mean(axis=0)
        scale = np.maximum(dense.std(axis=0), 0.05)
        dense = np.column_stack([(dense - mean) / scale, np.ones(n_rows)])

        # Each weight's step size is the inverse of a bound on the curvature along its coordinate.
        row_norms = np.bincount(rows, values, n_rows) + np.abs(dense).sum(axis=1)
        n_terms = len(vocabulary)
        term_curvature = np.bincount(cols, values * row_norms[rows], n_terms)
        step_sizes = 4 / (np.append(term_curvature, row_norms @ np.abs(dense)) + 4)
        weights = lookahead = np.zeros(n_terms + dense.shape[1])
        for step in range(config.steps):
            logits = (
                np.bincount(rows, values * lookahead[cols], n_rows)
                + dense @ lookahead[n_terms:]
            )
            errors = _logistic(logits) - labels
            term_grad = (
                np.bincount(cols, values * errors[rows], n_terms)
                + config.penalty * l1_factors
            )
            dense_grad = errors @ dense + np.append(lookahead[n_terms:-1], 0)
            updated = lookahead - step_sizes * np.append(term_grad, dense_grad)
            updated[:n_terms] = np.maximum(updated[:n_terms], 0)
            weights, lookahead = updated, updated + step / (step + 3) * (
                updated - weights
            )

        nonzero = np.flatnonzero(weights[:n_terms])
        dense_weights = weights[n_terms:-1] / scale
        intercept = weights[-1] - mean @ dense_weights
        return cls(vocabulary[nonzero], weights[nonzero], dense_weights, intercept)

    def probabilities(self, features: TextFeatures) -> np.ndarray:
        rows, cols, values = features.occurrences(self.vocabulary)
        logits = features.dense @ self.dense_weights + self.intercept
        logits += np.bincount(rows, values * self.term_weights[cols], len(logits))
        return _logistic(logits)


def fit_chain(
    features: TextFeatures,
    labels: np.ndarray,
    fold_keys: np.ndarray,
    config: ChainTrainingConfig = ChainTrainingConfig(),
) -> list[LogisticModel]:
    """Fit one model per column of `labels` (NaN is unlabelled). Equal `fold_keys` share a fold."""
    models, folds = [], fold_keys % config.n_folds
    for target in labels.T:
        models.append(LogisticModel.fit(features, target, config))
        if len(models) < labels.shape[1]:
            out_of_fold = np.zeros(len(target))
            for fold in range(config.n_folds):
                model = LogisticModel.fit(
                    features, np.where(folds == fold, np.nan, target), config
                )
                out_of_fold[folds == fold] = model.probabilities(features)[
                    folds == fold
                ]
            features = features.with_column(out_of_fold)
    return models


def predict_chain_probabilities(
    models: list[LogisticModel], features: TextFeatures
) -> np.ndarray:
    """Predict probabilities, with one row per text and one column per model."""
    for model in models:
        features = features.with_column(model.probabilities(features))
    return features.dense[:, N_STYLES:]


def _compute_style_features(
    texts: pa.Array, n_words: np.ndarray, n_terms: np.ndarray
) -> np.ndarray:
    """Compute per-text length, lexical diversity, word length, and uppercase and symbol ratios."""
    data, offsets = unpack_column(texts)
    n_bytes = np.diff(offsets) + 1
    n_words = n_words + 1
    upper_ratio, symbol_ratio = (
        run_sums(np.frombuffer(data.tobytes().translate(table), np.uint8), offsets)
        / n_bytes
        for table in (_IS_CAPITAL, _IS_SIGN)
    )
    word_bytes = np.minimum(n_bytes / n_words, _LONGEST_WORD_BYTES)
    return np.column_stack(
        [np.log(n_words), n_terms / n_words, word_bytes, upper_ratio, symbol_ratio]
    )


def _select_predictive_terms(
    features: TextFeatures, labels: np.ndarray, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top terms that at least quadruple the label's odds, and their L1 penalty factors.

    Terms are ranked by log-likelihood ratio. Those with weaker evidence get a higher penalty.
    """
    positive_terms = np.concatenate(list(features.terms_of(labels == 1)))
    positive_terms.sort()
    starts = run_starts(positive_terms)
    terms, n_pos = positive_terms[starts], np.diff(starts, append=len(positive_terms))
    terms, n_pos = terms[n_pos > 1], n_pos[n_pos > 1]
    n_neg = sum(
        np.searchsorted(negative_terms, terms, "right")
        - np.searchsorted(negative_terms, terms)
        for negative_terms in map(np.sort, features.terms_of(labels == 0))
    )
    prior = np.nanmean(labels)
    precision = n_pos / (n_pos + n_neg + 0.5)
    scores = n_pos * np.log(precision / prior) + n_neg * np.log(
        (1 - precision) / (1 - prior)
    )
    scores[precision / (1 - precision) < 4 * prior / (1 - prior)] = 0
    n_selected = min(max_terms, np.count_nonzero(scores > 0))
    selected = np.sort(np.argsort(-scores, kind="stable")[:n_selected])
    return terms[selected], 1 + (10 / scores[selected]) ** 2


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
