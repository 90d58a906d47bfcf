"""Shingling, b-bit MinHash signatures and near-duplicate matching within a size-bounded block of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from cardsieve.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)
from cardsieve.llm.words import WHITESPACE_DELIMITED, Words

# Signatures store the lowest 16 bits of each MinHash value (Li and König, "b-Bit minwise hashing").
SIGNATURE_DTYPE = np.dtype("<u2")

_PRODUCTS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and signature layout for near-duplicate detection.

    Two documents are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `percent`%. A signature has `n_chunks` chunks of `chunk_symbols` symbols.
    If two signatures are within Hamming distance `radius`, at least one chunk differs in at most
    `chunk_errors` symbols.

    With the defaults, the false negative rate is 1 in 50,000 at exactly 75% similarity and 1 in
    250 million at 80%. A lower `percent` requires shorter chunks or a higher `chunk_errors`.
    """

    percent: int = 75
    shingle_words: int = 5
    n_chunks: int = 32
    chunk_symbols: int = 5
    chunk_errors: int = 1

    @property
    def n_symbols(self) -> int:
        return self.n_chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        return self.n_chunks * (self.chunk_errors + 1) - 1


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes for each text in a batch; text `i` starts at `offsets[i]`."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> Self:
        """Build the shingle set of each text.

        A text with fewer than `shingle_words` words yields one shingle, or none if it has no words.
        """
        words = Words.of(texts, WHITESPACE_DELIMITED)
        padding = shingle_words - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        rolling_hashes = np.zeros(max(len(padded) - padding, 0), np.uint64)
        for shift in range(shingle_words):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        counts = np.maximum(words.counts - padding, words.counts > 0)
        shingles = mix64(
            rolling_hashes[
                concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts)
            ]
        )

        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        distinct_indices = np.flatnonzero(is_new[:-1])
        return cls(
            shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest per set; identical sets have identical digests."""
        halves = (self.shingles, mix64(self.shingles))
        return np.column_stack(
            [run_sums(half, self.offsets, np.uint64) for half in halves]
        )

    def signatures(self, n_symbols: int) -> np.ndarray:
        """Return one MinHash signature row per set, with all zeros for an empty set."""
        multipliers = (
            mix64(np.arange(1, n_symbols + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
                np.uint32
            )
            | 1
        )
        hashes32 = self.shingles.astype(np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        symbols = np.zeros((len(self.sizes), n_symbols), SIGNATURE_DTYPE)
        batch_size = 1 + _PRODUCTS_PER_BATCH // (len(hashes32) + 1)
        for start in range(0, n_symbols, batch_size):
            permuted = multipliers[start : start + batch_size, None] * hashes32
            min_hashes = np.minimum.reduceat(permuted, self.offsets[non_empty], axis=1)
            symbols[non_empty, start : start + batch_size] = min_hashes.T
        return symbols


def merge_labels(
    texts: pa.Array, labels: np.ndarray, n_left: int, similarity: SimilarityConfig
) -> np.ndarray:
    """Assign each connected component of matching texts its minimum label.

    The first `n_left` texts are compared with the rest, or with each other if there are no more
    texts. Texts that already share a label are skipped, so a group of near duplicates costs about
    one comparison per member. Candidates must have signatures within the Hamming radius, and are
    then verified by exact Jaccard similarity on the full shingle sets.
    """
    shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
    signatures = shingle_sets.signatures(similarity.n_symbols)
    sizes = shingle_sets.sizes
    encoded = pa.array(shingle_sets.shingles).dictionary_encode()
    shingle_ids = encoded.indices.to_numpy()
    in_query = np.zeros(len(encoded.dictionary), bool)
    labels = labels.copy()
    for row in range(n_left):
        first_candidate = n_left if n_left < len(labels) else row + 1
        candidates = first_candidate + np.flatnonzero(
            labels[first_candidate:] != labels[row]
        )
        distances = np.count_nonzero(signatures[candidates] != signatures[row], axis=1)
        candidates = candidates[distances <= similarity.radius]
        if not len(candidates):
            continue
        query_shingles = shingle_ids[
            shingle_sets.offsets[row] : shingle_sets.offsets[row + 1]
        ]
        in_query[query_shingles] = True
        is_shared = in_query[
            shingle_ids[
                concat_ranges(shingle_sets.offsets[candidates], sizes[candidates])
            ]
        ]
        in_query[query_shingles] = False
        n_shared = run_sums(is_shared, lengths_to_offsets(sizes[candidates]))
        is_match = 100 * n_shared >= similarity.percent * (
            len(query_shingles) + sizes[candidates] - n_shared
        )
        if is_match.any():
            labels_to_merge = np.append(labels[candidates[is_match]], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
