"""Vectorized word splitting over the UTF-8 bytes of a batch of texts."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsieve.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    pack_column,
    concat_ranges,
    run_sums,
    unpack_column,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps separators to spaces."""
    return bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )


# Words are delimited by ASCII whitespace.
WHITESPACE_DELIMITED = _build_translation_table(string.whitespace.encode())
# Words are sequences of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """The ordered words of a text batch. Text `i` spans words `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rule: bytes) -> Self:
        """Split texts using `WHITESPACE_DELIMITED` or `ALPHANUMERIC`. Null texts yield no words."""
        padded, text_offsets = unpack_column(
            pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        )
        data = np.frombuffer(padded.tobytes().translate(rule) + b" " * 8, np.uint8)
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    @classmethod
    def spelt(cls, words: pa.Array) -> Self:
        """Wrap the values of a binary column, unmodified, as the words of a single text."""
        data, offsets = unpack_column(words)
        text_offsets = np.array([0, len(words)])
        return cls(np.pad(data, (0, 8)), offsets[:-1], np.diff(offsets), text_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the words as a binary column."""
        return pack_column(
            self.data[self.data != _SPACE], lengths_to_offsets(self.lengths)
        )

    def beginnings(self, n_bytes: int) -> np.ndarray:
        """Return the first `n_bytes` bytes (at most 8) of each word, packed into an integer."""
        return self._load(self.starts, np.minimum(self.lengths, n_bytes))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        hashes = mix64(
            self.beginnings(8) + self.lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_word_indices = np.flatnonzero(self.lengths > 8)
        n_chunks = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_chunks)
        byte_offsets = 8 * concat_ranges(1, n_chunks)
        chunks = self._load(
            self.starts[word_indices] + byte_offsets,
            np.minimum(self.lengths[word_indices] - byte_offsets, 8),
        )
        chunk_hashes = mix64(mix64(chunks) + byte_offsets.astype(np.uint64))
        hashes[long_word_indices] += run_sums(
            chunk_hashes, lengths_to_offsets(n_chunks), np.uint64
        )
        return hashes

    def _load(self, starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS[n_bytes]
