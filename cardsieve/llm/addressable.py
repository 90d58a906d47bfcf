"""Directly addressable codes (DACs): a variable-length integer encoding with random access.

From Brisaboa, Ladra and Navarro, "DACs: Bringing direct access to variable-length codes" (2013).
The first level stores the low-order bits of every value. A continuation bitmap flags the values
that have more bits, and the next level stores the next chunk of only those values. A value's index
in the next level is its rank (the number of set bits before its own), which is computed from a rank
directory and a popcount over at most one bitmap block.

The encoded format is a sequence of little-endian unsigned 64-bit words:

    the number of levels
    for each level: its chunk width, its number of chunks
    for each level: the chunks, bit-packed LSB first, and one padding word
                    the bitmap, padded to 512-bit blocks           (omitted on the last level)
                    the number of set bits before each block       (omitted on the last level)
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from cardsieve.llm.arrays import lengths_to_offsets

WORD = np.dtype("<u8")

_WORD_BITS = 64
_BLOCK_WORDS = 8
_BLOCK_BITS = _BLOCK_WORDS * _WORD_BITS
_BITS_PER_FLAG = 1 + _WORD_BITS / _BLOCK_BITS
_ONE = np.uint64(1)


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize encoded size, by dynamic programming from the top bit."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {}
    for low in reversed(range(n_bits)):
        n_chunks = np.count_nonzero(values >= 1 << low) if low else len(values)
        choices = [(n_chunks * (n_bits - low), [n_bits - low])]
        for high, (size, widths) in best.items():
            choices.append(
                (n_chunks * (high - low + _BITS_PER_FLAG) + size, [high - low, *widths])
            )
        best[low] = min(choices)
    return best[0][1]


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned integers of up to 32 bits as a DAC and return its 64-bit words."""
    widths = find_optimal_widths(values)
    header, sections = [len(widths)], []
    for depth, width in enumerate(widths, 1):
        header += [width, len(values)]
        sections.append(_pack_chunks(values & ((1 << width) - 1), width))
        if depth < len(widths):
            has_next = values >= 1 << width
            padded = np.pad(has_next, (0, -len(values) % _BLOCK_BITS))
            bitmap = np.packbits(padded, bitorder="little").view(WORD)
            popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_WORDS).sum(axis=1)
            sections += [bitmap, lengths_to_offsets(popcounts)[:-1].astype(WORD)]
            values = values.compress(has_next) >> width
    return np.concatenate([np.array(header, WORD), *sections])


@dataclass(frozen=True)
class _Level:
    width: int
    n_chunks: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(
            8 * len(self.chunks) - 7, WORD, self.chunks, strides=(1,)
        )
        byte, bit = np.divmod(indices * self.width, 8)
        chunks = (unaligned_words[byte] >> bit.astype(WORD)) & ((1 << self.width) - 1)
        return chunks.astype(np.uint32)

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        word, bit = np.divmod(indices, _WORD_BITS)
        return ((self.bitmap[word] >> bit.astype(WORD)) & _ONE).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits in the bitmap before each index."""
        word, bit = np.divmod(indices, _WORD_BITS)
        block, words_before = np.divmod(word, _BLOCK_WORDS)
        counts = np.bitwise_count(self.bitmap.reshape(-1, _BLOCK_WORDS)[block])
        in_block = counts.sum(
            axis=1, where=np.arange(_BLOCK_WORDS) < words_before[:, None]
        )
        in_word = np.bitwise_count(
            self.bitmap[word] & ((_ONE << bit.astype(WORD)) - _ONE)
        )
        return (self.directory[block] + in_block + in_word).astype(np.int64)


@dataclass(frozen=True)
class DirectlyAddressableCode:
    """A zero-copy view over DAC-encoded words, which may be backed by a memory-mapped file."""

    levels: list[_Level]

    @classmethod
    def over(cls, words: np.ndarray) -> Self:
        n_levels = int(words[0])
        header, rest = np.split(words[1:], [2 * n_levels])
        levels = []
        for depth, (width, n_chunks) in enumerate(header.reshape(-1, 2).tolist(), 1):
            n_blocks = -(-n_chunks // _BLOCK_BITS) if depth < n_levels else 0
            sizes = [
                -(-n_chunks // _WORD_BITS) * width + 1,
                n_blocks * _BLOCK_WORDS,
                n_blocks,
            ]
            *sections, rest = np.split(rest, np.cumsum(sizes))
            levels.append(_Level(width, n_chunks, *sections))
        return cls(levels)

    def __len__(self) -> int:
        return self.levels[0].n_chunks

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices`. Each costs a few reads per level, at any position."""
        indices = np.asarray(indices, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError(f"The code holds {len(self)} values.")
        values = self.levels[0].chunks_at(indices)
        pending, shift = np.arange(len(indices)), 0
        for prev_level, level in zip(self.levels, self.levels[1:]):
            has_next = prev_level.goes_on(indices)
            pending = pending[has_next]
            indices = prev_level.rank(indices[has_next])
            shift += prev_level.width
            values[pending] |= level.chunks_at(indices) << shift
        return values

    def decode(self) -> np.ndarray:
        """Decode all values in order. Needs no rank queries, so is several times faster than `take`."""
        *upper_levels, last_level = self.levels
        values = _unpack_chunks(last_level)
        for level in reversed(upper_levels):
            has_next = np.unpackbits(level.bitmap.view(np.uint8), bitorder="little")
            chunks = _unpack_chunks(level)
            chunks[np.flatnonzero(has_next.view(bool))] |= values << level.width
            values = chunks
        return values


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks. Each group of 64 fills `width` words, so all groups share the same shifts."""
    lanes = (
        np.pad(chunks, (0, -len(chunks) % _WORD_BITS)).reshape(-1, _WORD_BITS).T.copy()
    )
    words = np.zeros((width, lanes.shape[1]), WORD)
    for lane, lane_chunks in enumerate(lanes):
        word, bit = divmod(lane * width, _WORD_BITS)
        lane_words = lane_chunks.astype(WORD)
        words[word] |= lane_words << bit
        if bit + width > _WORD_BITS:
            words[word + 1] |= lane_words >> (_WORD_BITS - bit)
    return np.append(words.T, np.zeros(1, WORD))


def _unpack_chunks(level: _Level) -> np.ndarray:
    words = level.chunks[:-1].reshape(-1, level.width).T.copy()
    lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
    for lane in range(_WORD_BITS):
        word, bit = divmod(lane * level.width, _WORD_BITS)
        lane_words = words[word] >> bit
        if bit + level.width > _WORD_BITS:
            lane_words |= words[word + 1] << (_WORD_BITS - bit)
        lanes[lane] = lane_words & ((1 << level.width) - 1)
    return lanes.T.ravel()[: level.n_chunks]
