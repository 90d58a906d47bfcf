"""Positional inverted index segments and phrase search."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsieve.llm.arrays import (
    split_by_weight,
    lengths_to_offsets,
    pack_column,
    concat_ranges,
    run_starts,
    unpack_column,
)
from cardsieve.llm.words import ALPHANUMERIC, Words

# Word positions are numbered consecutively across a segment's documents. `terms` concatenates the
# distinct words, and `positions` concatenates their sorted posting lists. Term lengths, list
# lengths and positions are little-endian unsigned 32-bit integers.
SEGMENT_COLUMNS = """doc_ids array<bigint>, n_words array<bigint>,
    terms binary, term_lengths binary, list_lengths binary, positions binary"""

_NUMBER = np.dtype("<u4")
_POSITION_BITS = 32
_NOWHERE = 1 << 31
_WINDOWS_AT_ONCE = 1 << 16
_CANDIDATES_AT_ONCE = 1 << 19


def invert(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build the index segment for a batch of documents and return it as a single row."""
    words = Words.of(batch["text"], ALPHANUMERIC)
    encoded = words.spellings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    postings = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids)))
    term_bytes, term_offsets = unpack_column(encoded.dictionary)
    numeric_columns = {
        "term_lengths": np.diff(term_offsets),
        "list_lengths": np.bincount(term_ids),
        "positions": postings,
    }
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "n_words": pa.ListArray.from_arrays([0, len(batch)], words.counts),
            "terms": [term_bytes.tobytes()],
        }
        | {
            name: [values.astype(_NUMBER).tobytes()]
            for name, values in numeric_columns.items()
        }
    )


@dataclass(frozen=True)
class Phrases:
    """Query windows for phrase search. Each is a slice of `words` (indices into `vocabulary`)."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    item: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, window: int) -> Self:
        """Build sliding windows of `window` words per text. A shorter text yields one window."""
        words = Words.of(texts, ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        n_windows = np.maximum(words.counts - window + 1, words.counts > 0)
        item = np.repeat(np.arange(len(texts)), n_windows)
        start = concat_ranges(words.offsets[:-1], n_windows)
        length = np.minimum(words.counts, window)[item]
        return cls(
            item_ids,
            encoded.dictionary,
            encoded.indices.to_numpy(),
            item,
            start,
            length,
        )


class IndexSegment:
    """A searchable index segment, deserialized from a row produced by `invert`."""

    def __init__(self, row: pa.RecordBatch):
        term_lengths, list_lengths, positions = (
            unpack_column(row[name], _NUMBER)[0].astype(np.int64)
            for name in ("term_lengths", "list_lengths", "positions")
        )
        self._terms = pack_column(
            unpack_column(row["terms"])[0], lengths_to_offsets(term_lengths)
        )
        self._list_lengths = list_lengths
        self._list_offsets = lengths_to_offsets(list_lengths)
        self._doc_offsets = lengths_to_offsets(row["n_words"].flatten().to_numpy())
        self._positions = positions
        term_ids = np.repeat(np.arange(len(list_lengths)), list_lengths)
        self._postings = np.append(
            term_ids << _POSITION_BITS | positions, np.iinfo(np.int64).max
        )

    def search(self, phrases: Phrases, slop: int) -> Iterator[dict[str, np.ndarray]]:
        """Yield batches of matches: `item`, document index `slot`, word range [`start`, `end`)."""
        vocab_indices = pc.index_in(self._terms, value_set=phrases.vocabulary)
        vocab_to_term = np.full(len(phrases.vocabulary), -1)
        vocab_to_term[vocab_indices.drop_null().to_numpy()] = np.flatnonzero(
            vocab_indices.is_valid()
        )
        query_terms = vocab_to_term[phrases.words]
        cumulative_missing = lengths_to_offsets(query_terms < 0)
        ends = phrases.start + phrases.length
        candidate_windows = np.flatnonzero(
            cumulative_missing[phrases.start] == cumulative_missing[ends]
        )

        # Windows are sorted by item, so later batches can only extend the last item's matches.
        pending = np.empty((3, 0), np.int64)
        for batch_start in range(0, len(candidate_windows), _WINDOWS_AT_ONCE):
            windows = candidate_windows[batch_start : batch_start + _WINDOWS_AT_ONCE]
            # Pad short windows by repeating the last word at the same offset.
            offsets = np.minimum(
                np.arange(phrases.length.max()), phrases.length[windows, None] - 1
            )
            terms = query_terms[phrases.start[windows, None] + offsets]
            n_candidates = self._list_lengths[terms].min(axis=1) * (slop + 1)
            for chunk in split_by_weight(n_candidates, _CANDIDATES_AT_ONCE):
                window, start = self._intersect(terms[chunk], offsets[chunk], slop)
                window, start, end = self._confirm(
                    terms[chunk], offsets[chunk], window, start, slop
                )
                items = phrases.item[windows[chunk]]
                matches = _merge_overlaps(
                    np.hstack([pending, [items[window], start, end]])
                )
                is_final = matches[0] < items[-1]
                yield self._by_document(*matches[:, is_final])
                pending = matches[:, ~is_final]
        yield self._by_document(*pending)

    def _intersect(
        self, terms: np.ndarray, offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate starts by intersecting offset-adjusted posting lists, rarest first."""
        rarest_first = np.argsort(self._list_lengths[terms], axis=1)
        terms, offsets = (
            np.take_along_axis(x, rarest_first, axis=1).T for x in (terms, offsets)
        )
        n_postings = self._list_lengths[terms[0]]
        positions = self._positions[
            concat_ranges(self._list_offsets[terms[0]], n_postings)
        ]
        window = np.repeat(np.arange(len(n_postings)), n_postings * (slop + 1))
        start = (positions[:, None] - np.arange(slop + 1)).ravel() - offsets[0, window]
        window = window[start >= 0]
        start = start[start >= 0]
        for term_ids, offset in zip(terms[1:], offsets[1:]):
            expected_position = start + offset[window]
            within_slop = (
                self._next(term_ids[window], expected_position)
                <= expected_position + slop
            )
            window = window[within_slop]
            start = start[within_slop]
        return window, start

    def _confirm(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        window: np.ndarray,
        start: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep candidates whose terms occur in order within one document, and add end positions."""
        last_position = self._next(terms[window, 0], start)
        is_match = last_position == start
        for i in range(1, terms.shape[1]):
            step = offsets[window, i] - offsets[window, i - 1]
            last_position = self._next(terms[window, i], last_position + step)
        doc_end = self._doc_offsets[np.searchsorted(self._doc_offsets, start, "right")]
        is_match &= (last_position <= start + offsets[window, -1] + slop) & (
            last_position < doc_end
        )
        return window[is_match], start[is_match], last_position[is_match] + 1

    def _next(self, term_ids: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after `position`, or `_NOWHERE` if none."""
        key_prefix = term_ids << _POSITION_BITS
        next_posting = self._postings[
            np.searchsorted(self._postings, key_prefix + position)
        ]
        return np.minimum(next_posting - key_prefix, _NOWHERE)

    def _by_document(
        self, item: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> dict:
        doc_index = np.searchsorted(self._doc_offsets, start, "right") - 1
        doc_start = self._doc_offsets[doc_index]
        return {
            "item": item,
            "slot": doc_index,
            "start": start - doc_start,
            "end": end - doc_start,
        }


def _merge_overlaps(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping matches per item. The rows of `matches` are items, starts and ends."""
    item, start, end = matches[:, np.lexsort(matches[::-1])]
    key_prefix = item << _POSITION_BITS
    prev_max_end = np.maximum.accumulate(np.append(-1, key_prefix + end))[:-1]
    group_starts = run_starts(np.cumsum(key_prefix + start >= prev_max_end))
    return np.stack(
        [
            item[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )
