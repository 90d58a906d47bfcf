"""Tokenization with a `tokenizers` vocabulary and a per-worker cache of encoded words."""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cardsieve.llm.arrays import pack_column, unpack_column
from cardsieve.llm.words import Words

ID_TYPE = np.dtype("<u4")
END_ID = 0
MAX_VOCABULARY_BYTES = 256 << 20

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32

# Latin, Greek and Cyrillic letters. A word made of these is one pre-token in every Unicode version.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
_BYTE_SYMBOL_TABLE = {
    ord(char): ByteLevel(add_prefix_space=False).pre_tokenize_str(char)[0][0]
    for char in f" {_LETTERS}"
}

_WHITESPACE = b" \n"
_PUNCTUATION = b".,"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level BPE vocabulary in `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Pass a tokenizer file, or set TOKENIZER_DIR to the folder of one."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None
) -> Callable[[], "Encoder"]:
    """Broadcast a local vocabulary file and return a function tasks call to get its encoder."""
    path = Path(tokenizer_file or default_tokenizer_file())
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary.")
    vocabulary = spark.sparkContext.broadcast(path.read_bytes())
    return lambda: _get_worker_encoder(vocabulary.value)


@lru_cache(maxsize=1)
def _get_worker_encoder(vocabulary: bytes) -> "Encoder":
    return Encoder(Tokenizer.from_buffer(vocabulary))


class Encoder:
    """A faster equivalent of `Tokenizer.encode(text, add_special_tokens=False).ids`.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words and
    only those missing from the worker's cache are tokenized. Other tokenizer types fall back to
    encoding the full text.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer.to_str()))
        self._model = tokenizer.model
        self._memory = _WordCache()
        self.id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and text offsets, ending each text with `end_id`. Nulls count as empty."""
        data, text_offsets = unpack_column(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[_find_word_ends(data)] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_column(data, boundaries).dictionary_encode()
        encoded = self._memory.ids_of(words.dictionary, self._id_bytes).take(
            words.indices
        )
        token_ids, word_offsets = unpack_column(encoded, self.id_type)
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _id_bytes(self, word: bytes) -> bytes:
        return array(self.id_type.char, self._tokenize(word)).tobytes()

    def _tokenize(self, word: bytes) -> list[int]:
        text = word.decode(errors="replace")
        if self._by_word and _PLAIN_WORD.fullmatch(text):
            # Already a single pre-token, so skip pre-tokenization, which dominates encoding time.
            return [
                token.id
                for token in self._model.tokenize(text.translate(_BYTE_SYMBOL_TABLE))
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _WordCache:
    """A bounded, non-evicting cache of token ids for the short words a worker encounters.

    Workers are reused across jobs, so entries are stored in flat arrays, using a fifth of the
    memory of a `dict`. `_hashes` is sorted, and `_rows` maps each hash to its word and token ids.
    """

    def __init__(self):
        self._words = pa.array([b""])
        self._ids = pa.array([b""], pa.large_binary())
        self._hashes = ~np.zeros(1, np.uint64)
        self._rows = np.zeros(1, np.int32)

    def ids_of(self, words: pa.Array, encode: Callable[[bytes], bytes]) -> pa.Array:
        """Return the token ids for an array of distinct words, calling `encode` on cache misses."""
        hashes = Words.spelt(words).hashes()
        rows = self._rows[np.searchsorted(self._hashes, hashes)]
        is_miss = pc.not_equal(self._words.take(rows), words)
        new_words = words.filter(is_miss)
        new_ids = pa.array(list(map(encode, new_words.to_pylist())), self._ids.type)
        if len(self._words) < _MAX_CACHED_WORDS:
            self._remember(new_words, new_ids, hashes[np.array(is_miss)])
        return pc.replace_with_mask(self._ids.take(rows), is_miss, new_ids)

    def _remember(
        self, words: pa.Array, token_ids: pa.Array, hashes: np.ndarray
    ) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_BYTES
        )
        cacheable = cacheable[np.argsort(hashes[cacheable])]
        insert_positions = np.searchsorted(self._hashes, hashes[cacheable])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[cacheable])
        self._rows = np.insert(
            self._rows, insert_positions, len(self._words) + np.arange(len(cacheable))
        )
        self._words = pa.concat_arrays([self._words, words.take(cacheable)])
        self._ids = pa.concat_arrays([self._ids, token_ids.take(cacheable)])


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and not config["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(_requires_full_text, config["added_tokens"]))
    )


def _requires_full_text(added_token: dict) -> bool:
    needs_context = any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
    content = added_token["content"]
    return (
        needs_context
        or content.isalpha()
        or bool(set(content.encode()) & set(_WHITESPACE + _PUNCTUATION))
    )


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_WHITESPACE = _byte_mask(_WHITESPACE)
_IS_WORD_DELIMITER = _byte_mask(_WHITESPACE + _PUNCTUATION).tobytes()
_IS_ALPHANUMERIC = _byte_mask(bytes(code for code in range(128) if chr(code).isalnum()))
_IS_UNICODE_SPACE_BYTE = _byte_mask(_UNICODE_SPACE_BYTES)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Find each space or newline after a visible character, and `.` or `,` after ASCII alphanumerics."""
    positions = (
        np.flatnonzero(
            np.frombuffer(data[2:].tobytes().translate(_IS_WORD_DELIMITER), bool)
        )
        + 2
    )
    prev_bytes = data[positions - 1]
    may_be_space = (prev_bytes <= ord(" ")) | (
        (prev_bytes >= 0x80) & _IS_UNICODE_SPACE_BYTE[data[positions - 2]]
    )
    return positions[
        _IS_ALPHANUMERIC[prev_bytes] | (_IS_WHITESPACE[data[positions]] & ~may_be_space)
    ]
