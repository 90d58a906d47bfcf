"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are interleaved, so each cell is a bitmask of languages, and the AND of an n-gram's
cells gives all languages that may contain it. The predicted language is the one with the most hits
across the text's n-grams, after correcting for each filter's false positive rate.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    shiftright,
)

from cardsieve.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    run_starts,
    run_sums,
    slice_text_batches,
    unpack_column,
)
from cardsieve.llm.documents import select_id_and_text
from cardsieve.llm.tasks import map_batches, map_texts
from cardsieve.runtime import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_SPACE = ord(" ")
_SLICE_BYTES = 1 << 17
_GRAMS_PER_COUNT = 1 << 23
_CELLS_PER_GRAM = 16
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class ProfileConfig:
    """Settings for building the per-language Bloom filters.

    An n-gram with a length in `orders` is characteristic of a language if its relative frequency
    there is at least `min_share` times its highest in any language. This excludes the foreign
    quotations and boilerplate found in any large corpus. `max_filter_bits` caps the total size of
    the filters; fuller filters only produce more false positives, which the scores correct for.
    """

    orders: tuple[int, ...] = (2, 4)
    min_share: float = 0.25
    max_filter_bits: int = 1 << 28


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `cells[s, c]` is cell `c`'s bitmask for languages `8 s` to `8 s + 7`."""

    languages: list[str]
    orders: tuple[int, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def fit(
        cls, training_df: DataFrame, config: ProfileConfig = ProfileConfig()
    ) -> Self:
        """Train on the full `text` of every row with a non-null `lang`."""
        training_df = training_df.select(
            *(col(name).cast("string") for name in ("lang", "text"))
        )
        training_df = training_df.filter("lang IS NOT NULL")
        language_counts = (
            training_df.groupBy("lang").count().orderBy(desc("count"), "lang")
        )
        languages = [row["lang"] for row in language_counts.take(MAX_LANGUAGES + 1)]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
        if not languages:
            return cls([], config.orders, np.zeros((0, 8), np.uint8), np.zeros(0))

        with scratch_scope(training_df.sparkSession):
            ngram_counts = materialize(
                _count_ngrams(training_df, languages, config.orders)
            )
            cells = _build_bloom_filters(ngram_counts, len(languages), config)
        n_set_bits = np.concatenate(
            [np.bincount(row, minlength=256) @ _BITS_OF_BYTE for row in cells]
        )
        # A false positive occurs when both cells of an absent n-gram happen to be set.
        false_positive_rates = (n_set_bits[: len(languages)] / cells.shape[1]) ** 2
        return cls(languages, config.orders, cells, false_positive_rates)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Classify each row's full text and return `doc_id`, `lang_pred` and `score`.

        The score estimates the fraction of the text's n-grams that are characteristic of the
        predicted language. Ties go to the language with more training rows. A null text or one
        without letters gets `und` and 0, as does every text if the model has no languages. Rows are
        scored independently, without deduplication, and other columns are ignored.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "doc_id bigint, lang_pred string, score double"
        texts = select_id_and_text(docs)
        return map_texts(
            texts, lambda batch: model.value._decide(batch), schema, _SLICE_BYTES
        )

    def _decide(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        code_points, offsets = _normalize_texts(batch["text"])
        row_base = np.repeat(np.arange(len(batch)) << 8, np.diff(offsets))
        mask_counts = np.zeros((len(self.cells), len(batch) << 8), np.int64)
        for hashes in _hash_ngrams(code_points, offsets, self.orders):
            first_idx, second_idx = _cell_indices(hashes, self.cells.shape[1])
            for counts, cells in zip(mask_counts, self.cells):
                counts += np.bincount(
                    row_base | (cells[first_idx] & cells[second_idx]),
                    minlength=len(counts),
                )
        popcounts = mask_counts.reshape(-1, len(batch), 256) @ _BITS_OF_BYTE
        popcounts = popcounts.transpose(1, 0, 2).reshape(len(batch), -1)[
            :, : len(self.languages)
        ]

        hit_rates = popcounts / (np.diff(offsets)[:, None] * len(self.orders))
        fp_rates = self.false_positive_rates
        scores = (hit_rates - fp_rates) / np.maximum(1 - fp_rates, np.finfo(float).eps)
        has_letter = run_sums(code_points != _SPACE, offsets) > 0
        scores = np.column_stack([scores, np.where(has_letter, -np.inf, np.inf)])
        best_idx = scores.argmax(axis=1)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_idx),
                "score": np.where(
                    best_idx < len(self.languages), scores.max(axis=1).clip(0, 1), 0
                ),
            }
        )


@cache
def _case_folding_table() -> np.ndarray:
    """Return a code point lookup table that lowercases letters and maps non-letters to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = "".join(
        [char.lower()[0] if char.isalpha() else " " for char in characters]
    )
    return np.frombuffer(folded.encode("utf-32-le"), "<u4").astype(np.uint64)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points with one space after each word, and the text offsets."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    utf32 = unpack_column(padded)[0].tobytes().decode().encode("utf-32-le")
    code_points = _case_folding_table()[np.frombuffer(utf32, "<u4")]
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], lengths_to_offsets(run_sums(keep_mask, offsets))


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, orders: tuple[int, ...]
) -> Iterator[np.ndarray]:
    """For each order, hash the n-gram ending at each position, left-padding texts with spaces."""
    rolling_hash = np.zeros(len(code_points), np.uint64)
    padding_hash = np.zeros(1, np.uint64)
    for order in range(1, max(orders) + 1):
        rolling_hash = np.roll(rolling_hash, 1)
        rolling_hash[offsets[:-1]] = padding_hash
        rolling_hash += code_points
        rolling_hash *= GOLDEN_GAMMA
        padding_hash = (padding_hash + np.uint64(_SPACE)) * GOLDEN_GAMMA
        if order in orders:
            yield (
                (rolling_hash ^ (rolling_hash >> np.uint64(32))) * GOLDEN_GAMMA
            ).view(np.int64)


def _cell_indices(hashes: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    return hashes & (n_cells - 1), (hashes >> 32) & (n_cells - 1)


def _count_ngrams(
    training_df: DataFrame, languages: list[str], orders: tuple[int, ...]
) -> DataFrame:
    """Count n-gram occurrences per language, identified by its index in `languages`."""

    def flush_counts(buffers: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        while buffers:
            language, hashes = buffers.popitem()
            hashes = np.concatenate(hashes)
            hashes.sort()
            starts = run_starts(hashes)
            counts = np.diff(starts, append=len(hashes))
            columns = [np.full(len(starts), language), hashes[starts], counts]
            yield pa.record_batch(columns, ["language", "gram", "n"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers, n_buffered = {}, 0
        for batch in batches:
            for label in batch["lang"].unique():
                language_batch = batch.filter(pc.equal(batch["lang"], label))
                for chunk in slice_text_batches([language_batch], _SLICE_BYTES):
                    hashes = list(
                        _hash_ngrams(*_normalize_texts(chunk["text"]), orders)
                    )
                    buffers.setdefault(languages.index(label.as_py()), []).extend(
                        hashes
                    )
                    n_buffered += sum(map(len, hashes))
                    if n_buffered >= _GRAMS_PER_COUNT:
                        yield from flush_counts(buffers)
                        n_buffered = 0
        yield from flush_counts(buffers)

    partial_counts = map_batches(
        training_df, count_partition, "language bigint, gram bigint, n bigint"
    )
    return partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))


def _build_bloom_filters(
    ngram_counts: DataFrame, n_languages: int, config: ProfileConfig
) -> np.ndarray:
    """Build the Bloom filters in Spark and collect them to the driver as 64-bit words."""
    language_stats = (
        ngram_counts.groupBy("language").agg(F.sum("n"), count("*")).collect()
    )
    totals = np.ones(n_languages)
    for language, total, _ in language_stats:
        totals[language] = total
    n_slices = -(-n_languages // 8)
    target_cells = _CELLS_PER_GRAM * max(
        [n_distinct for *_, n_distinct in language_stats], default=1
    )
    max_cells = max(config.max_filter_bits // (8 * n_slices), 8)
    n_cells = 1 << min((target_cells - 1).bit_length(), max_cells.bit_length() - 1)

    language, gram = col("language"), col("gram")
    frequency = col("n") / lit(totals)[language.cast("int")]
    cell = explode(array(gram, shiftright(gram, 32)))
    byte_offset = shiftright(language, 3) * n_cells + col("cell").bitwiseAND(
        n_cells - 1
    )
    words = (
        ngram_counts.withColumn(
            "highest", F.max(frequency).over(Window.partitionBy(gram))
        )
        .filter(frequency >= config.min_share * col("highest"))
        .withColumn("cell", cell)
        .select((8 * byte_offset + language % 8).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_slices * n_cells // 8, "<i8")
    cells[words["word"].to_numpy()] = words["bits"].to_numpy()
    return cells.view(np.uint8).reshape(n_slices, n_cells)
