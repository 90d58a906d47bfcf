"""PII detection and masking using regex patterns, plus a trained tagger for values they miss.

The tagger processes every character of every text in a single pass, with no shuffle.
"""

import sys
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    length,
    lit,
    sequence,
    substring,
    xxhash64,
)

from cardsieve.llm.arrays import lengths_to_offsets, run_starts
from cardsieve.llm.documents import select_id_and_text
from cardsieve.llm.pii_patterns import KINDS, Span, find_pattern_spans
from cardsieve.llm.tagger import OUTSIDE_TAG, PADDING, Tagger, TaggerTrainingConfig
from cardsieve.llm.tasks import map_texts

MAX_TRAINING_WINDOWS = 24_000

# Minimum span length per PII kind. Shorter tagger predictions are discarded.
_MIN_CHARS = {"email": 6, "ip": 7, "card": 13, "phone": 10}
_TRAINING_CHARS = 64
_SLICE_BYTES = 3 << 17
_RESULT_SCHEMA = """doc_id bigint, masked_text string,
    spans array<struct<kind: string, start: bigint, end: bigint, learned: boolean>>"""
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learned": pa.bool_(),
        }
    )
)


def fit_tagger(
    labelled_df: DataFrame,
    config: TaggerTrainingConfig = TaggerTrainingConfig(),
    max_windows: int = MAX_TRAINING_WINDOWS,
) -> Tagger | None:
    """Train a tagger on texts with labelled spans (`text`, `spans` of `kind`, `start`, `end`).

    The texts are split into short windows, and up to `max_windows` of them are sampled by hash and
    collected to the driver. Spans whose kind is not in `KINDS` are ignored. Returns None if there
    are no training windows.
    """
    window_start = col("first")
    window_end = col("first") + _TRAINING_CHARS
    window_starts = sequence(lit(0), length("text") - 1, lit(_TRAINING_CHARS))
    spans = F.filter(
        "spans",
        lambda span: (span["start"] < window_end) & (span["end"] > window_start),
    )
    has_truncated_span = exists(
        "spans",
        lambda span: (span["start"] < window_start) | (span["end"] > window_end),
    )
    windows = (
        labelled_df.filter("text != ''")
        .select("text", coalesce("spans", array()).alias("spans"))
        .withColumn("first", explode(window_starts))
        .withColumns(
            {
                "text": substring("text", window_start + 1, _TRAINING_CHARS),
                "spans": spans,
            }
        )
        .filter(~has_truncated_span)
        .orderBy(xxhash64("text", window_start, "spans"))
        .take(max_windows)
    )
    if not windows:
        return None
    texts = (window["text"].ljust(_TRAINING_CHARS, chr(PADDING)) for window in windows)
    symbols = _encode_symbols(texts).reshape(len(windows), -1)
    tags = np.full_like(symbols, OUTSIDE_TAG)
    for window_tags, window in zip(tags, windows):
        for span in window["spans"]:
            if span["kind"] in KINDS:
                start = span["start"] - window["first"]
                end = span["end"] - window["first"]
                window_tags[start:end] = 1 + KINDS.index(span["kind"])
    return Tagger.fit(symbols.T, tags.T, 1 + len(KINDS), config)


def find_personal_data(docs_df: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Return each row's `doc_id`, PII `spans`, and `masked_text` with placeholders like `<email>`.

    Each span has a `kind`, a code point range [`start`, `end`), and a `learned` flag that is true
    if it came from the tagger. Spans are sorted by start, then by `KINDS` order. All pattern spans
    are kept; a tagger span is added only if it covers an additional letter or digit.

    Null text stays null, and null or empty text has no spans. Rows are processed independently,
    without deduplication, and other columns are ignored.
    """

    def detect_and_mask(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].fill_null("").to_pylist()
        predicted_spans = _predict_spans(texts, tagger) if tagger else {}
        spans = [
            _merge_with_pattern_spans(text, predicted_spans.get(row, []))
            for row, text in enumerate(texts)
        ]
        masked = pa.array(
            list(map(_mask_spans, texts, spans)), mask=np.array(batch["text"].is_null())
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "masked_text": masked,
                "spans": pa.array(spans, _SPANS_ARROW_TYPE),
            }
        )

    return map_texts(
        select_id_and_text(docs_df), detect_and_mask, _RESULT_SCHEMA, _SLICE_BYTES
    )


@cache
def _symbol_table() -> np.ndarray:
    """Build the lookup table from code point to tagger input symbol.

    ASCII is lowercased. Digits and non-ASCII characters map to one symbol per character class.
    """

    def normalize_character(character: str) -> str:
        if character.isdecimal():
            return "0"
        if character.isascii():
            return character.lower()
        return "e" if character.isalpha() else " " if character.isspace() else ","

    symbols = "".join(map(normalize_character, map(chr, range(sys.maxunicode + 1))))
    return np.frombuffer(symbols.encode(), np.uint8)


def _encode_symbols(texts: Iterable[str]) -> np.ndarray:
    return _symbol_table().take(
        np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    )


def _predict_spans(texts: list[str], tagger: Tagger) -> dict[int, list[Span]]:
    offsets = lengths_to_offsets(list(map(len, texts)))
    tags = tagger.tag(_encode_symbols(texts), offsets)
    boundaries = np.union1d(run_starts(tags), offsets)
    pii_runs = np.flatnonzero(tags[boundaries[:-1]] != OUTSIDE_TAG)
    rows = np.searchsorted(offsets, boundaries[pii_runs], "right") - 1
    starts, ends = (boundaries[pii_runs + n] - offsets[rows] for n in (0, 1))
    spans_by_row = {}
    for row, start, tag, end in np.stack(
        [rows, starts, tags[boundaries[pii_runs]], ends], 1
    ).tolist():
        if end - start >= _MIN_CHARS[KINDS[tag - 1]]:
            spans_by_row.setdefault(row, []).append(Span(start, tag - 1, end))
    return spans_by_row


def _merge_with_pattern_spans(
    text: str, predicted_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    spans = [(span, False) for span in find_pattern_spans(text)]
    if predicted_spans:
        unmatched = list(text)
        for span, _ in spans:
            unmatched[span.start : span.end] = " " * (span.end - span.start)
        spans += [
            (s, True)
            for s in predicted_spans
            if any(map(str.isalnum, unmatched[s.start : s.end]))
        ]
    return [
        (KINDS[kind], start, end, learned)
        for (start, kind, end), learned in sorted(spans)
    ]


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
