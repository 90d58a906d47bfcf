"""LZJD fingerprints for estimating compression-based similarity between texts.

From Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard Distance"
(KDD 2017). A text is parsed into the phrases of its Lempel-Ziv dictionary, and its fingerprint is
a bottom-k sketch of the phrase hashes. No shuffle is required.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    arrow_udf,
    col,
    sort_array,
    when,
)

from cardsieve.functions.once import let
from cardsieve.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, sorted_unique
from cardsieve.llm.tasks import prepare_tasks

FINGERPRINT_SIZE = 128


def extract_lz_phrases(text: str) -> set[str]:
    """Build the Lempel-Ziv dictionary by taking each shortest unseen phrase, left to right."""
    phrases, phrase = set(), ""
    for char in text:
        phrase += char
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def with_fingerprint(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    size: int = FINGERPRINT_SIZE,
) -> DataFrame:
    """Add a column with the `size` smallest phrase hashes of each full text, as a sorted int array.

    Fingerprints are deterministic, and null or empty text yields an empty array. All rows and
    columns are preserved, except that an existing `output_col` is overwritten.
    """
    prepare_tasks(df.sparkSession)

    @arrow_udf("array<int>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        sketches = [_bottom_k_hashes(text.as_py() or "", size) for text in texts]
        hashes = np.concatenate([np.empty(0, np.int32), *sketches])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, sketches))), hashes
        )

    return df.withColumn(output_col, fingerprint(col(text_col).cast("string")))


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = FINGERPRINT_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    The `size` smallest hashes in the union of the fingerprints are a uniform sample of all phrases.
    Returns 1 if both fingerprints are empty, and null if either is null.
    """
    sample = F.slice(sort_array(array_union(left, right)), 1, size)

    def compute_overlap_ratio(hashes: Column) -> Column:
        n_shared = array_size(array_intersect(hashes, array_intersect(left, right)))
        return when(array_size(hashes) == 0, 1.0).otherwise(
            n_shared / array_size(hashes)
        )

    return let(sample, compute_overlap_ratio)


def _bottom_k_hashes(text: str, size: int) -> np.ndarray:
    phrases = extract_lz_phrases(text)
    checksums = np.fromiter(
        map(zlib.crc32, map(str.encode, phrases)), np.uint64, len(phrases)
    )
    # CRC32 is linear in its input, so apply a multiplicative hash to randomize the sort order.
    hashes = (
        ((checksums * GOLDEN_GAMMA) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    )
    return sorted_unique(hashes)[:size].copy()
