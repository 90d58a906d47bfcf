"""Pack tokenized documents into fixed-length training sequences.

A document is split only if it exceeds the sequence length, into full-length pieces and one
remainder. Pieces are hashed into size-bounded groups, and each group is packed independently using
first-fit decreasing (Johnson, "Fast algorithms for bin packing", 1974). Token ids are computed once
and shuffled once.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    crc32,
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    transform,
    xxhash64,
)

from cardsieve.llm.arrays import (
    lengths_to_offsets,
    pack_column,
    concat_ranges,
    run_starts,
    unpack_column,
)
from cardsieve.llm.documents import select_id_and_text, with_skew_salt
from cardsieve.llm.tasks import map_texts
from cardsieve.llm.tokenizing import END_ID, ID_TYPE, Encoder, broadcast_encoder
from cardsieve.runtime import get_shuffle_partitions

_PIECE_FIELDS = ["doc_id", "start", "length", "doc_tokens"]
_PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, copy bigint, ids binary"
_SEQUENCES_SCHEMA = """sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<
    doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""
_SEQUENCE_BITS = 32
# Per-row overhead added to the text size. Limits a group of empty texts to 131,072 pieces.
_ROW_BYTES = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    `group_bytes` is the average total text size per group. It bounds how much data a task holds in
    memory at once; larger groups need less padding.
    """

    sequence_length: int = 1024
    group_bytes: int = 4 << 20
    end_id: int = END_ID
    pad_id: int = END_ID
    seed: int = 0


def pack_sequences(
    docs: DataFrame,
    packing: PackingConfig = PackingConfig(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per training sequence.

    * `sequence_id`: unique, but not consecutive.
    * `n_tokens`: the token count, excluding padding.
    * `ids`: little-endian unsigned 32-bit token ids, padded to the sequence length unless
      `n_tokens` is a power of two, which a trainer can batch as is.
    * `pieces`: each piece's `doc_id`, its `start` and `length` within the document's `doc_tokens`
      tokens, and its `offset` in the sequence.

    Every document ends with `end_id`, so a null or empty text yields just that token. All rows are
    packed, including duplicates and rows with a null `doc_id`; other columns are ignored. Pieces of
    equal length are placed in `doc_id` order, so the result does not depend on partitioning. The
    exception is a skewed id with hundreds of rows, which are salted across groups by their position
    in the input. Empty input produces no sequences.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    texts = with_skew_salt(select_id_and_text(docs))
    row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
    n_groups = math.ceil(
        (texts.agg(F.sum(row_bytes)).first()[0] or 1) / packing.group_bytes
    )

    def pack_group(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        return _pack_group(key[0].as_py(), pieces, packing)

    pieces = map_texts(
        texts,
        lambda batch: _split_into_pieces(batch, packing, get_encoder()),
        _PIECES_SCHEMA,
    )
    # Full-length pieces fill a sequence on their own, so a very long document can span groups.
    piece_hash = xxhash64(lit(packing.seed), "doc_id", "copy", "start", "ids")
    # Assign groups to partitions round-robin. Hashing would give some several groups and others none.
    grouped = pieces.withColumn(
        "group", pmod(piece_hash, lit(n_groups)).cast("int")
    ).drop("copy")
    partitioned = grouped.repartitionById(
        get_shuffle_partitions(docs.sparkSession), "group"
    )
    return partitioned.groupBy("group").applyInArrow(pack_group, _SEQUENCES_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token `ids` and `ids_crc32` checksum."""

    def with_ids(piece: Column) -> Column:
        byte_offset = (piece["offset"] * ID_TYPE.itemsize).cast("int")
        n_bytes = (piece["length"] * ID_TYPE.itemsize).cast("int")
        return piece.withField("ids", substring("ids", byte_offset + 1, n_bytes))

    checksum = crc32("ids").alias("ids_crc32")
    return sequences.select(
        "sequence_id", inline(transform("pieces", with_ids))
    ).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def first_fit(lengths: list[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the first bin it fits in, and return the bin indices.

    The leaves of a tournament tree store each bin's remaining capacity, and each internal node
    stores the maximum of its children. Finding and updating a bin each take O(log n) time.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    remaining = [capacity] * (2 * n_leaves)
    bins = []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins.append(node - n_leaves)
        remaining[node] -= length
        while node > 1 and remaining[node // 2] != (
            max_remaining := max(remaining[node], remaining[node ^ 1])
        ):
            node //= 2
            remaining[node] = max_remaining
    return bins


def _split_into_pieces(
    batch: pa.RecordBatch, packing: PackingConfig, encoder: Encoder
) -> pa.RecordBatch:
    token_ids, offsets = encoder.encode(batch["text"], packing.end_id)
    doc_tokens = np.diff(offsets)
    n_pieces = -(-doc_tokens // packing.sequence_length)
    row_indices = np.repeat(np.arange(len(batch)), n_pieces)
    start = concat_ranges(0, n_pieces) * packing.sequence_length
    length = np.minimum(doc_tokens[row_indices] - start, packing.sequence_length)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[row_indices],
            "copy": batch["copy"].take(row_indices),
            "ids": pack_column(token_ids, lengths_to_offsets(length)),
        }
    )


def _pack_group(group_id: int, pieces: pa.Table, packing: PackingConfig) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    pieces = pieces.sort_by([("length", "descending"), *tie_breakers])
    bins = np.array(first_fit(pieces["length"].to_pylist(), packing.sequence_length))
    order = np.argsort(bins, kind="stable")
    pieces = pieces.take(order).combine_chunks().to_batches()[0]
    bins = bins[order]

    bin_boundaries = np.append(run_starts(bins), len(bins))
    piece_offsets = lengths_to_offsets(pieces["length"].to_numpy())
    bin_offsets = piece_offsets[bin_boundaries]
    n_tokens = np.diff(bin_offsets)
    padding = np.where(n_tokens & (n_tokens - 1), packing.sequence_length - n_tokens, 0)

    # Token ids were shuffled in the narrowest dtype that fits the vocabulary.
    raw_bytes, _ = unpack_column(pieces["ids"])
    token_ids = raw_bytes.view(f"<u{len(raw_bytes) // piece_offsets[-1]}").astype(
        ID_TYPE
    )
    padded = np.insert(token_ids, np.repeat(bin_offsets[1:], padding), packing.pad_id)
    piece_metadata = pieces.select(_PIECE_FIELDS).append_column(
        "offset", pa.array(piece_offsets[:-1] - bin_offsets[bins])
    )
    return pa.table(
        {
            "sequence_id": (group_id << _SEQUENCE_BITS) + np.arange(len(n_tokens)),
            "n_tokens": n_tokens,
            "ids": pack_column(padded, lengths_to_offsets(n_tokens + padding)),
            "pieces": pa.ListArray.from_arrays(
                bin_boundaries, piece_metadata.to_struct_array()
            ),
        }
    )
