"""Binary storage for a tokenized corpus, with random access to individual tokens.

A corpus is a directory containing:

* `shards/part=P/shard=S/n_tokens=N/`: one file per shard. Read in (part, shard) order, the files
  contain all documents sorted by ascending `doc_id`.
* `index`: a Parquet table with each shard's global token offset, `first_token`. It is written
  last, so its presence marks the corpus as complete.

A shard file is a sequence of little-endian 64-bit words, followed by a trailing newline:

    the magic bytes CSDAC001 and the document count
    each document's id
    each document's token count, negated if the document id is null
    all token ids, encoded with `cardsieve.llm.addressable`

Shards are written with Spark's text writer, which passes bytes through unchanged and adds a `.txt`
extension. This supports any storage the session can access, and task retries leave no duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    sequence,
    shiftright,
    substring,
    xxhash64,
)

from cardsieve.llm import addressable
from cardsieve.llm.arrays import (
    split_by_weight,
    lengths_to_offsets,
    pack_column,
    slice_text_batches,
)
from cardsieve.llm.documents import select_id_and_text, with_skew_salt
from cardsieve.llm.tasks import map_batches
from cardsieve.llm.tokenizing import END_ID, ID_TYPE, Encoder, broadcast_encoder
from cardsieve.operators.skew import broadcast_if_small
from cardsieve.runtime import create_small_df

SHARD_TOKENS = 1 << 22

_MAGIC = b"CSDAC001"
_SHARD_KEY = ["part", "shard"]
_SHARDS_SCHEMA = "part int, shard int, n_tokens bigint, content binary"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_TOKENS_PER_BATCH = 1 << 20
_STRETCH_BITS = 22
_TIEBREAK_CHARS = 32


@dataclass(frozen=True)
class Shard:
    """A view of one shard file. Document `i` spans tokens `offsets[i]` to `offsets[i + 1]`."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: addressable.DirectlyAddressableCode

    @classmethod
    def over(cls, content) -> Self:
        """Wrap a shard buffer. With a `numpy.memmap`, `tokens.take` reads only the pages needed."""
        if bytes(content[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("This is not a shard of a tokenized corpus.")
        words = np.frombuffer(content, "<i8", len(content) // 8)
        n_docs = int(words[1])
        doc_ids, counts, encoded_tokens = np.split(words[2:], [n_docs, 2 * n_docs])
        tokens = addressable.DirectlyAddressableCode.over(
            encoded_tokens.view(addressable.WORD)
        )
        return cls(
            pa.array(doc_ids.copy(), mask=counts < 0),
            lengths_to_offsets(np.abs(counts)),
            tokens,
        )


def write_tokens(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize all documents and write them to a new corpus in `corpus_dir`.

    A shard is flushed once it reaches `shard_tokens` tokens; documents never span shards. `end_id`
    is appended to every document, so null or empty text encodes to just that id. All rows are
    written, with null `doc_id`s first and duplicate ids ordered by text prefix, then by text hash.
    Other columns are ignored. Empty input produces a corpus with no shards. An existing corpus is
    never overwritten.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        shards = _build_shards(batches, get_encoder(), end_id, shard_tokens)
        for shard_id, (n_tokens, content) in enumerate(shards):
            columns = [
                partition_id,
                pa.array([shard_id], pa.int32()),
                [n_tokens],
                [content],
            ]
            yield pa.record_batch(columns, [*_SHARD_KEY, "n_tokens", "content"])

    # The extra sort keys let range partitioning split a skewed id, even if its rows are identical.
    sort_keys = [
        "doc_id",
        substring("text", 1, _TIEBREAK_CHARS),
        xxhash64("text"),
        "copy",
    ]
    partitioned_df = with_skew_salt(select_id_and_text(docs)).repartitionByRange(
        *sort_keys
    )
    shards_df = map_batches(
        partitioned_df.sortWithinPartitions(*sort_keys),
        encode_partition,
        _SHARDS_SCHEMA,
    )
    output_df = shards_df.withColumn("content", col("content").cast("string"))
    output_df.write.partitionBy(*_SHARD_KEY, "n_tokens").text(
        f"{corpus_dir}/shards", compression="none"
    )
    _build_shard_index(_read_shard_files(docs.sparkSession, corpus_dir)).write.parquet(
        f"{corpus_dir}/index"
    )


def read_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read a tokenized corpus as one row per document.

    Returns `doc_id`, `start` (the global token offset), `n_tokens` and `ids` (the token ids packed
    as little-endian unsigned 32-bit integers).
    """
    index_df = spark.read.parquet(f"{corpus_dir}/index").select(
        *_SHARD_KEY, "first_token"
    )
    files_df = _read_shard_files(spark, corpus_dir).join(
        broadcast_if_small(index_df), _SHARD_KEY
    )
    return map_batches(
        files_df.select("content", "first_token"), _decode_documents, _DOCUMENTS_SCHEMA
    )


def tokens_at(positions_df: DataFrame, corpus_dir: str) -> DataFrame:
    """Look up the `token_id` at each distinct `position`, dropping out-of-range positions."""
    spark = positions_df.sparkSession
    first = col("first_token")
    last = col("first_token") + col("n_tokens") - 1
    range_bins = sequence(
        shiftright(first, _STRETCH_BITS), shiftright(last, _STRETCH_BITS)
    )
    index_df = spark.read.parquet(f"{corpus_dir}/index").withColumn(
        "stretch", explode(range_bins)
    )
    shard_positions_df = (
        positions_df.select(col("position").cast("bigint"))
        .distinct()
        .withColumn("stretch", shiftright("position", _STRETCH_BITS))
        .join(index_df, "stretch")
        .filter(col("position").between(first, last))
        .groupBy(*_SHARD_KEY, "first_token")
        .agg(collect_list("position").alias("positions"))
    )
    files_df = _read_shard_files(spark, corpus_dir).join(shard_positions_df, _SHARD_KEY)
    return map_batches(
        files_df.select("content", "first_token", "positions"),
        _take_tokens,
        "position bigint, token_id bigint",
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[tuple[int, bytes]]:
    buffer, n_buffered_tokens = [], 0
    for batch in slice_text_batches(batches, min(shard_tokens, _TOKENS_PER_BATCH)):
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        sign = np.where(batch["doc_id"].is_null(), -1, 1)
        buffer.append(
            (np.array(batch["doc_id"].fill_null(0)), sign * np.diff(offsets), token_ids)
        )
        n_buffered_tokens += len(token_ids)
        if n_buffered_tokens >= shard_tokens:
            yield n_buffered_tokens, _serialize_shard(buffer)
            buffer, n_buffered_tokens = [], 0
    if buffer:
        yield n_buffered_tokens, _serialize_shard(buffer)


def _serialize_shard(
    encoded_batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> bytes:
    doc_ids, counts, token_ids = map(np.concatenate, zip(*encoded_batches))
    header = np.concatenate([[len(doc_ids)], doc_ids, counts]).astype("<i8")
    return _MAGIC + header.tobytes() + addressable.encode(token_ids).tobytes()


def _read_shard_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    files_df = spark.read.load(f"{corpus_dir}/shards", "binaryFile")
    if "part" not in files_df.columns:
        return create_small_df(spark, [], _SHARDS_SCHEMA)
    return files_df.withColumn("n_tokens", col("n_tokens").cast("bigint"))


def _build_shard_index(files_df: DataFrame) -> DataFrame:
    """Compute each shard's global token offset using only the partition columns in its path."""
    shards_df = files_df.select(*_SHARD_KEY, "n_tokens")
    # One row per writer task, which bounds both the unpartitioned window and the broadcast.
    partition_offsets_df = (
        shards_df.groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
        .select(
            "part",
            (F.sum("size").over(Window.orderBy("part")) - col("size")).alias("base"),
        )
    )
    running_total = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard"))
    return shards_df.join(broadcast(partition_offsets_df), "part").select(
        *_SHARD_KEY,
        "n_tokens",
        (col("base") + running_total - col("n_tokens")).alias("first_token"),
    )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, first_token in zip(
            batch["content"], batch["first_token"].to_pylist()
        ):
            shard = Shard.over(content.as_buffer())
            token_ids = shard.tokens.decode().astype(ID_TYPE, copy=False)
            counts = np.diff(shard.offsets)
            for doc_slice in split_by_weight(counts, _TOKENS_PER_BATCH):
                offsets = shard.offsets[doc_slice.start : doc_slice.stop + 1]
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[doc_slice],
                        "start": first_token + offsets[:-1],
                        "n_tokens": counts[doc_slice],
                        "ids": pack_column(
                            token_ids[offsets[0] : offsets[-1]], offsets - offsets[0]
                        ),
                    }
                )


def _take_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, first_token, position_list in zip(*batch.columns):
            positions = position_list.values.to_numpy()
            token_ids = Shard.over(content.as_buffer()).tokens.take(
                positions - first_token.as_py()
            )
            yield pa.record_batch(
                {"position": positions, "token_id": token_ids.astype(np.int64)}
            )
