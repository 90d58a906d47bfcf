"""Detect benchmark passages in training documents using a positional inverted index.

The index is a Parquet table of segments, each holding the postings of a few megabytes of documents.
It is partitioned by document rather than by term, so building it needs no shuffle and frequent
words cannot produce long posting lists. The index can be saved and reused for new benchmarks.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from cardsieve.llm.documents import select_id_and_text, exclude_ids
from cardsieve.llm.postings import SEGMENT_COLUMNS, Phrases, IndexSegment, invert
from cardsieve.llm.tasks import map_batches, map_texts
from cardsieve.runtime import materialize, new_scratch_path, materialize_and_clean_up

WINDOW = 10
SEGMENT_BYTES = 4 << 20
BLOCK_BYTES = 16 << 20

_ROW_KEY = ["segment", "slot"]
_PASSAGES_SCHEMA = (
    "segment bigint, slot bigint, doc_id bigint, item_id {}, start bigint, end bigint"
)
# Rows are megabytes in size. Limit row groups, and therefore reader batches, to a few rows each.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write an index of `docs` to a new directory (a scratch path by default) and return it.

    Every row is indexed separately, including duplicates and rows with a null `doc_id`. Null text
    is treated as empty. Other columns are ignored. Reload a saved index with `spark.read.parquet`.
    """
    path = path or new_scratch_path(docs.sparkSession, "postings")
    segments = map_texts(
        select_id_and_text(docs), invert, SEGMENT_COLUMNS, segment_bytes
    )
    index = segments.withColumn("segment", monotonically_increasing_id())
    index.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(path)
    return docs.sparkSession.read.schema(index.schema).parquet(path)


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find passages that match `window` consecutive words of a benchmark item (`item_id`, `text`).

    Shorter items must match in full, and items with no words never match. With `slop`, the words
    must still appear in order, but up to that many other words may occur between them.

    Returns one row per passage: the document (its `segment` and `slot` in the index, and `doc_id`),
    the `item_id`, and the word range [`start`, `end`) in the document. Overlapping matches of the
    same item are merged. Items are broadcast in blocks of about `block_bytes`, and each block
    requires one scan of the index.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "A window needs at least one word, and the slop cannot be negative."
        )
    items = (
        items.select("item_id", col("text").cast("string"))
        .filter("text != ''")
        .distinct()
    )
    n_bytes = items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[
        0
    ]
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    block = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    passages = (
        _search_index(index, items.filter(block == n), window, slop)
        for n in range(n_blocks)
    )
    return reduce(DataFrame.union, passages)


def measure_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Aggregate the results of `find_passages` into one row per row of `docs`.

    The columns are `doc_id`, `n_words`, `n_hit` (the number of words covered by a passage), the
    sorted matching `item_ids`, and the word `spans` they cover. An item with a null ID counts
    towards `n_hit` but is omitted from `item_ids`.
    """

    def compute() -> DataFrame:
        index = build_index(docs)
        hits = find_passages(index, items, window, slop).groupBy(*_ROW_KEY)
        hits = hits.agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            sort_array(collect_set(struct("start", "end"))).alias("spans"),
        )
        rows = posexplode(arrays_zip("doc_ids", "n_words")).alias("slot", "row")
        return (
            index.select("segment", rows)
            .join(hits, _ROW_KEY, "left")
            .select(
                col("row.doc_ids").alias("doc_id"),
                "row.n_words",
                coalesce(_count_covered_words(col("spans")), lit(0)).alias("n_hit"),
                *(
                    coalesce(name, array()).alias(name)
                    for name in ("item_ids", "spans")
                ),
            )
        )

    return materialize_and_clean_up(docs.sparkSession, compute)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0
) -> DataFrame:
    """Drop every row whose `doc_id` has a matching passage, preserving all columns.

    Rows with a null `doc_id` are keyed by a hash of their text instead.
    """
    doc_id = coalesce(docs["doc_id"].cast("bigint"), xxhash64(docs["text"]))
    keyed_docs = docs.select(doc_id.alias("doc_id"), "text")
    passages = materialize_and_clean_up(
        docs.sparkSession,
        lambda: find_passages(build_index(keyed_docs), items, window, slop),
    )
    return exclude_ids(docs, passages.select("doc_id").distinct(), doc_id)


def _search_index(
    index: DataFrame, items: DataFrame, window: int, slop: int
) -> DataFrame:
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    phrases = index.sparkSession.sparkContext.broadcast(
        Phrases.of(item_ids, texts, window)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(n, 1) for batch in batches for n in range(len(batch))):
            for matches in IndexSegment(row).search(phrases.value, slop):
                yield pa.record_batch(
                    {
                        "segment": np.full(
                            len(matches["slot"]), row["segment"][0].as_py()
                        ),
                        "slot": matches["slot"],
                        "doc_id": row["doc_ids"].flatten().take(matches["slot"]),
                        "item_id": phrases.value.item_ids.take(matches["item"]),
                        "start": matches["start"],
                        "end": matches["end"],
                    }
                )

    schema = _PASSAGES_SCHEMA.format(items.schema["item_id"].dataType.simpleString())
    try:
        return materialize(map_batches(index, search, schema))
    finally:
        phrases.unpersist()


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span. `spans` must be sorted by start."""

    def make_state(n: Column, max_end: Column) -> Column:
        return struct(
            n.cast("bigint").alias("n"), max_end.cast("bigint").alias("reach")
        )

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_state(
            acc["n"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(spans, make_state(lit(0), lit(0)), add_span)["n"]
