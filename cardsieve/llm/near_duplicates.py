"""Near-duplicate document detection using a multi-index Hamming join on b-bit MinHash signatures.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).

1. Documents with identical shingle sets are deduplicated to the one with the lowest id.
2. Each signature chunk yields one bucket per combination of positions allowed to differ. By the
   pigeonhole principle, any two signatures within the Hamming radius share a bucket.
3. Buckets with the same minimum id are merged into one candidate cluster (`hood`), so a text is
   shuffled to a few clusters rather than to each of its buckets. Tasks self-join the clusters in
   size-bounded blocks and return a spanning forest of the matches instead of all matching pairs.
4. An oversized cluster is first joined in small, overlapping random blocks, which connects a group
   of near duplicates at a cost linear in its size.
5. An exact pass then finds the remaining matches. Counting each member's shingles that occur in
   another group prunes most pairs, such as texts that only share a passage. The remaining
   candidates are compared one pair of blocks at a time.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from cardsieve.llm.arrays import pack_column
from cardsieve.llm.documents import select_id_and_text, exclude_ids
from cardsieve.llm.minhash import (
    SIGNATURE_DTYPE,
    ShingleSets,
    SimilarityConfig,
    merge_labels,
)
from cardsieve.llm.tasks import map_texts
from cardsieve.operators.components import connected_components
from cardsieve.operators.skew import broadcast_if_small, join_lookup, with_group_totals
from cardsieve.runtime import materialize, materialize_and_clean_up

BLOCK_BYTES = 4 << 20

# Per-member overhead added to the text size. Limits a block of short texts to 2,048 members.
_MEMBER_BYTES = 2048
_SIGNED = (
    "doc_id bigint, n_shingles bigint, weight bigint, digest binary, signature binary"
)
_LISTED = "doc_id bigint, label bigint, shingles array<bigint>"
_TILE = ["hood", "first_block", "second_block"]

# The first pass over an oversized cluster uses `_SMALL_BLOCKS` small blocks per regular block.
# About `_ENVOYS` members of each are replicated to a second block.
_SMALL_BLOCKS = 4
_ENVOYS = 8

# Bit flags for a member's `kind`. Members that share a flag do not need to be compared.
_IN_LARGEST_GROUP, _TOO_UNIQUE = 1, 2
_N_KINDS = 4


def find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the group's lowest id) and a `kept` flag per row.

    A group is a connected component of matching documents. Texts are split into words on ASCII
    whitespace, with A-Z lowercased. A text shorter than a shingle yields a single shingle. Null
    texts and texts without words never match. Rows with a null `doc_id` never match either, and
    are kept. Rows that share a `doc_id` are treated as one document with the union of their
    matches. Other columns are ignored. `block_bytes` bounds per-task memory and never affects the
    result.
    """

    def compute() -> DataFrame:
        texts = select_id_and_text(docs)
        signatures = materialize(_compute_signatures(texts, similarity))
        components = _find_components(
            texts, signatures.dropna().filter("n_shingles > 0"), similarity, block_bytes
        )
        component_id = coalesce("component", "doc_id")
        return signatures.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )

    return materialize_and_clean_up(docs.sparkSession, compute)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full rows kept by `find_duplicate_groups`, deduplicated on `doc_id` and `text`."""
    groups = find_duplicate_groups(docs, similarity)
    retained_docs = exclude_ids(docs, groups.filter(~col("kept")))
    duplicate_ids = materialize(
        groups.groupBy("doc_id").count().filter("count > 1").drop("count")
    )
    if duplicate_ids.isEmpty():
        return retained_docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    same_id = retained_docs["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    duplicate_id_docs, unique_id_docs = (
        retained_docs.join(duplicate_ids, same_id, how)
        for how in ("left_semi", "left_anti")
    )
    return unique_id_docs.union(duplicate_id_docs.dropDuplicates(["doc_id", "text"]))


def buckets(signatures: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Explode each row's `signature` into one row per multi-index `bucket`."""
    chunk_bytes = similarity.chunk_symbols * SIGNATURE_DTYPE.itemsize
    symbols = [
        substring(
            "content", 1 + position * SIGNATURE_DTYPE.itemsize, SIGNATURE_DTYPE.itemsize
        )
        for position in range(similarity.chunk_symbols)
    ]
    symbol_subsets = combinations(
        symbols, similarity.chunk_symbols - similarity.chunk_errors
    )
    keys = [
        xxhash64("chunk", lit(index), *subset)
        for index, subset in enumerate(symbol_subsets)
    ]
    content = substring("signature", 1 + col("chunk") * chunk_bytes, chunk_bytes)
    return (
        signatures.withColumn("chunk", explode(lit(list(range(similarity.n_chunks)))))
        .withColumn("content", content)
        .withColumn("bucket", explode(array(*keys)))
        .drop("signature", "chunk", "content")
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def as_binary(rows: np.ndarray) -> pa.Array:
        return pack_column(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "weight": batch["weight"],
                "digest": as_binary(shingle_sets.digests()),
                "signature": as_binary(shingle_sets.signatures(similarity.n_symbols)),
            }
        )

    row_bytes = octet_length("text").cast("bigint") + _MEMBER_BYTES
    return map_texts(texts.withColumn("weight", row_bytes), hash_batch, _SIGNED)


def _find_components(
    texts: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return (`doc_id`, `component`) for every document that has a match."""
    duplicate_digests = materialize(
        signatures.groupBy("digest")
        .agg(F.min("doc_id").alias("lowest"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    with_canonical_id = materialize(
        join_lookup(signatures, duplicate_digests, ["digest"], spread_by="doc_id")
    )
    members = _build_candidate_clusters(
        with_canonical_id.filter("lowest IS NULL OR lowest = doc_id"), similarity
    )
    edges = _find_linked_labels(
        texts, _assign_initial_blocks(members, block_bytes), similarity
    )
    edges = edges.union(with_canonical_id.select("doc_id", "lowest"))
    components = connected_components(edges, *edges.columns).toDF("doc_id", "component")

    oversized_clusters = members.filter(col("hood_weight") > block_bytes)
    if oversized_clusters.isEmpty():
        return components
    label = coalesce("component", "doc_id").alias("label")
    labelled = oversized_clusters.join(components, "doc_id", "left").select(
        "hood", "doc_id", "weight", label
    )
    unresolved = materialize(
        _find_unresolved_members(texts, materialize(labelled), similarity)
    )
    if unresolved.isEmpty():
        return components
    edges = _find_linked_labels(
        texts, _block_pairs(unresolved, block_bytes), similarity
    )
    merged = connected_components(edges, *edges.columns).toDF("component", "merged")
    return (
        join_lookup(components, merged, ["component"], spread_by="doc_id")
        .select("doc_id", coalesce("merged", "component").alias("component"))
        .union(merged)
        .dropDuplicates(["doc_id"])
    )


def _build_candidate_clusters(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign documents that share a bucket to a common candidate cluster (`hood`).

    Returns (`hood`, `doc_id`, `weight`, `hood_weight`).
    """
    bucketed = buckets(signatures.select("doc_id", "signature"), similarity)
    members = materialize(
        with_group_totals(bucketed, ["bucket"], "doc_id", mins={"hood": col("doc_id")})
        .filter("hood < doc_id")
        .select("hood", explode(array("hood", "doc_id")).alias("doc_id"))
        # The collected set is bounded: a document has at most one cluster per bucket.
        .groupBy("doc_id")
        .agg(collect_set("hood").alias("hoods"))
        .join(
            signatures.groupBy("doc_id").agg(F.max("weight").alias("weight")), "doc_id"
        )
        .select(explode("hoods").alias("hood"), "doc_id", "weight")
    )
    cluster_sizes = materialize(
        members.groupBy("hood").agg(F.sum("weight").alias("hood_weight"))
    )
    return materialize(
        join_lookup(members, cluster_sizes, ["hood"], spread_by="doc_id")
    )


def _assign_initial_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each member a `block` to self-join; a cluster that fits in `block_bytes` is one block."""
    small_block_bytes = block_bytes / _SMALL_BLOCKS
    cluster_bytes = col("hood_weight")
    n_blocks = when(
        cluster_bytes > block_bytes, ceil(cluster_bytes / small_block_bytes)
    ).otherwise(1)
    primary_hash, replica_hash, sample_hash = (
        xxhash64(lit(seed), "doc_id", "hood") for seed in range(3)
    )
    is_replicated = pmod(sample_hash, lit(block_bytes)) < _ENVOYS * _SMALL_BLOCKS * col(
        "weight"
    )
    blocks = array(
        pmod(primary_hash, n_blocks), when(is_replicated, pmod(replica_hash, n_blocks))
    )
    assigned = members.withColumn(
        "block", explode(array_distinct(array_compact(blocks)))
    )
    return assigned.withColumns({"label": col("doc_id"), "other_block": col("block")})


def _find_unresolved_members(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members that share enough shingles with other labels to still have a match.

    Shingles that occur in no other group lower a pair's similarity, whichever side has them.
    `is_too_unique` flags members that use more than half of the allowed difference, so two flagged
    members cannot match each other.
    """

    def extract_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = ShingleSets.of(batch["text"], similarity.shingle_words)
        shingles = pa.ListArray.from_arrays(
            shingle_sets.offsets, shingle_sets.shingles.view(np.int64)
        )
        return batch.select(["doc_id", "label"]).append_column("shingles", shingles)

    labels = broadcast_if_small(
        materialize(members.select("doc_id", "label").distinct())
    )
    shingle_lists = materialize(
        map_texts(texts.join(labels, "doc_id"), extract_shingles, _LISTED)
    )
    shingles = shingle_lists.select(
        "doc_id",
        "label",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    common_shingles = materialize(
        shingles.groupBy("shingle")
        .agg((F.min("label") < F.max("label")).alias("is_common"))
        .filter("is_common")
    )
    n_common = col("n_common")
    size = col("size").cast("bigint")
    percent = similarity.percent
    candidates = (
        join_lookup(shingles, common_shingles, ["shingle"], spread_by="doc_id")
        .groupBy("doc_id", "size")
        .agg(count("is_common").alias("n_common"))
        .filter(100 * n_common >= percent * size)
        .select(
            "doc_id",
            ((100 + percent) * n_common < 2 * percent * size).alias("is_too_unique"),
        )
    )
    return members.join(candidates, "doc_id")


def _block_pairs(members: DataFrame, block_bytes: int) -> DataFrame:
    """Replicate each unresolved member once per block that its own block must be compared with.

    Clusters with the same largest group are merged. Each block holds members of a single `kind`,
    equal to the block number modulo `_N_KINDS`.
    """
    largest_groups = materialize(
        members.groupBy("hood", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("hood")
        .agg(max_by("label", struct("weight", "label")).alias("largest"))
    )
    in_largest_flag = when(col("label") == col("largest"), _IN_LARGEST_GROUP).otherwise(
        0
    )
    too_unique_flag = when(col("is_too_unique"), _TOO_UNIQUE).otherwise(0)
    merged_members = materialize(
        join_lookup(members, largest_groups, ["hood"], spread_by="doc_id")
        .withColumns(
            {"hood": col("largest"), "kind": in_largest_flag + too_unique_flag}
        )
        .select("hood", "kind", "doc_id", "label", "weight")
        .distinct()
    )

    kind = col("kind")
    other_kind = col("other_kind")
    n_blocks = col("n_blocks")
    bytes_per_kind = (
        F.sum(when(kind == k, col("weight")).otherwise(0)) for k in range(_N_KINDS)
    )
    blocks_per_kind = array(
        *(ceil(n_bytes / block_bytes) for n_bytes in bytes_per_kind)
    )
    block_counts = materialize(
        merged_members.groupBy("hood").agg(blocks_per_kind.alias("n_blocks"))
    )
    return (
        join_lookup(merged_members, block_counts, ["hood"], spread_by="doc_id")
        .withColumn("other_kind", explode(lit(list(range(_N_KINDS)))))
        .filter((kind.bitwiseAND(other_kind) == 0) & (n_blocks[other_kind] > 0))
        .withColumn("number", explode(sequence(lit(0), n_blocks[other_kind] - 1)))
        .withColumn("block", kind + _N_KINDS * pmod(xxhash64("doc_id"), n_blocks[kind]))
        .withColumn("other_block", other_kind + _N_KINDS * col("number"))
    )


def _find_linked_labels(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each `block` with its `other_block` and return the pairs of labels to merge."""

    def match_block_pair(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by(
            [("block", "ascending"), ("label", "ascending")]
        )
        labels = block_pair["label"].to_numpy()
        blocks = block_pair["block"].to_numpy()
        n_left = np.count_nonzero(blocks == blocks[0])
        merged = merge_labels(
            block_pair["text"].combine_chunks(), labels, n_left, similarity
        )
        return pa.table({"label": labels, "merged": merged}).filter(merged != labels)

    block_pairs = materialize(
        members.select(
            "doc_id",
            "label",
            "block",
            "hood",
            least("block", "other_block").alias("first_block"),
            greatest("block", "other_block").alias("second_block"),
        )
    )
    return (
        texts.join(broadcast_if_small(block_pairs), "doc_id")
        .repartition(*_TILE)
        .distinct()
        .groupBy(*_TILE)
        .applyInArrow(match_block_pair, "label bigint, merged bigint")
    )
