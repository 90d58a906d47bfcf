"""Helpers for projecting and filtering document DataFrames, which may have extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from cardsieve.operators.skew import broadcast_if_small
from cardsieve.runtime import materialize

_HASH_BUCKETS = 1 << 52
_SKEWED_ID_ROWS = 256


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, to avoid name collisions with the operators' own columns."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def with_skew_salt(docs: DataFrame) -> DataFrame:
    """Add a salt column, `copy`: unique per row for skewed IDs (which may be null), otherwise 0.

    Identical rows hash and sort the same, so only a salt can spread them across tasks. The salted
    rows are materialized because a retried task must see the same salt values.
    """
    keyed = docs.withColumns(
        {"id_hash": xxhash64("doc_id"), "copy": lit(0).cast("bigint")}
    )
    counts = keyed.groupBy("id_hash").count()
    hot_keys = materialize(counts.filter(col("count") > _SKEWED_ID_ROWS).drop("count"))
    if hot_keys.isEmpty():
        return keyed.drop("id_hash")
    hot_keys = broadcast_if_small(hot_keys)
    skewed, unskewed = (
        keyed.join(hot_keys, "id_hash", how) for how in ("left_semi", "left_anti")
    )
    salted = materialize(skewed.withColumn("copy", monotonically_increasing_id()))
    return unskewed.unionByName(salted).drop("id_hash")


def exclude_ids(
    docs: DataFrame, excluded: DataFrame, doc_id: Column | None = None
) -> DataFrame:
    """Anti-join `docs` against `excluded` on `doc_id`, preserving all columns."""
    ids = broadcast_if_small(materialize(excluded.select("doc_id")))
    doc_id = docs["doc_id"] if doc_id is None else doc_id
    return docs.join(ids, doc_id == ids["doc_id"], "left_anti")


def hash_fraction(column: str) -> Column:
    """Hash a column to a deterministic, pseudo-random number in [0, 1)."""
    return pmod(xxhash64(column), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def sample_by_hash(df: DataFrame, key_col: str, n_rows: int) -> DataFrame:
    """Sample about `n_rows` training rows by `hash_fraction`, or all rows if there are no more.

    Apply this before a sort with a limit, where every task would otherwise send a full limit's
    worth of rows.
    """
    return df.filter(hash_fraction(key_col) < n_rows / max(df.count(), 1))
