"""Hot key detection, and aggregations and joins that handle data skew.

Adaptive query execution never splits a window partition, and splits a skewed join only when neither
side comes directly from an aggregate. These operators detect hot keys first and salt only those, so
all other keys keep the standard plan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from cardsieve.runtime import get_shuffle_partitions, create_small_df

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# A share is a salt bucket sized at 1/16 of an average shuffle partition, with a minimum of 10,000
# rows. A key that fills two or more buckets is hot.
SAMPLE_FRACTION = 0.001
_MIN_SAMPLED_ROWS_PER_SHARE = 10
_SHARES_PER_TASK = 16

SALT = "_salt"
SHARES = "_shares"

_KEY_HASH = "_key_hash"
_WORD_BYTES = 8
_FILTER_WORDS = 1 << 21


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample rows for `HotKeys` detection. The sample affects load balancing, never results."""
    return df.sample(SAMPLE_FRACTION, seed=0)


def compute_salt(spread_by: str) -> Column:
    """Return the zero-based salt for a row from `HotKeys.with_shares`."""
    return pmod(xxhash64(spread_by), SHARES)


def explode_salts() -> Column:
    """Explode a row from `HotKeys.with_shares` into one row per salt value of its key."""
    return explode(sequence(lit(0), col(SHARES) - 1))


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task, including null keys.

    `table` holds each key's hash and salt bucket count. A hot key fills at least two buckets, so
    the table never exceeds eight rows per shuffle partition and is safe to broadcast.
    """

    keys: Sequence[str]
    table: DataFrame

    @classmethod
    def find(cls, sample_df: DataFrame, keys: Sequence[str]) -> Self | None:
        """Detect a table's hot keys from its `sample_for_skew`. Return None if there are none."""
        spark = sample_df.sparkSession
        n_buckets = _SHARES_PER_TASK * get_shuffle_partitions(spark)
        counts = dict(
            sample_df.rollup(xxhash64(*keys).alias(_KEY_HASH))
            .count()
            .filter(col("count") >= 2 * _MIN_SAMPLED_ROWS_PER_SHARE)
            .orderBy(desc("count"))
            .take(n_buckets // 2 + 1)
        )
        bucket_size = max(counts.pop(None, 0) / n_buckets, _MIN_SAMPLED_ROWS_PER_SHARE)
        hot_keys = [
            (key_hash, int(n / bucket_size))
            for key_hash, n in counts.items()
            if n >= 2 * bucket_size
        ]
        if not hot_keys:
            return None
        return cls(
            keys,
            create_small_df(spark, hot_keys, f"{_KEY_HASH} bigint, {SHARES} bigint"),
        )

    def with_shares(self, df: DataFrame) -> DataFrame:
        """Add the number of salt buckets for each row's key, or 1 if the key is not hot."""
        return self._join(df, "left").withColumn(SHARES, coalesce(SHARES, lit(1)))

    def hot_rows(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi")

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        hashed_df = df.withColumn(_KEY_HASH, xxhash64(*self.keys))
        return hashed_df.join(broadcast(self.table), _KEY_HASH, how).drop(_KEY_HASH)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    *,
    sums: Mapping[str, Column] | None = None,
    mins: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add group-level sums and minimums to each row. Rows with a null key get nulls.

    Non-skewed groups use a window and a single shuffle. Hot groups are salted by the hash of
    `spread_by`, a column that must vary within a group, so only their partial aggregates go to a
    single task. `df` is read several times, so it should be a scan or a checkpoint.
    """
    aggs = {name: (F.sum, value) for name, value in (sums or {}).items()}
    aggs |= {name: (F.min, value) for name, value in (mins or {}).items()}
    window = Window.partitionBy(*keys)
    has_complete_key = least(lit(True), *(col(name).isNotNull() for name in keys))
    window_aggs = {
        name: when(has_complete_key, agg_fn(value).over(window))
        for name, (agg_fn, value) in aggs.items()
    }
    hot_keys = HotKeys.find(sample_for_skew(df), keys)
    if hot_keys is None:
        return df.withColumns(window_aggs)

    salted_df = (
        hot_keys.with_shares(df)
        .filter(col(SHARES) > 1)
        .withColumn(SALT, compute_salt(spread_by))
    )
    totals_df = (
        salted_df.groupBy(*keys, SALT)
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()))
        .withColumns(
            {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
        )
    )
    hot_df = salted_df.join(totals_df, [*keys, SALT], "left").drop(SALT, SHARES)
    return hot_keys.ordinary_rows(df).withColumns(window_aggs).unionByName(hot_df)


def measure_bytes(df: DataFrame) -> int:
    """Scan a table of scalars and numeric arrays to estimate its in-memory size in bytes."""
    row_bytes = lit(_WORD_BYTES * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += coalesce(array_size(field.name), lit(0)) * _WORD_BYTES
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def is_small(df: DataFrame) -> bool:
    """Scan a saved or checkpointed table and return whether it is small enough to broadcast."""
    return measure_bytes(df) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Scan a saved or checkpointed table and add a broadcast hint if it is small enough."""
    return broadcast(df) if is_small(df) else df


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` to rows whose key may be in `keys_df`, without shuffling `df`.

    The Bloom filter has a bounded size, so its false positive rate grows with the number of keys.
    The key columns must have the same types in both tables.
    """
    key_hash = xxhash64(*keys)
    one = lit(1).cast("bigint")
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    bits = [call_function("shiftleft", one, F.hash(key_hash, lit(n))) for n in range(3)]
    bitmask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left-join a saved or checkpointed lookup table that has one row per join key.

    The lookup table is measured and broadcast if it is small enough. Otherwise, hot keys in `df`
    are salted by the hash of `spread_by`, and their lookup rows are replicated once per salt
    value.
    """
    keys = list(keys)
    columns = df.columns + [name for name in lookup_df.columns if name not in keys]
    if measure_bytes(lookup_df) <= broadcast_limit_bytes:
        return df.join(broadcast(lookup_df), keys, "left").select(columns)

    hot_keys = HotKeys.find(sample_for_skew(df), keys)
    if hot_keys is None:
        return df.join(lookup_df, keys, "left").select(columns)
    salted_df = hot_keys.with_shares(df).withColumn(SALT, compute_salt(spread_by))
    replicated_df = hot_keys.with_shares(lookup_df).withColumn(SALT, explode_salts())
    return salted_df.join(replicated_df, [*keys, SALT], "left").select(columns)
