"""Running aggregates, row numbers and exact ranks without a single-partition bottleneck.

A standard window processes each group in a single task. Here large groups are split into evenly
sized range partitions. Windows run within each partition, and a few summary rows per partition
carry state across the boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from cardsieve.operators.skew import HotKeys, sample_for_skew
from cardsieve.runtime import checkpoint, get_shuffle_partitions, create_small_df

Columns = Mapping[str, Column]

_RANGE = "_range"
_GROUP = "_group"
_CARRY_OVER = "_carried"
_SELECTION_BITS = 10


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Columns | None = None,
    lasts: Columns | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add running aggregates per `keys` group, sorted by `order_by` ascending with nulls first.

    For each integer column in `sums` this adds `NAME_before`, the sum over the group's preceding
    rows, and `NAME_total`, the sum over the whole group. For each column in `lasts` it adds `NAME`,
    the last non-null value in a preceding row. Null keys are grouped like any other value.
    `order_by` must be unique within a group.

    Non-skewed groups use one shuffle and a standard window; only hot keys are range-partitioned.
    This reads `df` several times, so it should be a scan or a checkpoint. With `few_groups`, all
    keys are treated as hot.
    """
    sums, lasts = sums or {}, lasts or {}
    if few_groups or not keys:
        return _with_running_aggregates_by_range(df, keys, order_by, sums, lasts)
    window_cols = _build_window_columns(
        Window.partitionBy(*keys).orderBy(*order_by), sums, lasts
    )
    hot_keys = HotKeys.find(sample_for_skew(df), keys)
    if hot_keys is None:
        return df.withColumns(window_cols)
    non_skewed_df = hot_keys.ordinary_rows(df).withColumns(window_cols)
    return non_skewed_df.unionByName(
        _with_running_aggregates_by_range(
            hot_keys.hot_rows(df), keys, order_by, sums, lasts
        )
    )


def _build_window_columns(
    window: WindowSpec, sums: Columns, lasts: Columns
) -> dict[str, Column]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name, value in sums.items():
        columns[f"{name}_before"] = coalesce(F.sum(value).over(preceding_frame), lit(0))
        columns[f"{name}_total"] = F.sum(value).over(full_frame)
    for name, value in lasts.items():
        columns[name] = last(value, ignorenulls=True).over(preceding_frame)
    return columns


def _with_running_aggregates_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Columns,
    lasts: Columns,
) -> DataFrame:
    # Set the partition count explicitly: AQE coalesces partitions by compressed size, and a hot
    # key's rows compress so well that they would all end up in one task again.
    n_partitions = get_shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled, so checkpoint to keep them stable across the passes below.
    partitioned_df = checkpoint(
        df.repartitionByRange(n_partitions, *keys, *order_by).withColumn(
            _RANGE, spark_partition_id()
        )
    )
    window_cols = _build_window_columns(
        Window.partitionBy(_RANGE, *keys).orderBy(*order_by), sums, lasts
    )
    partial_df = _with_group_key(
        partitioned_df.repartitionById(n_partitions, _RANGE).withColumns(window_cols),
        keys,
    )

    carry_over = col(_CARRY_OVER)
    merged_cols = {name: coalesce(name, carry_over[name]) for name in lasts}
    for name in sums:
        before_col = f"{name}_before"
        total_col = f"{name}_total"
        merged_cols[before_col] = col(before_col) + coalesce(
            carry_over[before_col], lit(0)
        )
        merged_cols[total_col] = coalesce(carry_over[total_col], total_col)
    carry_over_df = broadcast(
        _compute_range_carry_over(partitioned_df, keys, order_by, sums, lasts)
    )
    return (
        partial_df.join(carry_over_df, [_GROUP, _RANGE], "left")
        .withColumns(merged_cols)
        .select(*df.columns, *window_cols)
    )


def _with_group_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the keys into a struct to form a null-safe join key."""
    return df.withColumn(_GROUP, struct(*keys) if keys else lit(0))


def _compute_range_carry_over(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Columns,
    lasts: Columns,
) -> DataFrame:
    """Compute carry-over values for groups that span partitions, at most two rows per partition."""
    keyed_df = _with_group_key(partitioned_df, keys)
    if keys:
        # A group that spans partitions is first in one of them, so one row per partition suffices.
        first_groups_df = (
            keyed_df.groupBy(_RANGE).agg(F.min(_GROUP).alias(_GROUP)).drop(_RANGE)
        )
        keyed_df = keyed_df.join(broadcast(first_groups_df), _GROUP, "left_semi")
    partial_df = keyed_df.groupBy(_GROUP, _RANGE).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(
            max_by(value, when(value.isNotNull(), struct(*order_by))).alias(name)
            for name, value in lasts.items()
        ),
    )
    window_cols = _build_window_columns(
        Window.partitionBy(_GROUP).orderBy(_RANGE),
        {name: col(name) for name in sums},
        {name: col(name) for name in lasts},
    )
    carry_over = struct(*(value.alias(name) for name, value in window_cols.items()))
    return partial_df.select(_GROUP, _RANGE, carry_over.alias(_CARRY_OVER))


def write_in_order(sorted_df: DataFrame, path: str) -> DataFrame:
    """Write range-partitioned, sorted rows to a new directory, one Parquet file per partition.

    Part file numbers follow the sort order. Returns the data read back, for `with_position`.
    """
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(path)
    return sorted_df.sparkSession.read.schema(sorted_df.schema).parquet(path)


def with_position(written_df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers to the output of `write_in_order` without shuffling it.

    `written_df` may be filtered, as long as the remaining rows form a prefix of each file.
    """
    indexed_df = written_df.select(
        "*",
        col("_metadata.file_name").alias(_RANGE),
        col("_metadata.row_index").alias("_place_in_file"),
    )
    # Safe to collect: one row per file, and there are no more files than shuffle tasks.
    file_counts = sorted(
        indexed_df.groupBy(_RANGE).count().collect(),
        key=lambda row: (len(row[0]), row[0]),
    )
    offsets = accumulate((n_rows for _, n_rows in file_counts), initial=1)
    offsets_df = create_small_df(
        written_df.sparkSession,
        [(file_name, offset) for (file_name, _), offset in zip(file_counts, offsets)],
        f"{_RANGE} string, _start bigint",
    )
    position = col("_start") + col("_place_in_file")
    return indexed_df.join(broadcast(offsets_df), _RANGE, "left").select(
        *written_df.columns, position.alias(output_col)
    )


@dataclass(frozen=True)
class RankCut:
    """A split point in `n_rows` ordered rows, with exactly `n_below` rows before it."""

    n_rows: int
    n_below: int
    is_above: Column


def cut_at_rank(
    df: DataFrame, order_by: Sequence[Column], rank_fn: Callable[[int], int]
) -> RankCut:
    """Find the predicate that excludes exactly the first `rank_fn(n_rows)` rows by `order_by`.

    `order_by` lists non-null integer expressions that form a unique key. The data is not sorted:
    each scan counts the candidates in about a thousand buckets and keeps the bucket containing the
    target rank, so a trillion uniformly distributed rows take four or five narrow scans.
    """
    order_by = [column.cast("bigint") for column in order_by]
    sort_key = array(*order_by)
    buckets = _collect_bucket_counts(df, order_by, 0, -(2**63), 2**63 - 1)
    n_rows = sum(bucket.n for bucket in buckets)
    target_rank = remaining = rank_fn(n_rows)
    if target_rank in (0, n_rows):
        return RankCut(n_rows, target_rank, lit(target_rank == 0))

    while True:
        for bucket in buckets:
            if remaining < bucket.n:
                break
            remaining -= bucket.n
        if bucket.lows == bucket.highs:
            if remaining:
                raise ValueError("The order has ties, so no cut gives the exact size.")
            return RankCut(
                n_rows, target_rank, sort_key >= lit(bucket.lows).cast("array<bigint>")
            )
        # Narrow the search on the first column that still varies within the bucket.
        col_index = next(
            i for i, low in enumerate(bucket.lows) if low != bucket.highs[i]
        )
        for i in range(col_index + 1):
            df = df.filter(order_by[i].between(bucket.lows[i], bucket.highs[i]))
        buckets = _collect_bucket_counts(
            df, order_by, col_index, bucket.lows[col_index], bucket.highs[col_index]
        )


def _collect_bucket_counts(
    df: DataFrame, order_by: Sequence[Column], col_index: int, low: int, high: int
) -> list:
    shift = max((high - low).bit_length() - _SELECTION_BITS, 0)
    buckets_df = df.groupBy(shiftright(order_by[col_index], shift).alias("bucket")).agg(
        count("*").alias("n"),
        array(*map(F.min, order_by)).alias("lows"),
        array(*map(F.max, order_by)).alias("highs"),
    )
    return sorted(buckets_df.collect())
