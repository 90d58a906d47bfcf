"""Compute the time between charges with the same account, merchant and amount.

A row's *gap* is the number of seconds since the previous row with the same key, ordered by time and
then `txn_id`, regardless of transaction type. Rows with an incomplete key or no valid time never
match another row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lag,
    lit,
    nvl2,
    sequence,
    when,
    xxhash64,
)

from cardsieve.functions.times import to_clock_seconds, time_bucket
from cardsieve.operators.columns import present
from cardsieve.operators.ordered import with_running_aggregates
from cardsieve.operators.parsing import transaction_time
from cardsieve.operators.skew import (
    SALT,
    SHARES,
    HotKeys,
    sample_for_skew,
    explode_salts,
    compute_salt,
    with_group_totals,
)
from cardsieve.schema import REPEAT_KEY, TXN_ID

CLOCK_SECOND = "clock_second"
GAP = "gap_seconds"
PREVIOUS_ID = "previous_txn_id"
PREVIOUS_GAP = "previous_gap_seconds"
RECURRENCE_COUNT = "merchant_recurrence_count"

_SLICE_WIDTH_S = 4 * 3600
_SLICE = "_slice"
_IS_PRIMARY_SLICE = "_is_own"
_TWO_GAPS = "_two_gaps"


def has_complete_key(df: DataFrame, keys: Sequence[str] = REPEAT_KEY) -> Column:
    """Check that no key column is null or NaN."""
    is_complete = lit(True)
    for name in keys:
        # The plain null check is redundant, but it is the only one pushed down to the file scan.
        is_complete &= col(name).isNotNull() & present(df, name).isNotNull()
    return is_complete


def transaction_second(df: DataFrame) -> Column:
    """Convert the transaction time with `to_clock_seconds`; null if missing or malformed."""
    return to_clock_seconds(transaction_time(df))


def has_key_and_time(df: DataFrame, keys: Sequence[str] = REPEAT_KEY) -> Column:
    """Check that a row has the complete key and valid time required to match another row."""
    return has_complete_key(df, keys) & transaction_time(df).isNotNull()


def with_previous_charge(
    df: DataFrame, lookback_s: int, keys: Sequence[str] = REPEAT_KEY
) -> DataFrame:
    """Add `clock_second` and details of the previous charge within `lookback_s` seconds.

    `gap_seconds` is null if the lookback window has no previous row. When it is positive,
    `previous_txn_id` identifies the previous row, and `previous_gap_seconds` is that row's own gap
    if its predecessor is also within the window.

    Rows are shuffled once. Each key is partitioned into four-hour slices that overlap the end of the
    previous slice, so a hot key is spread over many tasks. A slice that is still hot, such as after
    a burst of duplicates, is split further by `_salt_hot_slices`. Detecting hot slices triggers an
    eager scan of the key and time columns.
    """
    slice_keys = [*keys, _SLICE]
    sliced_df = _assign_time_slices(df, lookback_s, keys)
    sample_df = _assign_time_slices(sample_for_skew(df), lookback_s, keys).filter(
        col(_SLICE).isNotNull()
    )
    hot_keys = HotKeys.find(sample_df, slice_keys)
    sliced_df = (
        _salt_hot_slices(sliced_df, hot_keys)
        if hot_keys
        else sliced_df.withColumn(SALT, lit(0))
    )
    # Salt rows that lack a key or time by id, so each gets its own window partition.
    sliced_df = sliced_df.withColumn(SALT, nvl2(CLOCK_SECOND, SALT, TXN_ID))

    # A leading hash lets the sort distinguish nearly all groups without comparing the full keys.
    window = Window.partitionBy(xxhash64(*slice_keys, SALT), *slice_keys, SALT).orderBy(
        CLOCK_SECOND, TXN_ID
    )
    lag_exprs = {
        GAP: col(CLOCK_SECOND) - lag(CLOCK_SECOND).over(window),
        PREVIOUS_ID: lag(TXN_ID).over(window),
        _TWO_GAPS: col(CLOCK_SECOND) - lag(CLOCK_SECOND, 2).over(window),
    }
    gap, two_gaps = col(GAP), col(_TWO_GAPS)
    lookback_exprs = {
        GAP: when(gap <= lookback_s, gap),
        PREVIOUS_ID: when(gap.between(1, lookback_s), col(PREVIOUS_ID)),
        PREVIOUS_GAP: when((gap > 0) & (two_gaps <= lookback_s), two_gaps - gap),
    }
    primary_df = (
        sliced_df.withColumns(lag_exprs)
        .filter(_IS_PRIMARY_SLICE)
        .withColumns(lookback_exprs)
    )
    return primary_df.drop(_SLICE, _IS_PRIMARY_SLICE, _TWO_GAPS, SALT, SHARES)


def _assign_time_slices(
    df: DataFrame, lookback_s: int, keys: Sequence[str]
) -> DataFrame:
    """Assign each row to a time slice, and copy it to the next if that starts within `lookback_s`."""
    width_s = max(_SLICE_WIDTH_S, lookback_s)
    primary_slice = time_bucket(col(CLOCK_SECOND), width_s)
    last_slice = time_bucket(col(CLOCK_SECOND) + lookback_s, width_s)
    return (
        df.withColumn(
            CLOCK_SECOND, when(has_complete_key(df, keys), transaction_second(df))
        )
        .withColumn(_SLICE, explode_outer(sequence(primary_slice, last_slice)))
        .withColumn(_IS_PRIMARY_SLICE, col(_SLICE).eqNullSafe(primary_slice))
    )


def _salt_hot_slices(sliced_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Salt each hot slice, replicating the rows needed for the lookback to every salt bucket.

    A row follows either the last row of an earlier second or, with a gap of 0, the first row of the
    same second. Each bucket therefore needs only the first and last id per second. The number of
    these narrow rows is bounded by the slice width, regardless of the slice's row count.
    """
    boundary_ids = array_distinct(array(F.min(TXN_ID), F.max(TXN_ID)))
    boundaries_df = (
        hot_keys.hot_rows(sliced_df)
        .groupBy(*hot_keys.keys, CLOCK_SECOND)
        .agg(boundary_ids.alias(TXN_ID))
    )
    replicated_df = (
        hot_keys.with_shares(boundaries_df)
        .withColumn(TXN_ID, explode(TXN_ID))
        .withColumn(SALT, explode_salts())
        .filter(col(SALT) != compute_salt(TXN_ID))
        .withColumn(_IS_PRIMARY_SLICE, lit(False))
    )
    salted_df = hot_keys.with_shares(sliced_df).withColumn(SALT, compute_salt(TXN_ID))
    return salted_df.unionByName(replicated_df, allowMissingColumns=True)


def find_short_gaps(
    df: DataFrame, max_gap_s: int, keys: Sequence[str] = REPEAT_KEY
) -> DataFrame:
    """Return gaps of 1 to `max_gap_s` as (`txn_id`, `previous_txn_id`, `clock_second`, `gap_seconds`)."""
    gaps_df = with_previous_charge(
        df.filter(has_complete_key(df, keys)), max_gap_s, keys
    )
    return gaps_df.filter(col(GAP) > 0).select(TXN_ID, PREVIOUS_ID, CLOCK_SECOND, GAP)


def recurrence_counts(df: DataFrame, keys: Sequence[str] = REPEAT_KEY) -> DataFrame:
    """Count the rows for each complete key as `merchant_recurrence_count`."""
    return (
        df.filter(has_complete_key(df, keys))
        .groupBy(*keys)
        .agg(count("*").alias(RECURRENCE_COUNT))
    )


def with_recurrence_count(df: DataFrame, keys: Sequence[str] = REPEAT_KEY) -> DataFrame:
    """Add `merchant_recurrence_count`: the row count per key; null if the key is incomplete."""
    one_if_complete = when(has_complete_key(df, keys), 1)
    return with_group_totals(df, keys, TXN_ID, sums={RECURRENCE_COUNT: one_if_complete})


def with_swipe_gap(df: DataFrame, keys: Sequence[str] = REPEAT_KEY) -> DataFrame:
    """Add each row's recurrence count and gap, with an unbounded lookback.

    * `merchant_recurrence_count`: as in `with_recurrence_count`.
    * `multi_swipe_diff_seconds`: the gap; 0 if there is no previous row.
    * `merchant_recurrence_diff_seconds`: the gap if the key has multiple rows, otherwise null.

    All columns of `df` are shuffled, so select the needed ones first.
    """
    has_key = has_complete_key(df, keys)
    running_df = with_running_aggregates(
        df.withColumn(CLOCK_SECOND, when(has_key, transaction_second(df))),
        keys,
        [CLOCK_SECOND, TXN_ID],
        sums={"rows": lit(1)},
        lasts={"previous_second": col(CLOCK_SECOND)},
    )
    recurrence_count = when(has_key, col("rows_total"))
    gap = coalesce(col(CLOCK_SECOND) - col("previous_second"), lit(0))
    return running_df.select(
        *df.columns,
        recurrence_count.alias(RECURRENCE_COUNT),
        gap.alias("multi_swipe_diff_seconds"),
        when(recurrence_count > 1, gap).alias("merchant_recurrence_diff_seconds"),
    )
