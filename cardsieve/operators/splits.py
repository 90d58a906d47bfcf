"""Exact, deterministic train/test splits.

A split is a row-level predicate. Computing it takes a few narrow scans, and applying it needs no
shuffle. Unlike `randomSplit`, it is independent of partitioning and storage order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_part, lit, pmod, xxhash64

from cardsieve.functions.times import to_clock_seconds
from cardsieve.operators.ordered import cut_at_rank
from cardsieve.schema import TXN_ID

SEED = 2021
TEST_SHARE = 0.3


@dataclass(frozen=True)
class Split:
    """A predicate that matches exactly `n_test` rows of the table it was computed from."""

    is_test: Column
    n_train: int
    n_test: int

    def train(self, df: DataFrame) -> DataFrame:
        return df.filter(~self.is_test)

    def test(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_test)


def random_sort_key(seed: int = SEED) -> Column:
    """Return a pseudorandom 64-bit value that depends only on the seed and the row's `txn_id`."""
    return xxhash64(lit(seed).cast("bigint"), col(TXN_ID).cast("bigint"))


def _hold_out_last(
    df: DataFrame, sort_keys: Sequence[Column], test_share: float
) -> Split:
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}.")
    # Use exact arithmetic: in floating point, 0.07 * 100 is just over 7 and would round up to 8.
    test_fraction = Fraction(str(test_share))
    cutoff = cut_at_rank(
        df, [*sort_keys, col(TXN_ID)], lambda n: n - math.ceil(test_fraction * n)
    )
    return Split(cutoff.is_above, cutoff.n_below, cutoff.n_rows - cutoff.n_below)


def train_test_split(
    df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
) -> Split:
    """Hold out `ceil(test_share * n)` random rows, without stratifying by label."""
    return _hold_out_last(df, [random_sort_key(seed)], test_share)


def latest_split(
    df: DataFrame, time_column: str, test_share: float = TEST_SHARE
) -> Split:
    """Hold out the last `ceil(test_share * n)` rows by a non-null timestamp, then `txn_id`."""
    timestamp = col(time_column)
    microsecond = date_part(lit("SECOND"), timestamp) % 1 * 1_000_000
    return _hold_out_last(df, [to_clock_seconds(timestamp), microsecond], test_share)


def assign_fold(n_folds: int, seed: int = SEED) -> Column:
    """Assign each row a reproducible random fold from 0 to `n_folds - 1`."""
    return pmod(random_sort_key(seed), n_folds)
