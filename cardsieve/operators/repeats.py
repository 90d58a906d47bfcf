"""Reports on repeated charges: short-interval repeats, bursts, reversals and recurring payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, median, struct, when

from cardsieve.functions.cards import is_reversal
from cardsieve.functions.times import from_clock_seconds
from cardsieve.operators.cleaning import MULTI_SWIPE_LIMIT_S
from cardsieve.operators.gaps import (
    GAP,
    PREVIOUS_GAP,
    PREVIOUS_ID,
    CLOCK_SECOND,
    has_key_and_time,
    has_complete_key,
    transaction_second,
    with_previous_charge,
)
from cardsieve.operators.ordered import with_running_aggregates
from cardsieve.runtime import checkpoint
from cardsieve.schema import AMOUNT, REPEAT_KEY, TXN_ID, TYPE

REPEAT_WINDOW_S = 1800


def short_repeats(df: DataFrame, window_s: int = REPEAT_WINDOW_S) -> DataFrame:
    """Return charges that repeat an earlier one after at least 1 and under `window_s` seconds."""
    gaps_df = with_previous_charge(df.filter(has_complete_key(df)), window_s - 1)
    return gaps_df.filter(col(GAP) > 0).select(
        TXN_ID,
        PREVIOUS_ID,
        *REPEAT_KEY,
        TYPE,
        GAP,
        (col(GAP) <= MULTI_SWIPE_LIMIT_S).alias("is_multi_swipe"),
    )


def multi_swipe_bursts(
    df: DataFrame, max_gap_s: int = MULTI_SWIPE_LIMIT_S
) -> DataFrame:
    """Return one row per burst: an initial charge and the consecutive multi-swipes that follow it.

    A repeat in the same second is not a multi-swipe, so it ends a burst and may start the next.
    """
    follows_swipe = col(PREVIOUS_GAP).between(1, max_gap_s).eqNullSafe(True)
    previous_charge = struct(
        PREVIOUS_ID, (col(CLOCK_SECOND) - col(GAP)).alias(CLOCK_SECOND)
    )
    swipes_df = checkpoint(
        with_previous_charge(df.filter(has_complete_key(df)), 2 * max_gap_s)
        .filter(col(GAP).between(1, max_gap_s))
        .select(
            *REPEAT_KEY,
            CLOCK_SECOND,
            TXN_ID,
            when(~follows_swipe, previous_charge).alias("opener"),
        )
    )
    sessionized_df = with_running_aggregates(
        swipes_df, REPEAT_KEY, [CLOCK_SECOND], lasts={"last_opener": col("opener")}
    )
    first_charge = coalesce("opener", "last_opener")
    bursts_df = sessionized_df.groupBy(
        first_charge[PREVIOUS_ID].alias("first_txn_id"),
        first_charge[CLOCK_SECOND].alias("start"),
        *REPEAT_KEY,
    ).agg(
        max_by(TXN_ID, CLOCK_SECOND).alias("last_txn_id"),
        F.max(CLOCK_SECOND).alias("end"),
        count("*").alias("n_repeats"),
    )
    return bursts_df.select(
        "first_txn_id",
        "last_txn_id",
        *REPEAT_KEY,
        from_clock_seconds(col("start")).alias("started_at"),
        (col("end") - col("start")).alias("duration_seconds"),
        "n_repeats",
        (col("n_repeats") * col(AMOUNT)).alias("repeated_amount"),
    )


def match_reversals(df: DataFrame) -> DataFrame:
    """Match each reversal to the latest preceding charge with the same key, with no lookback limit.

    `status` is `matched` for a charge's first reversal, `repeated` for subsequent ones, and
    `unmatched` if there is no preceding charge.
    """
    txns_df = df.select(
        *REPEAT_KEY,
        TXN_ID,
        when(has_complete_key(df), transaction_second(df)).alias(CLOCK_SECOND),
        is_reversal().alias("reverses"),
    )
    is_charge = ~col("reverses") & col(CLOCK_SECOND).isNotNull()
    with_last_charge_df = with_running_aggregates(
        txns_df,
        REPEAT_KEY,
        [CLOCK_SECOND, TXN_ID],
        lasts={
            "charge": when(is_charge, struct(CLOCK_SECOND, TXN_ID)),
            "follows_reversal": col("reverses"),
        },
    )
    charge = col("charge")
    status = (
        when(charge.isNull(), "unmatched")
        .when(col("follows_reversal"), "repeated")
        .otherwise("matched")
    )
    return with_last_charge_df.filter("reverses").select(
        TXN_ID,
        charge[TXN_ID].alias("original_txn_id"),
        (col(CLOCK_SECOND) - charge[CLOCK_SECOND]).alias("delay_seconds"),
        status.alias("status"),
    )


def recurring_charges(clean_df: DataFrame) -> DataFrame:
    """Return first and last times and exact interval statistics per key with multiple charges.

    The exact median is safe for hot keys. Its state is one counter per distinct interval, and since
    the intervals sum to the key's time span, a year of data has fewer than 8,000 distinct ones.
    """
    charges_df = clean_df.filter(has_key_and_time(clean_df)).select(
        *REPEAT_KEY, TXN_ID, transaction_second(clean_df).alias(CLOCK_SECOND)
    )
    interval = col(CLOCK_SECOND) - col("previous")
    return (
        with_running_aggregates(
            charges_df,
            REPEAT_KEY,
            [CLOCK_SECOND, TXN_ID],
            lasts={"previous": col(CLOCK_SECOND)},
        )
        .filter(col("previous").isNotNull())
        .groupBy(*REPEAT_KEY)
        .agg(
            (count("*") + 1).alias("n_charges"),
            from_clock_seconds(F.min("previous")).alias("first_at"),
            from_clock_seconds(F.max(CLOCK_SECOND)).alias("last_at"),
            F.min(interval).alias("min_interval"),
            F.max(interval).alias("max_interval"),
            median(interval).alias("median_interval"),
        )
    )
