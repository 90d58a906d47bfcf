"""Remove reversals and multi-swipes, and audit the removed rows.

A *multi-swipe* is a charge that duplicates the previous one within three minutes, as happens when a
POS terminal submits a sale twice. Gaps are computed before any filtering: of swipes at 0, 120 and
240 seconds only the first is kept, and a purchase right after a matching reversal is also removed.
The original purchase that a reversal cancels is kept.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from cardsieve.functions.cards import is_reversal
from cardsieve.functions.times import TIME_FORMATS
from cardsieve.functions.values import money_subtotal, money_sum
from cardsieve.operators.columns import nans_to_nulls
from cardsieve.operators.gaps import GAP, CLOCK_SECOND, with_previous_charge
from cardsieve.operators.parsing import (
    is_malformed,
    parse_transaction_time,
    transaction_time,
)
from cardsieve.operators.profile import preview
from cardsieve.operators.skew import is_small
from cardsieve.runtime import checkpoint, create_small_df
from cardsieve.schema import ACCOUNT, AMOUNT, LABEL, MERCHANT, REPEAT_KEY, TIME, TXN_ID

MULTI_SWIPE_LIMIT_S = 180

OUTCOME = "outcome"
MALFORMED_TIME = "malformed_time"
REVERSAL = "reversal"
MULTI_SWIPE = "multi_swipe"
KEPT = "kept"

_IS_MULTI_SWIPE = "is_multi_swipe"
_HAS_NO_TIME = "_has_no_time"


@dataclass(frozen=True)
class SwipeRule:
    """Criteria for detecting multi-swipes.

    By default a repeat within the same second is not flagged, as it may be a second item sold at
    the same price. With `drop_same_instant`, at most the lowest `txn_id` per key and second is kept.
    """

    max_gap_s: int = MULTI_SWIPE_LIMIT_S
    drop_same_instant: bool = False
    keys: tuple[str, ...] = REPEAT_KEY

    def __post_init__(self) -> None:
        if self.max_gap_s < 0:
            raise ValueError(
                f"The multi-swipe limit cannot be negative: {self.max_gap_s}."
            )

    def is_multi_swipe(self) -> Column:
        """Return a non-null multi-swipe flag for the output of `gaps.with_previous_charge`."""
        min_gap_s = 0 if self.drop_same_instant else 1
        return col(GAP).between(min_gap_s, self.max_gap_s).eqNullSafe(True)


DEFAULT_SWIPE_RULE = SwipeRule()


def mark_multi_swipes(df: DataFrame, rule: SwipeRule = DEFAULT_SWIPE_RULE) -> DataFrame:
    """Add `is_multi_swipe`, which is never null."""
    gaps_df = with_previous_charge(df, rule.max_gap_s, rule.keys)
    return gaps_df.select(*df.columns, rule.is_multi_swipe().alias(_IS_MULTI_SWIPE))


def drop_multi_swipes(df: DataFrame, rule: SwipeRule = DEFAULT_SWIPE_RULE) -> DataFrame:
    """Remove multi-swipes. Apply this before `drop_reversals`, since reversals affect gaps."""
    return (
        mark_multi_swipes(df, rule).filter(~col(_IS_MULTI_SWIPE)).drop(_IS_MULTI_SWIPE)
    )


def drop_reversals(df: DataFrame) -> DataFrame:
    """Remove rows whose type is exactly `REVERSAL`; rows with a null type are kept."""
    return df.filter(~is_reversal())


def cast_to_clean_schema(df: DataFrame) -> DataFrame:
    """Cast loaded rows to the clean table's schema: parse the time and replace NaN with null."""
    return nans_to_nulls(parse_transaction_time(df))


def deduplicate(df: DataFrame, rule: SwipeRule = DEFAULT_SWIPE_RULE) -> DataFrame:
    """Build the clean table by removing multi-swipes, reversals and rows with a malformed time."""
    # Malformed rows are dropped last: filtering before the shuffle would parse each timestamp again.
    parsed_df = df.withColumns(
        {TIME: transaction_time(df), _HAS_NO_TIME: col(TIME).isNull()}
    )
    deduped_df = drop_reversals(drop_multi_swipes(nans_to_nulls(parsed_df), rule))
    return deduped_df.filter(col(_HAS_NO_TIME) | col(TIME).isNotNull()).drop(
        _HAS_NO_TIME
    )


def preview_clean(df: DataFrame, clean_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` clean rows with the lowest `txn_id`; `clean_df` only needs the clean ids.

    The ids are collected first, so full rows are read only from the parts of `df` that contain them.
    """
    ids = [txn_id for (txn_id,) in preview(clean_df.select(TXN_ID), n).collect()]
    return preview(cast_to_clean_schema(df.filter(col(TXN_ID).isin(ids))), n)


def _has_malformed_time(gaps_df: DataFrame) -> Column:
    """Flag malformed times after `with_previous_charge`, reparsing only if `clock_second` is null."""
    return col(CLOCK_SECOND).isNull() & is_malformed(gaps_df, TIME_FORMATS)


def with_outcome(df: DataFrame, rule: SwipeRule = DEFAULT_SWIPE_RULE) -> DataFrame:
    """Add `outcome`: the first match among `malformed_time`, `reversal`, `multi_swipe`, `kept`."""
    gaps_df = with_previous_charge(df, rule.max_gap_s, rule.keys)
    return gaps_df.select(
        *df.columns,
        _outcome_column(_has_malformed_time(gaps_df), rule.is_multi_swipe()),
    )


def with_outcome_via_join(
    df: DataFrame, rule: SwipeRule = DEFAULT_SWIPE_RULE
) -> DataFrame:
    """Compute `with_outcome` for a saved table, shuffling only the columns that the rule needs.

    Falls back to shuffling full rows if the multi-swipe ids are too many to broadcast, or if their
    hashes also match other rows.
    """
    id_hash = xxhash64(TXN_ID)
    swipe_hash = col("_swipe")
    swipes_df = mark_multi_swipes(df, rule).filter(_IS_MULTI_SWIPE)
    swipes_df = checkpoint(swipes_df.select(id_hash.alias("_swipe")))
    if is_small(swipes_df):
        joined_df = df.join(
            broadcast(swipes_df.distinct()), id_hash == swipe_hash, "left"
        )
        if joined_df.filter(swipe_hash.isNotNull()).count() == swipes_df.count():
            outcome = _outcome_column(
                is_malformed(df, TIME_FORMATS), swipe_hash.isNotNull()
            )
            return joined_df.select(*df.columns, outcome)
    return with_outcome(df, rule)


def _outcome_column(has_malformed_time: Column, is_multi_swipe: Column) -> Column:
    return (
        when(has_malformed_time, MALFORMED_TIME)
        .when(is_reversal(), REVERSAL)
        .when(is_multi_swipe, MULTI_SWIPE)
        .otherwise(KEPT)
        .alias(OUTCOME)
    )


def dedupe_audit(df: DataFrame, removed_df: DataFrame) -> DataFrame:
    """Return row, account and fraud counts and the total amount per outcome, plus an `all` row.

    `removed_df` holds the `with_outcome` rows that are not kept. Kept totals are derived per account
    by subtracting the removed rows from all rows, which avoids joining the two tables.
    """
    combined_df = df.select(
        ACCOUNT, LABEL, AMOUNT, lit("all").alias(OUTCOME)
    ).unionByName(removed_df.select(ACCOUNT, LABEL, AMOUNT, OUTCOME))
    kept_sign = when(col(OUTCOME) == "all", 1).otherwise(-1)
    outcome_signs = create_map(OUTCOME, lit(1), lit(KEPT), kept_sign)
    sign = col("sign")
    totals_df = (
        combined_df.select(
            ACCOUNT, LABEL, AMOUNT, explode(outcome_signs).alias(OUTCOME, "sign")
        )
        .groupBy(OUTCOME, ACCOUNT)
        .agg(
            F.sum(sign).alias("n_rows"),
            F.sum(when(col(LABEL), sign)).alias("n_fraud"),
            money_subtotal(sign * col(AMOUNT)).alias(AMOUNT),
        )
        .filter(col("n_rows") > 0)
        .groupBy(OUTCOME)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count(ACCOUNT).alias("n_accounts"),
            F.sum("n_fraud").alias("n_fraud"),
            money_sum(col(AMOUNT)).alias("total_amount"),
        )
    )
    outcome_rows = [
        (name,) for name in (MALFORMED_TIME, REVERSAL, MULTI_SWIPE, KEPT, "all")
    ]
    outcomes_df = create_small_df(df.sparkSession, outcome_rows, f"{OUTCOME} string")
    return outcomes_df.join(totals_df, OUTCOME, "left").fillna(0)


def gap_threshold_sweep(
    df: DataFrame, step_s: int = 30, n_steps: int = 60
) -> DataFrame:
    """Report removed and kept totals for each gap threshold from `step_s` to `n_steps * step_s`.

    Gaps are computed once, for the largest threshold. Rows are bucketed by the smallest threshold
    that would remove them, followed by a cumulative sum over those few buckets.
    """
    threshold_col = "max_gap_seconds"
    gaps_df = with_previous_charge(df, step_s * n_steps)
    step_totals_df = (
        gaps_df.filter(~_has_malformed_time(gaps_df) & ~is_reversal())
        .groupBy((ceil(zeroifnull(GAP) / step_s) * step_s).alias(threshold_col))
        .agg(
            count("*").alias("n"),
            count_if(LABEL).alias("n_fraud"),
            money_subtotal(col(AMOUNT)).alias(AMOUNT),
        )
    )
    # Step 0 holds rows that no threshold removes. The global windows cover only `n_steps + 1` rows.
    steps_df = df.sparkSession.range(0, step_s * n_steps + 1, step_s, 1).toDF(
        threshold_col
    )
    is_threshold = col(threshold_col) > 0

    def cumulative_removed(name: str):
        return F.sum(when(is_threshold, col(name))).over(Window.orderBy(threshold_col))

    return (
        steps_df.join(step_totals_df, threshold_col, "left")
        .fillna(0)
        .select(
            col(threshold_col).cast("int"),
            cumulative_removed("n").alias("n_removed"),
            cumulative_removed("n_fraud").alias("n_fraud_removed"),
            F.round(cumulative_removed(AMOUNT), 2).alias("amount_removed"),
            (F.sum("n").over(Window.partitionBy()) - cumulative_removed("n")).alias(
                "n_kept"
            ),
        )
        .filter(is_threshold)
    )


def duplicates_by_merchant(
    df: DataFrame, rule: SwipeRule = DEFAULT_SWIPE_RULE
) -> DataFrame:
    """Aggregate reversals and multi-swipes per merchant, to find the terminals that cause them."""
    reversal_flag = is_reversal()
    multi_swipe_flag = col(_IS_MULTI_SWIPE) & ~reversal_flag
    duplicate_share = (col("n_reversals") + col("n_multi_swipes")) / col("n_txns")
    return (
        mark_multi_swipes(df, rule)
        .filter(col(MERCHANT).isNotNull())
        .groupBy(MERCHANT)
        .agg(
            count("*").alias("n_txns"),
            count_if(reversal_flag).alias("n_reversals"),
            count_if(multi_swipe_flag).alias("n_multi_swipes"),
            money_sum(when(reversal_flag, col(AMOUNT))).alias("reversal_amount"),
            money_sum(when(multi_swipe_flag, col(AMOUNT))).alias("multi_swipe_amount"),
            count_distinct(when(multi_swipe_flag, col(ACCOUNT))).alias(
                "n_accounts_swiped"
            ),
        )
        .withColumn("duplicate_share", duplicate_share)
    )
