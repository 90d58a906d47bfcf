"""Compute point-in-time account history features for each transaction.

A sliding window would put a hot account in one task and re-aggregate 30 days for every row. Instead,
each transaction is expanded into a few events: it enters the history one second after its timestamp,
and leaves each lookback period one second after that period ends. The features are running sums over
the events, which `ordered.with_running_aggregates` distributes across tasks regardless of skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, when

from cardsieve.functions.times import SECONDS_PER_DAY
from cardsieve.functions.values import finite_or_null
from cardsieve.operators.gaps import CLOCK_SECOND, transaction_second
from cardsieve.operators.ordered import with_running_aggregates
from cardsieve.runtime import materialize
from cardsieve.schema import ACCOUNT, AMOUNT, MERCHANT, TXN_ID

HOUR_S = 3600
DAY_S = SECONDS_PER_DAY
MONTH_S = 30 * SECONDS_PER_DAY

# Event types. Lookups (`_LOOKS`) sort last, so they see all history updates in the same second.
_ENTERS, _SHOWS_MERCHANT, _LEAVES_HOUR, _LEAVES_DAY, _LEAVES_MONTH, _LOOKS = range(6)
_EVENT_ORDER = ["at", "event", TXN_ID]


def account_history_features(df: DataFrame) -> DataFrame:
    """Compute features per `txn_id` from the account's strictly earlier transactions.

    * `n_last_hour`, `n_last_day`, `n_last_30_days`: the count in each lookback period, inclusive.
    * `amount_last_30_days`: the sum of finite amounts in the last 30 days, rounded to cents.
    * `n_merchants_last_day`: the number of distinct merchants in the last day.
    * `seconds_since_last`: the time since the latest transaction, however old; null if none.
    * `n_before_at_merchant`: the all-time count at this merchant; null if the merchant is null.

    Rows without an account or a time get null features and are excluded from all histories.
    """
    txn_second = transaction_second(df).alias(CLOCK_SECOND)
    txns_df = materialize(df.select(TXN_ID, ACCOUNT, MERCHANT, AMOUNT, txn_second))
    has_account_and_time = col(ACCOUNT).isNotNull() & col(CLOCK_SECOND).isNotNull()
    features_df = _compute_account_history(
        materialize(_compute_merchant_history(txns_df.filter(has_account_and_time)))
    )
    return features_df.unionByName(
        txns_df.filter(~has_account_and_time).select(TXN_ID), allowMissingColumns=True
    )


def _build_events(event_times: dict[int, Column]) -> Column:
    events = (
        struct(time.alias("at"), lit(event_type).alias("event"))
        for event_type, time in event_times.items()
    )
    return array(*events)


def _is_event(event_type: int) -> Column:
    return col("event") == event_type


def _compute_merchant_history(df: DataFrame) -> DataFrame:
    """Expand rows into lookup and entry events, adding prior visits per account and merchant."""
    txn_second = col(CLOCK_SECOND)
    return with_running_aggregates(
        df.select(
            "*", inline(_build_events({_LOOKS: txn_second, _ENTERS: txn_second + 1}))
        ),
        [ACCOUNT, MERCHANT],
        _EVENT_ORDER,
        sums={"visits": _is_event(_ENTERS).cast("int")},
        lasts={"last_visit": when(_is_event(_ENTERS), txn_second)},
    ).select(
        *df.columns, _is_event(_LOOKS).alias("looks"), "visits_before", "last_visit"
    )


def _compute_account_history(df: DataFrame) -> DataFrame:
    txn_second = col(CLOCK_SECOND)
    has_merchant = col(MERCHANT).isNotNull()
    update_times = {
        _ENTERS: txn_second + 1,
        # Count each merchant once: a visit counts only after the previous one leaves the day window.
        _SHOWS_MERCHANT: greatest(txn_second, col("last_visit") + DAY_S) + 1,
        _LEAVES_HOUR: txn_second + HOUR_S + 1,
        _LEAVES_DAY: txn_second + DAY_S + 1,
        _LEAVES_MONTH: txn_second + MONTH_S + 1,
    }
    events = when(col("looks"), _build_events({_LOOKS: txn_second})).otherwise(
        _build_events(update_times)
    )

    def build_delta(start_event: int, end_event: int, value: Column) -> Column:
        return when(_is_event(start_event), value).when(_is_event(end_event), -value)

    # Decimals avoid rounding error when amounts are later subtracted. Amounts that overflow the
    # decimal type are summed separately, and that sum is used only while one of them is in the period.
    decimal_amount = col(AMOUNT).try_cast("decimal(26, 10)")
    overflow_amount = when(decimal_amount.isNull(), finite_or_null(col(AMOUNT)))
    deltas = {
        "hour": build_delta(_ENTERS, _LEAVES_HOUR, lit(1)),
        "day": build_delta(_ENTERS, _LEAVES_DAY, lit(1)),
        "month": build_delta(_ENTERS, _LEAVES_MONTH, lit(1)),
        "exact": build_delta(_ENTERS, _LEAVES_MONTH, decimal_amount),
        "huge": build_delta(_ENTERS, _LEAVES_MONTH, overflow_amount),
        "n_huge": build_delta(
            _ENTERS, _LEAVES_MONTH, overflow_amount.isNotNull().cast("int")
        ),
        "merchants": build_delta(
            _SHOWS_MERCHANT, _LEAVES_DAY, has_merchant.cast("int")
        ),
    }
    running_df = with_running_aggregates(
        df.select("*", inline(events)),
        [ACCOUNT],
        _EVENT_ORDER,
        sums=deltas,
        lasts={"last_second": when(_is_event(_ENTERS), txn_second)},
    )
    overflow_sum = when(col("n_huge_before") > 0, col("huge_before")).otherwise(0.0)
    return running_df.filter("looks").select(
        TXN_ID,
        col("hour_before").alias("n_last_hour"),
        col("day_before").alias("n_last_day"),
        col("month_before").alias("n_last_30_days"),
        (F.round("exact_before", 2).cast("double") + overflow_sum).alias(
            "amount_last_30_days"
        ),
        col("merchants_before").alias("n_merchants_last_day"),
        (txn_second - col("last_second")).alias("seconds_since_last"),
        when(has_merchant, col("visits_before")).alias("n_before_at_merchant"),
    )
