"""Queries for repeated charges and payment cards shared across accounts."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import (
    gaps,
    histograms,
    instruments,
    repeats,
    sketches,
    sorting,
)
from cardsieve.operators.cleaning import deduplicate
from cardsieve.operators.ordered import with_position, write_in_order
from cardsieve.queries import sql_parts as sql
from cardsieve.queries.tables import card_txns, open_output_store
from cardsieve.runtime import checkpoint
from cardsieve.schema import REPEAT_KEY, TIME, TXN_ID


def sort_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all rows sorted by account, merchant, amount and time; return each row's position."""
    with open_output_store(spark, out_dir).update() as update:
        sorted_df = sorting.sort_transactions(card_txns(spark, data_dir))
        written_df = write_in_order(sorted_df, update.new_folder("sorted"))
    return with_position(written_df, "sort_position").select(TXN_ID, "sort_position")


SORT_TRANSACTIONS_SQL = f"""
SELECT txn_id,
       row_number() OVER (ORDER BY account_number NULLS LAST, merchant_name NULLS LAST,
                          transaction_amount NULLS LAST, ts NULLS LAST, txn_id) AS sort_position
FROM ({sql.parsed_table_sql("card_txns")})
"""


def recurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each account was charged the same amount by the same merchant."""
    return gaps.recurrence_counts(card_txns(spark, data_dir))


RECURRENCE_COUNTS_SQL = f"""
SELECT {sql.KEY}, count(*) AS merchant_recurrence_count
FROM ({sql.parsed_table_sql("card_txns")}) WHERE keyed GROUP BY ALL
"""


def with_recurrence_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the number of charges with the same repeat key to every loaded transaction."""
    return gaps.with_recurrence_count(card_txns(spark, data_dir))


WITH_RECURRENCE_COUNT_SQL = f"""
SELECT card_txns.*, merchant_recurrence_count
FROM card_txns LEFT JOIN ({RECURRENCE_COUNTS_SQL}) USING ({sql.KEY})
"""


def frequent_repeat_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent (account, merchant, amount) keys using a sketch."""
    return sketches.frequent_repeat_keys(card_txns(spark, data_dir))


def swipe_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's recurrence count and time since the previous matching charge."""
    charges_df = card_txns(spark, data_dir).select(TXN_ID, *REPEAT_KEY, TIME)
    return gaps.with_swipe_gap(charges_df).drop(*REPEAT_KEY, TIME)


SWIPE_GAPS_SQL = f"""
WITH {sql.CLEANING_CTES}
SELECT txn_id,
       CASE WHEN keyed THEN count(*) OVER (PARTITION BY {sql.KEY}) END AS merchant_recurrence_count,
       gap AS multi_swipe_diff_seconds,
       CASE WHEN merchant_recurrence_count > 1 THEN gap END AS merchant_recurrence_diff_seconds
FROM gapped
"""


def short_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the charges that repeat an earlier one within 30 minutes."""
    return repeats.short_repeats(card_txns(spark, data_dir))


SHORT_REPEATS_SQL = f"""
WITH {sql.CLEANING_CTES}
SELECT txn_id, previous_txn_id, {sql.KEY}, transaction_type, gap AS gap_seconds,
       gap <= 180 AS is_multi_swipe
FROM gapped WHERE gap BETWEEN 1 AND 1799
"""


def swipe_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of swipe gaps under 30 minutes, to evaluate the multi-swipe threshold."""
    return histograms.swipe_gap_histogram(card_txns(spark, data_dir))


SWIPE_GAP_HISTOGRAM_SQL = f"""
WITH {sql.CLEANING_CTES},
ranged AS (
    SELECT gap, min(gap) OVER () AS low, max(gap) OVER () AS high
    FROM gapped WHERE gap BETWEEN 1 AND 1799
),
binned AS (
    SELECT gap, if(low = high, 150, least(300 * (gap - low) // (high - low), 299)) AS bin
    FROM ranged
),
bins AS (
    SELECT unnest(range(300)) AS bin, low - if(low = high, 0.5, 0)::DOUBLE AS start,
           greatest(high - low, 1) AS span
    FROM (SELECT DISTINCT low, high FROM ranged)
)
SELECT bin::INTEGER AS bin, start + bin * span / 300 AS lo, start + (bin + 1) * span / 300 AS hi,
       count(gap) AS n
FROM bins LEFT JOIN binned USING (bin) GROUP BY ALL
"""


def multi_swipe_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive multi-swipes into bursts and total the duplicate charges in each."""
    return repeats.multi_swipe_bursts(card_txns(spark, data_dir))


MULTI_SWIPE_BURSTS_SQL = f"""
WITH {sql.CLEANING_CTES},
numbered AS (
    SELECT *, count(*) FILTER (gap NOT BETWEEN 1 AND 180)
                  OVER (PARTITION BY {sql.KEY} ORDER BY ts, txn_id) AS burst
    FROM gapped WHERE keyed AND ts IS NOT NULL
)
SELECT arg_min(txn_id, ts) AS first_txn_id, arg_max(txn_id, ts) AS last_txn_id, {sql.KEY},
       min(ts) AS started_at, date_diff('second', min(ts), max(ts)) AS duration_seconds,
       count(*) - 1 AS n_repeats, n_repeats * transaction_amount AS repeated_amount
FROM numbered GROUP BY {sql.KEY}, burst HAVING count(*) > 1
"""


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to its original charge, and flag unmatched and repeated reversals."""
    return repeats.match_reversals(card_txns(spark, data_dir))


MATCH_REVERSALS_SQL = f"""
WITH timed AS ({sql.parsed_table_sql("card_txns")}),
paired AS (
    SELECT txn_id, ts, reverses,
           CASE WHEN keyed AND ts IS NOT NULL THEN
               max({{'ts': ts, 'txn_id': txn_id}}) FILTER (NOT reverses)
                   OVER (PARTITION BY {sql.KEY} ORDER BY ts NULLS LAST, txn_id) END AS original
    FROM timed
)
SELECT txn_id, original.txn_id AS original_txn_id,
       date_diff('second', original.ts, ts) AS delay_seconds,
       CASE WHEN original IS NULL THEN 'unmatched'
            WHEN row_number() OVER (PARTITION BY original ORDER BY ts, txn_id) = 1 THEN 'matched'
            ELSE 'repeated' END AS status
FROM paired WHERE reverses
"""


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the intervals between recurring charges, such as subscriptions, after cleaning."""
    charges_df = deduplicate(card_txns(spark, data_dir)).select(
        TXN_ID, *REPEAT_KEY, TIME
    )
    return repeats.recurring_charges(checkpoint(charges_df))


RECURRING_CHARGES_SQL = f"""
WITH {sql.CLEANING_CTES},
spaced AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY {sql.KEY} ORDER BY ts), ts) AS pause
    FROM clean WHERE keyed AND ts IS NOT NULL
)
SELECT {sql.KEY}, count(*) AS n_charges, min(ts) AS first_at, max(ts) AS last_at,
       min(pause) AS min_interval, max(pause) AS max_interval, median(pause) AS median_interval
FROM spaced GROUP BY ALL HAVING count(*) > 1
"""


def with_instrument_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the payment instrument ID to every transaction, to look up a shared card's charges."""
    return instruments.with_instrument_id(card_txns(spark, data_dir))


WITH_INSTRUMENT_ID_SQL = (
    f"SELECT *, {sql.INSTRUMENT_ID} AS payment_instrument_id FROM card_txns"
)


def accounts_per_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct accounts per card in the cleaned transactions, and flag shared cards."""
    return instruments.accounts_per_instrument(deduplicate(card_txns(spark, data_dir)))


ACCOUNTS_PER_INSTRUMENT_SQL = f"""
WITH {sql.CLEANING_CTES}
SELECT {sql.INSTRUMENT_ID} AS payment_instrument_id, count(*) AS n_txns,
       count(DISTINCT account_number) AS n_accounts, n_accounts > 1 AS is_shared
FROM clean WHERE current_exp_date IS NOT NULL GROUP BY payment_instrument_id
"""


def shared_instrument_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account rings: connected components of accounts linked by shared payment cards."""
    return instruments.shared_instrument_rings(deduplicate(card_txns(spark, data_dir)))


SHARED_INSTRUMENT_RINGS_SQL = f"""
WITH RECURSIVE {sql.CLEANING_CTES},
uses AS (
    SELECT DISTINCT account_number,
           card_last4_digits || ':' || card_cvv || ':' || current_exp_date AS card
    FROM clean WHERE account_number IS NOT NULL AND card IS NOT NULL
),
shared AS (SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY card) > 1),
reach AS (
    SELECT account_number, account_number AS other FROM shared
    UNION
    SELECT reach.account_number, far.account_number
    FROM reach
    JOIN shared AS near ON near.account_number = reach.other JOIN shared AS far USING (card)
),
members AS (SELECT account_number, min(other) AS ring_id FROM reach GROUP BY ALL),
rings AS (
    SELECT ring_id, count(DISTINCT account_number) AS ring_size,
           count(DISTINCT card) AS n_shared_instruments
    FROM members JOIN shared USING (account_number) GROUP BY ALL
)
SELECT * FROM members JOIN rings USING (ring_id)
"""
