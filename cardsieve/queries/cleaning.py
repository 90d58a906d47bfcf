"""Queries that remove reversals and multi-swipes, and keep the clean table up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsieve.operators import cleaning
from cardsieve.plans import merge, months
from cardsieve.plans.clean import run_clean
from cardsieve.plans.workspace import TRANSACTIONS
from cardsieve.queries import sql_parts as sql
from cardsieve.queries.tables import (
    card_txns,
    create_loaded_workspace,
    open_output_store,
    txn_feed,
)
from cardsieve.schema import RECEIVED_AT, TXN_ID


def clean_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove reversals and multi-swipes from the loaded transactions, and save the clean table."""
    workspace = create_loaded_workspace(spark, data_dir, out_dir)
    run_clean(workspace)
    return workspace.clean.read(TRANSACTIONS)


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated transactions for use in downstream queries, without writing output."""
    return cleaning.deduplicate(card_txns(spark, data_dir))


CLEAN_TRANSACTIONS_SQL = (
    f"WITH {sql.CLEANING_CTES} SELECT txn_id, {sql.RECORD_COLUMNS} FROM clean"
)
DEDUPLICATE_SQL = CLEAN_TRANSACTIONS_SQL


def drop_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop reversals from the loaded transactions, leaving all other rows unchanged."""
    return cleaning.drop_reversals(card_txns(spark, data_dir))


DROP_REVERSALS_SQL = (
    "SELECT * FROM card_txns WHERE transaction_type IS DISTINCT FROM 'REVERSAL'"
)


def drop_multi_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows that repeat a charge within three minutes, regardless of transaction type."""
    return cleaning.drop_multi_swipes(card_txns(spark, data_dir))


DROP_MULTI_SWIPES_SQL = f"""
WITH {sql.CLEANING_CTES}
SELECT * FROM card_txns WHERE txn_id NOT IN (SELECT txn_id FROM gapped WHERE gap BETWEEN 1 AND 180)
"""


def deduplicate_same_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate with a stricter rule that also drops duplicates within the same second."""
    strict_rule = cleaning.SwipeRule(drop_same_instant=True)
    return cleaning.deduplicate(card_txns(spark, data_dir), strict_rule)


DEDUPLICATE_SAME_INSTANT_SQL = f"""
WITH {sql.CLEANING_CTES}
SELECT txn_id, {sql.RECORD_COLUMNS} FROM clean
WHERE NOT (keyed AND ts IS NOT NULL AND previous_txn_id IS NOT NULL AND gap = 0)
"""


def dedupe_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile row counts and amounts by cleaning outcome. Saves the `removed` rows."""
    transactions = card_txns(spark, data_dir)
    store = open_output_store(spark, out_dir)
    is_removed = col(cleaning.OUTCOME) != cleaning.KEPT
    with store.update() as update:
        update.replace(
            "removed", cleaning.with_outcome(transactions).filter(is_removed)
        )
    return cleaning.dedupe_audit(transactions, store.read("removed"))


DEDUPE_AUDIT_SQL = f"""
WITH {sql.CLEANING_CTES},
judged AS (
    SELECT *, unnest(['all', CASE WHEN bad_time THEN 'malformed_time' WHEN reverses THEN 'reversal'
                                  WHEN gap BETWEEN 1 AND 180 THEN 'multi_swipe' ELSE 'kept' END
                     ]) AS outcome
    FROM gapped
)
SELECT outcome, count(txn_id) AS n_rows, count(DISTINCT account_number) AS n_accounts,
       count(*) FILTER (is_fraud) AS n_fraud, {sql.sum_amount_sql()} AS total_amount
FROM unnest(['malformed_time', 'reversal', 'multi_swipe', 'kept', 'all']) AS outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
"""


def gap_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each multi-swipe gap threshold from 30 seconds to 30 minutes would remove."""
    return cleaning.gap_threshold_sweep(card_txns(spark, data_dir))


GAP_THRESHOLD_SWEEP_SQL = f"""
WITH {sql.CLEANING_CTES},
tried AS (
    SELECT gap, is_fraud, transaction_amount, unnest(range(30, 1801, 30)) AS max_gap
    FROM gapped WHERE NOT bad_time AND NOT reverses
)
SELECT max_gap::INTEGER AS max_gap_seconds,
       count(*) FILTER (gap BETWEEN 1 AND max_gap) AS n_removed,
       count(*) FILTER (gap BETWEEN 1 AND max_gap AND is_fraud) AS n_fraud_removed,
       {sql.sum_amount_sql("gap BETWEEN 1 AND max_gap")} AS amount_removed,
       count(*) FILTER (gap NOT BETWEEN 1 AND max_gap) AS n_kept
FROM range(30, 1801, 30) AS limits(max_gap) LEFT JOIN tried USING (max_gap)
GROUP BY max_gap
"""


def duplicates_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate multi-swipes and reversals by merchant to find the main sources of duplicates."""
    return cleaning.duplicates_by_merchant(card_txns(spark, data_dir))


DUPLICATES_BY_MERCHANT_SQL = f"""
WITH {sql.CLEANING_CTES}
SELECT merchant_name, count(*) AS n_txns,
       count(*) FILTER (reverses) AS n_reversals, count(*) FILTER (swipe) AS n_multi_swipes,
       {sql.sum_amount_sql("reverses")} AS reversal_amount, {sql.sum_amount_sql("swipe")} AS multi_swipe_amount,
       count(DISTINCT account_number) FILTER (swipe) AS n_accounts_swiped,
       (n_reversals + n_multi_swipes) / n_txns AS duplicate_share
FROM (SELECT *, NOT reverses AND gap BETWEEN 1 AND 180 AS swipe FROM gapped)
WHERE merchant_name IS NOT NULL
GROUP BY merchant_name
"""


def merge_feed_into_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the clean table in batches, revising earlier deduplication results."""
    store = open_output_store(spark, out_dir)
    merge.init_clean_table(card_txns(spark, data_dir), store)
    merge.merge_feed(txn_feed(spark, data_dir), store)
    return merge.read_clean(store.latest()).drop(RECEIVED_AT)


MERGE_FEED_INTO_CLEAN_SQL = f"""
WITH merged AS (
    SELECT *, false AS from_feed FROM card_txns ANTI JOIN txn_feed USING (txn_id)
    UNION ALL
    SELECT DISTINCT * EXCLUDE (received_at), true FROM txn_feed
),
{sql.build_cleaning_ctes("merged")}
SELECT txn_id, {sql.RECORD_COLUMNS}, from_feed FROM clean
"""


def rebuild_clean_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Rebuild one monthly partition of the clean table, and return counts per month.

    `month` defaults to the latest month. If the store is empty, all partitions are built first.
    """
    transactions = card_txns(spark, data_dir)
    store = open_output_store(spark, out_dir)
    if not store.latest().number:
        months.build_month_partitions(transactions, store)
    months.rebuild_month(
        transactions, store, month or months.latest_month(transactions)
    )
    return months.month_report(transactions, store)


REBUILD_CLEAN_MONTHS_SQL = f"""
WITH {sql.CLEANING_CTES}
SELECT coalesce(strftime(ts, '%Y-%m'), 'unknown') AS txn_month, count(*) AS n_input,
       count(*) FILTER (txn_id IN (SELECT txn_id FROM clean)) AS n_clean,
       count(*) FILTER (gap BETWEEN 1 AND 180 AND month(ts - to_seconds(gap)) <> month(ts))
           AS n_border_swipes
FROM gapped WHERE NOT bad_time
GROUP BY txn_month
"""
