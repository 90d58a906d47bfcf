"""Sessionize identical charges on the live feed, using a 30-minute inactivity gap.

Tables: `sessions` (closed sessions with at least two charges) and `open` (one summary row per
session that a future row could still extend or merge with another). Spark's `session_window` is
not used because it closes sessions by event time (see `streaming.feed`) and does not flush them
when the input ends.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.functions.cards import is_reversal
from cardsieve.functions.times import from_clock_seconds, time_bucket
from cardsieve.operators.gaps import has_key_and_time, transaction_second
from cardsieve.operators.repeats import REPEAT_WINDOW_S
from cardsieve.plans.workspace import QUARANTINE
from cardsieve.runtime import cached
from cardsieve.schema import RECEIVED_AT, REPEAT_KEY, TIME, TXN_ID, TYPE
from cardsieve.sources.store import Store, Update
from cardsieve.streaming.feed import (
    END_OF_INPUT_WATERMARK,
    WATERMARK_KEY,
    drop_redeliveries,
    classify_lateness,
    next_watermark,
)
from cardsieve.streaming.sink import store_writer

SESSIONS_TABLE = "sessions"
OPEN_SESSIONS_TABLE = "open"


def repeat_sessions_stream(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Write each closed session exactly once, and quarantine late and delayed charges."""
    charges_df = feed.select(TXN_ID, RECEIVED_AT, *REPEAT_KEY, TIME, TYPE)
    return store_writer(charges_df, store, _process_batch)


def close_open_sessions(store: Store) -> None:
    """Close all open sessions. Call this only after the input has permanently ended."""
    if store.latest().number:
        with store.update() as update:
            _save_sessions(
                update, update.read(OPEN_SESSIONS_TABLE), END_OF_INPUT_WATERMARK
            )


def _process_batch(batch: DataFrame, update: Update) -> None:
    batch = drop_redeliveries(batch, update)
    watermark = batch.agg(next_watermark(update)).first()[0]
    event_second = transaction_second(batch)
    charges_df = batch.filter(has_key_and_time(batch)).withColumn(
        "reason", classify_lateness(batch, update)
    )
    update.append(QUARANTINE, charges_df.filter("reason IS NOT NULL"))
    sessions_df = charges_df.filter("reason IS NULL").select(
        *REPEAT_KEY,
        col(TXN_ID).alias("first_txn_id"),
        event_second.alias("start"),
        event_second.alias("end"),
        lit(1).alias("n_txns"),
        is_reversal().cast("int").alias("n_reversals"),
    )
    if OPEN_SESSIONS_TABLE in update.tables:
        sessions_df = update.read(OPEN_SESSIONS_TABLE).unionByName(sessions_df)
    with cached(_merge_sessions(sessions_df)) as merged_df:
        _save_sessions(update, merged_df, watermark)
        update.flush()


def _aggregate_sessions(sessions_df: DataFrame, group_key: Column) -> DataFrame:
    return (
        sessions_df.groupBy(*REPEAT_KEY, group_key.alias("group"))
        .agg(
            F.min(struct("start", "first_txn_id"))["first_txn_id"].alias(
                "first_txn_id"
            ),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("n_txns").alias("n_txns"),
            F.sum("n_reversals").alias("n_reversals"),
        )
        .drop("group")
    )


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge sessions with the same key that overlap or are less than 30 minutes apart.

    Sessions starting in the same 30-minute bucket always merge, so they are pre-aggregated. The
    window then processes at most 48 rows per key per day, even for hot keys.
    """
    window = Window.partitionBy(*REPEAT_KEY).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = (
        _aggregate_sessions(sessions_df, time_bucket(col("start"), REPEAT_WINDOW_S))
        .withColumn("is_break", col("start") - max_previous_end >= REPEAT_WINDOW_S)
        .withColumn("session", count_if("is_break").over(window))
    )
    return _aggregate_sessions(sessionized_df, col("session"))


def _save_sessions(update: Update, sessions_df: DataFrame, watermark: int) -> None:
    is_closed = col("end") + REPEAT_WINDOW_S <= watermark
    closed_df = sessions_df.filter(is_closed & (col("n_txns") > 1)).select(
        "first_txn_id",
        *REPEAT_KEY,
        from_clock_seconds(col("start")).alias("started_at"),
        from_clock_seconds(col("end")).alias("ended_at"),
        "n_txns",
        "n_reversals",
    )
    update.append(SESSIONS_TABLE, closed_df)
    update.replace(OPEN_SESSIONS_TABLE, sessions_df.filter(~is_closed))
    update.notes[WATERMARK_KEY] = watermark
