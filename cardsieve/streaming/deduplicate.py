"""Clean and deduplicate the live feed.

A row cannot be classified on arrival, since an earlier swipe may arrive out of order. It is buffered
in a table until the watermark passes its event time, then classified by the batch operator, which
handles hot keys that per-key streaming state could not. Each row is buffered at most once.

Tables: `transactions` (retained rows), `quarantine` (malformed, late and delayed rows),
`outcomes` (one row per transaction) and `waiting` (buffered rows).
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.functions.cards import is_reversal
from cardsieve.functions.times import TIME_FORMATS
from cardsieve.operators.cleaning import (
    KEPT,
    MALFORMED_TIME,
    MULTI_SWIPE,
    OUTCOME,
    REVERSAL,
    SwipeRule,
    cast_to_clean_schema,
)
from cardsieve.operators.gaps import (
    GAP,
    CLOCK_SECOND,
    has_complete_key,
    transaction_second,
    with_previous_charge,
)
from cardsieve.operators.parsing import is_malformed
from cardsieve.plans.rules import save_rule, saved_rule, resolve_rule
from cardsieve.plans.workspace import QUARANTINE, TRANSACTIONS
from cardsieve.runtime import cached
from cardsieve.schema import TXN_ID
from cardsieve.sources.store import Store, Update
from cardsieve.streaming.feed import (
    END_OF_INPUT_WATERMARK,
    WATERMARK_KEY,
    drop_redeliveries,
    classify_lateness,
    next_watermark,
)
from cardsieve.streaming.sink import store_writer

OUTCOMES_TABLE = "outcomes"
PENDING_TABLE = "waiting"

_PENDING_MAX_SECONDS_KEY = "last_second_of_waiting_part"


def deduplicate_stream(
    feed: DataFrame, store: Store, rule: SwipeRule | None = None
) -> DataStreamWriter:
    """Remove redeliveries, reversals and multi-swipes. A store's rule is fixed on its first run."""
    return store_writer(
        feed, store, partial(_process_batch, rule=resolve_rule(store.latest(), rule))
    )


def settle_waiting_rows(store: Store) -> None:
    """Finalize all pending rows. Call this only after the input has permanently ended."""
    if store.latest().number:
        with store.update() as update:
            _finalize_before_watermark(
                update, _read_pending_rows(update), END_OF_INPUT_WATERMARK
            )


def _process_batch(batch: DataFrame, update: Update, rule: SwipeRule) -> None:
    save_rule(update, rule)
    batch = drop_redeliveries(batch, update)
    watermark, max_second = batch.agg(
        next_watermark(update), F.max(transaction_second(batch))
    ).first()
    malformed_reason = when(is_malformed(batch, TIME_FORMATS), MALFORMED_TIME)
    reason = coalesce(classify_lateness(batch, update), malformed_reason)
    rejected_df = batch.withColumn("reason", reason).filter(reason.isNotNull())
    # Rows that cannot match any other get a null `clock_second` and are finalized immediately.
    valid_df = cast_to_clean_schema(batch.filter(reason.isNull()))
    event_second = when(
        has_complete_key(valid_df, rule.keys), transaction_second(valid_df)
    )
    valid_df = valid_df.withColumn(CLOCK_SECOND, event_second)

    candidates_df = valid_df.withColumn("is_open", lit(True))
    if PENDING_TABLE in update.tables:
        candidates_df = _read_pending_rows(update).unionByName(candidates_df)
    update.append(QUARANTINE, rejected_df)
    partition = str(update.number)
    update.append(
        PENDING_TABLE,
        valid_df.filter(col(CLOCK_SECOND) >= watermark - rule.max_gap_s),
        label=partition,
    )
    update.notes.setdefault(_PENDING_MAX_SECONDS_KEY, {})[partition] = max_second or 0
    _finalize_before_watermark(
        update,
        candidates_df,
        watermark,
        rejected_df.select(TXN_ID, "reason", lit(None).cast("bigint")),
    )


def _read_pending_rows(update: Update) -> DataFrame:
    """Return the pending rows (`is_open`) and the finalized rows they may duplicate."""
    watermark = update.notes[WATERMARK_KEY]
    buffered_df = update.read(PENDING_TABLE).filter(
        col(CLOCK_SECOND) >= watermark - saved_rule(update).max_gap_s
    )
    return buffered_df.withColumn("is_open", col(CLOCK_SECOND) >= watermark)


def _finalize_before_watermark(
    update: Update,
    candidates_df: DataFrame,
    watermark: int,
    rejected_df: DataFrame | None = None,
) -> None:
    """Classify and write the pending rows before `watermark`, then advance the stored watermark."""
    ready_df = candidates_df.filter(
        col(CLOCK_SECOND).isNull() | (col(CLOCK_SECOND) < watermark)
    )
    rule = saved_rule(update)
    outcome = when(is_reversal(), REVERSAL).when(rule.is_multi_swipe(), MULTI_SWIPE)
    classified_df = (
        with_previous_charge(ready_df, rule.max_gap_s, rule.keys)
        .filter("is_open")
        .select(
            *ready_df.columns,
            outcome.otherwise(KEPT).alias(OUTCOME),
            zeroifnull(GAP).alias(GAP)
        )
    )
    with cached(classified_df):
        outcomes_df = classified_df.select(TXN_ID, OUTCOME, GAP)
        update.append(
            OUTCOMES_TABLE,
            outcomes_df if rejected_df is None else outcomes_df.union(rejected_df),
        )
        clean_df = classified_df.filter(col(OUTCOME) == KEPT)
        update.append(
            TRANSACTIONS, clean_df.drop(CLOCK_SECOND, "is_open", GAP, OUTCOME)
        )
        update.flush()

    max_seconds = update.notes[_PENDING_MAX_SECONDS_KEY]
    cutoff = watermark - rule.max_gap_s
    retained = {
        partition: max_second
        for partition, max_second in max_seconds.items()
        if max_second >= cutoff
    }
    update.forget(PENDING_TABLE, max_seconds.keys() - retained.keys())
    update.notes.update({WATERMARK_KEY: watermark, _PENDING_MAX_SECONDS_KEY: retained})
