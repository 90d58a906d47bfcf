"""Alert when a known payment card is used by an additional account.

Tables: `pairs` (every known card and account pair) and `alerts`. Pairs never expire and are seeded
from the full transaction history, so they are stored in an append-only table. The table is bucketed
by card, and each batch reads only the buckets for its own cards. A redelivered row's pair is
already known, so no separate deduplication state is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.operators.instruments import INSTRUMENT_ID, with_instrument_id
from cardsieve.operators.ordered import with_running_aggregates
from cardsieve.operators.skew import join_lookup
from cardsieve.runtime import cached, checkpoint
from cardsieve.schema import ACCOUNT, RECEIVED_AT, TXN_ID
from cardsieve.sources.store import Store, Update, Version, get_partition_labels
from cardsieve.streaming.sink import store_writer

PAIRS_TABLE = "pairs"
ALERTS_TABLE = "alerts"

_PAIR_COLUMNS = [INSTRUMENT_ID, ACCOUNT]
_N_BUCKETS_KEY = "n_buckets"
_PAIRS_PER_BUCKET = 100_000
_MAX_BUCKETS = 16_384


def seed_known_pairs(
    history_df: DataFrame, store: Store, n_buckets: int | None = None
) -> None:
    """Seed `pairs` from historical transactions, unless the store is already initialized."""
    if store.latest().number:
        return
    pairs_df = checkpoint(
        with_instrument_id(history_df).select(_PAIR_COLUMNS).dropna().distinct()
    )
    with store.update() as update:
        default_n_buckets = min(pairs_df.count() // _PAIRS_PER_BUCKET + 1, _MAX_BUCKETS)
        update.notes[_N_BUCKETS_KEY] = n_buckets or default_n_buckets
        update.append_parts(PAIRS_TABLE, pairs_df, _bucket_id(update))


def _bucket_id(version: Version) -> Column:
    return pmod(xxhash64(INSTRUMENT_ID), lit(version.notes[_N_BUCKETS_KEY]))


def shared_instruments_stream(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Emit one alert per pair, on the first use of a known card by an additional account."""
    store.latest().require(PAIRS_TABLE)
    txns_df = (
        with_instrument_id(feed).select(TXN_ID, RECEIVED_AT, *_PAIR_COLUMNS).dropna()
    )
    return store_writer(txns_df, store, _process_batch)


def _process_batch(batch: DataFrame, update: Update) -> None:
    cards_df = checkpoint(
        batch.select(INSTRUMENT_ID, lit(True).alias("in_batch")).distinct()
    )
    candidate_pairs_df = update.read(
        PAIRS_TABLE, get_partition_labels(cards_df, _bucket_id(update))
    )
    known_pairs_df = join_lookup(
        candidate_pairs_df, cards_df, [INSTRUMENT_ID], spread_by=ACCOUNT
    ).filter("in_batch")
    # Known pairs have a null `received_at`, so they sort before every row in the batch.
    first_uses_df = checkpoint(
        known_pairs_df.select(_PAIR_COLUMNS)
        .unionByName(batch, allowMissingColumns=True)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.min(struct(RECEIVED_AT, TXN_ID)).alias("first"))
        .select(*_PAIR_COLUMNS, "first.*")
    )
    running_counts_df = with_running_aggregates(
        first_uses_df,
        [INSTRUMENT_ID],
        [RECEIVED_AT, TXN_ID, ACCOUNT],
        sums={"n_accounts": lit(1)},
    )
    with cached(running_counts_df.filter(col(RECEIVED_AT).isNotNull())) as new_pairs_df:
        alerts_df = new_pairs_df.filter(col("n_accounts_before") > 0)
        update.append(
            ALERTS_TABLE,
            alerts_df.select(TXN_ID, *_PAIR_COLUMNS, RECEIVED_AT, "n_accounts_before"),
        )
        update.append_parts(
            PAIRS_TABLE, new_pairs_df.select(_PAIR_COLUMNS), _bucket_id(update)
        )
        update.flush()
