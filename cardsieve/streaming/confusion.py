"""Maintain a daily confusion matrix for the network's risk score from the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.operators.metrics import confusion_counts, has_label_and_score
from cardsieve.operators.parsing import transaction_time
from cardsieve.schema import LABEL, RECEIVED_AT, RISK_SCORE, TXN_ID
from cardsieve.sources.store import Store, Update
from cardsieve.streaming.feed import drop_redeliveries
from cardsieve.streaming.sink import store_writer

DAILY_COUNTS_TABLE = "days"

_DATE = "txn_date"


def daily_confusion_stream(feed: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert the counts for each affected date into the store's `days` table.

    Rows are counted by event date, no matter how late they arrive.
    """
    txn_date = transaction_time(feed).cast("date").alias(_DATE)
    txns_df = feed.select(TXN_ID, RECEIVED_AT, txn_date, LABEL, RISK_SCORE)
    return store_writer(txns_df.filter(col(_DATE).isNotNull()), store, _upsert)


def _upsert(batch: DataFrame, update: Update) -> None:
    count_exprs = (
        *confusion_counts(),
        count_if(~has_label_and_score()).alias("n_unjudged"),
    )
    daily_df = drop_redeliveries(batch, update).groupBy(_DATE).agg(*count_exprs)
    if DAILY_COUNTS_TABLE in update.tables:
        sum_exprs = (F.sum(name).alias(name) for name in daily_df.columns[1:])
        daily_df = (
            update.read(DAILY_COUNTS_TABLE)
            .union(daily_df)
            .groupBy(_DATE)
            .agg(*sum_exprs)
        )
    update.replace(DAILY_COUNTS_TABLE, daily_df)
