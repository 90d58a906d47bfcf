"""Queries that run a streaming job to completion over stored input and return its saved output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsieve.learning.classifier import PREDICTION, PROBABILITY
from cardsieve.plans.models import SCORES, publish_model
from cardsieve.queries import sql_parts as sql
from cardsieve.queries.tables import (
    card_txns,
    prepare_feature_input,
    resolve_output_dir,
    open_output_store,
    read_table,
    txn_feed,
)
from cardsieve.runtime import scratch_scope
from cardsieve.schema import TXN_ID
from cardsieve.sources.landing import export_key, export_key_from_path, land_lines
from cardsieve.sources.records import FILE
from cardsieve.sources.store import Store
from cardsieve.streaming import (
    confusion,
    deduplicate,
    ingest,
    instruments,
    scoring,
    sessions,
)
from cardsieve.streaming.replay import replay

_DELIVERIES = f"""
deliveries AS (
    SELECT DISTINCT *, coalesce(received_at > ts + INTERVAL 24 HOURS, false) AS late
    FROM ({sql.parsed_table_sql("txn_feed")})
)"""


def stream_load_json_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the JSON Lines exports as a file stream, and report line counts per file."""
    lines_df = read_table(spark, data_dir, "txn_json_lines")
    store = open_output_store(spark, out_dir)
    landing_store = Store(spark, store.root.path("landed"))
    if not landing_store.latest().number:
        with landing_store.update() as update:
            land_lines(lines_df, update.new_folder("inbox"))
    writer = ingest.load_json_lines_stream(
        landing_store.latest().folder("inbox"), store
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    report_df = ingest.load_report(
        store, export_key_from_path(col(FILE)).alias("export")
    )
    files_df = lines_df.select("file_name").distinct()
    return files_df.join(report_df, export_key(col("file_name")) == col("export")).drop(
        "export"
    )


def stream_deduplicate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove reversals and multi-swipes from a feed with out-of-order and duplicate deliveries."""
    store = open_output_store(spark, out_dir)
    replay(txn_feed(spark, data_dir), deduplicate.deduplicate_stream, store)
    deduplicate.settle_waiting_rows(store)
    return store.read(deduplicate.OUTCOMES_TABLE)


STREAM_DEDUPLICATE_SQL = f"""
WITH {_DELIVERIES},
timely AS (SELECT txn_id, {sql.RECORD_COLUMNS} FROM deliveries WHERE NOT bad_time AND NOT late),
{sql.build_cleaning_ctes("timely")}
SELECT txn_id,
       CASE WHEN reverses THEN 'reversal' WHEN gap BETWEEN 1 AND 180 THEN 'multi_swipe'
            ELSE 'kept' END AS outcome,
       if(gap <= 180, gap, 0) AS gap_seconds
FROM gapped
UNION ALL
SELECT txn_id, if(bad_time, 'malformed_time', 'late'), NULL FROM deliveries WHERE bad_time OR late
"""


def stream_repeat_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize the feed's repeated charges using a 30-minute inactivity gap."""
    store = open_output_store(spark, out_dir)
    replay(txn_feed(spark, data_dir), sessions.repeat_sessions_stream, store)
    sessions.close_open_sessions(store)
    return store.read(sessions.SESSIONS_TABLE)


STREAM_REPEAT_SESSIONS_SQL = f"""
WITH {_DELIVERIES},
breaks AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY {sql.KEY} ORDER BY ts, txn_id)
                  >= INTERVAL 30 MINUTES AS is_break
    FROM deliveries WHERE keyed AND ts IS NOT NULL AND NOT late
),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY {sql.KEY} ORDER BY ts, txn_id) AS run
    FROM breaks
)
SELECT first(txn_id ORDER BY ts, txn_id) AS first_txn_id, {sql.KEY}, min(ts) AS started_at,
       max(ts) AS ended_at, count(*) AS n_txns, count(*) FILTER (reverses) AS n_reversals
FROM numbered GROUP BY {sql.KEY}, run HAVING count(*) > 1
"""


def stream_shared_instruments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a known payment card is first used by another account."""
    store = open_output_store(spark, out_dir)
    instruments.seed_known_pairs(card_txns(spark, data_dir), store)
    replay(txn_feed(spark, data_dir), instruments.shared_instruments_stream, store)
    return store.read(instruments.ALERTS_TABLE)


STREAM_SHARED_INSTRUMENTS_SQL = f"""
WITH uses AS (
    SELECT txn_id, {sql.INSTRUMENT_ID} AS payment_instrument_id, account_number, received_at
    FROM (FROM txn_feed UNION ALL BY NAME FROM card_txns)
    WHERE current_exp_date IS NOT NULL AND account_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_instrument_id, account_number
                               ORDER BY received_at NULLS FIRST, txn_id) = 1
)
SELECT *, row_number() OVER (PARTITION BY payment_instrument_id
                             ORDER BY received_at NULLS FIRST, txn_id) - 1 AS n_accounts_before
FROM uses QUALIFY n_accounts_before > 0 AND received_at IS NOT NULL
"""


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a daily confusion matrix for the risk score, including late transactions."""
    store = open_output_store(spark, out_dir)
    replay(txn_feed(spark, data_dir), confusion.daily_confusion_stream, store)
    return store.read(confusion.DAILY_COUNTS_TABLE)


STREAM_DAILY_CONFUSION_SQL = f"""
WITH {_DELIVERIES}
SELECT ts::DATE AS txn_date, {sql.CONFUSION_COUNTS_SQL}, count(*) - tn - fp - fn - tp AS n_unjudged
FROM deliveries WHERE ts IS NOT NULL GROUP BY txn_date
"""


def stream_score_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then use it to score the feed's transactions as they arrive."""
    output_root = resolve_output_dir(spark, out_dir)
    model_store = Store(spark, f"{output_root}/model")
    score_store = Store(spark, f"{output_root}/scored")
    if not model_store.latest().number:
        with scratch_scope(spark):
            publish_model(prepare_feature_input(spark, data_dir), model_store)
    replay(
        txn_feed(spark, data_dir),
        partial(scoring.score_stream, models=model_store),
        score_store,
    )
    return score_store.read(SCORES).select(TXN_ID, PROBABILITY, PREDICTION)
