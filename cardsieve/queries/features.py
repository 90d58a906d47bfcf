"""Queries that turn transactions into model features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsieve.functions.cycles import ALL_CYCLES
from cardsieve.functions.times import DATE_FORMATS
from cardsieve.learning import inputs
from cardsieve.learning.embeddings import fit_embeddings
from cardsieve.operators import features, history, one_hot, splits
from cardsieve.operators.calendar import (
    CALENDAR_COLUMNS,
    TRUE_PERIODS,
    with_cyclical_encoding,
)
from cardsieve.operators.cleaning import SwipeRule, deduplicate, preview_clean
from cardsieve.plans.clean import run_clean
from cardsieve.plans.features import (
    encode_incoming,
    run_features,
    save_encoding,
    load_encoding,
)
from cardsieve.plans.load import import_table
from cardsieve.plans.models import (
    VECTORS,
    publish_target_encoding,
    with_saved_target_encoding,
)
from cardsieve.plans.stages import run_stages
from cardsieve.plans.workspace import TRANSACTIONS, Workspace
from cardsieve.queries import sql_parts as sql
from cardsieve.queries.tables import (
    card_txns,
    prepare_feature_input,
    read_deduplicated_feed,
    create_loaded_workspace,
    resolve_output_dir,
    open_output_store,
)
from cardsieve.runtime import checkpoint, scratch_scope
from cardsieve.schema import LABEL, TIME, TXN_ID
from cardsieve.sources.store import Store

_PARTS = {"tdom": "day(ts)", "tdow": "(isodow(ts) - 1)", "tmoy": "month(ts)"}
_POINTS = [f"{axis}_{cycle.tag}" for cycle in ALL_CYCLES for axis in ("cos", "sin")]


def _calendar_sql(fit_table: str) -> str:
    angles = {
        tag: f"2 * pi() * {part} / (SELECT nullif(max({part}), 0) FROM {fit_table})"
        for tag, part in _PARTS.items()
    }
    exprs = [f"{part}::INTEGER" for part in _PARTS.values()]
    for function in ("", "cos", "sin"):
        exprs += [f"round({function}({angle}), 9) + 0" for angle in angles.values()]
    return ",\n".join(
        f"{expr} AS {name}" for expr, name in zip(exprs, CALENDAR_COLUMNS)
    )


def _unpivot_categoricals_sql(table: str) -> str:
    return sql.union_all(
        f"SELECT txn_id, '{name}' AS column_name, {name} AS level_value FROM {table}"
        for name in sql.CATEGORICAL_COLUMNS
    )


def _vocabulary_sql(table: str) -> str:
    return f"""
SELECT column_name || '_' || row_number() OVER (
           PARTITION BY column_name ORDER BY level_value IS NULL, first_txn_id) AS indicator, *
FROM (SELECT column_name, level_value, min(txn_id) AS first_txn_id, count(*) AS n_ones
      FROM ({_unpivot_categoricals_sql(table)}) GROUP BY ALL)
QUALIFY count(level_value) OVER (PARTITION BY column_name) BETWEEN 1 AND 5"""


def _indicators_sql(rows: str) -> str:
    """Build CTEs for `rows` and their active one-hot indicators (`marks`), fitted on `clean`."""
    return f"""
fitted AS (SELECT * FROM clean WHERE {sql.valid_dates_sql(*sql.DATE_COLUMNS)}),
vocabulary AS ({_vocabulary_sql("fitted")}),
rows AS ({rows}),
marks AS (
    SELECT txn_id, string_agg(indicator, ',' ORDER BY indicator) AS names
    FROM ({_unpivot_categoricals_sql("rows")}) AS cells JOIN vocabulary
      ON cells.column_name = vocabulary.column_name
     AND cells.level_value IS NOT DISTINCT FROM vocabulary.level_value
    GROUP BY txn_id
)"""


def _encoded_sql(rows: str, leading_columns: str, trailing_columns: str = "") -> str:
    """Build SQL that encodes `rows` with the feature encoding fitted on the clean `card_txns`."""
    return f"""
WITH {sql.CLEANING_CTES}, {_indicators_sql(rows)}
SELECT {leading_columns}, coalesce(entered_cvv = card_cvv, false) AS entered_cvv_match,
       {_calendar_sql("fitted")}, coalesce(names, '') AS indicators, {trailing_columns}
FROM rows LEFT JOIN marks USING (txn_id)
"""


def extract_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the transactions, save the wide feature table, and return its derived columns.

    The one-hot columns depend on the data, so the result lists the active ones in `indicators`.
    """
    workspace = create_loaded_workspace(spark, data_dir, out_dir)
    run_clean(workspace)
    run_features(workspace)
    encoding = load_encoding(workspace.features)
    date_cols = (
        lit(None).cast("date").alias(name) if name in encoding.empty_columns else name
        for name in DATE_FORMATS
    )
    indicators = one_hot.active_indicator_names(encoding.vocabulary).alias("indicators")
    return workspace.features.read(TRANSACTIONS).select(
        TXN_ID, *date_cols, features.CVV_MATCH, *CALENDAR_COLUMNS, indicators, LABEL
    )


EXTRACT_FEATURES_SQL = _encoded_sql(
    "FROM fitted",
    "txn_id, "
    + ", ".join(
        f"({sql.parse_timestamp_sql(name)})::DATE AS {name}"
        for name in sql.DATE_COLUMNS
    ),
    "is_fraud",
)


def encode_new_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a feature encoding on the stored transactions, then apply it to the feed."""
    base_dir = resolve_output_dir(spark, out_dir)
    encoding_store = Store(spark, f"{base_dir}/encoding")
    output_store = Store(spark, f"{base_dir}/encoded")
    with scratch_scope(spark), encoding_store.update() as update:
        encoding = features.FeatureEncoding.fit(prepare_feature_input(spark, data_dir))
        save_encoding(update, encoding)
    encode_incoming(
        read_deduplicated_feed(spark, data_dir), encoding_store, output_store
    )
    indicators = one_hot.active_indicator_names(encoding.vocabulary).alias("indicators")
    return output_store.read(TRANSACTIONS).select(
        TXN_ID, features.CVV_MATCH, *CALENDAR_COLUMNS, indicators
    )


ENCODE_NEW_TRANSACTIONS_SQL = _encoded_sql(
    f"SELECT DISTINCT * FROM ({sql.parsed_table_sql('txn_feed')}) WHERE {sql.valid_dates_sql(*sql.DATETIME_FORMATS)}",
    "txn_id",
)


def with_cvv_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the entered CVV matches the card's CVV for each loaded transaction."""
    return features.with_cvv_match(card_txns(spark, data_dir))


WITH_CVV_MATCH_SQL = """
SELECT *, coalesce(entered_cvv = card_cvv, false) AS entered_cvv_match FROM card_txns
"""


def cyclical_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode each clean row's day, weekday and month as sin/cos. Saves a five-row `preview`."""
    transactions = card_txns(spark, data_dir)
    txn_times = checkpoint(deduplicate(transactions).select(TXN_ID, TIME))
    with open_output_store(spark, out_dir).update() as update:
        update.replace("preview", preview_clean(transactions, txn_times))
    return with_cyclical_encoding(txn_times).drop(TIME)


CYCLICAL_ENCODING_SQL = (
    f"WITH {sql.CLEANING_CTES} SELECT txn_id, {_calendar_sql('clean')} FROM clean"
)


def cyclical_encoding_true_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode hour, day, weekday and month with true periods, so Monday and Sunday don't collide."""
    return with_cyclical_encoding(card_txns(spark, data_dir), TRUE_PERIODS).select(
        TXN_ID, *_POINTS
    )


_TRUE_POINTS = ", ".join(
    f"round({axis}(2 * pi() * {part} / {TRUE_PERIODS[tag]}), 9) + 0 AS {axis}_{tag}"
    for tag, part in {"thod": "hour(ts)", **_PARTS}.items()
    for axis in ("cos", "sin")
)
CYCLICAL_ENCODING_TRUE_PERIODS_SQL = f"""
SELECT txn_id, {_TRUE_POINTS} FROM ({sql.parsed_table_sql("card_txns")})
"""


def rebuild_with_new_settings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rerun with a two-minute gap threshold, then true periods, rebuilding only affected stages."""
    workspace = Workspace(spark, resolve_output_dir(spark, out_dir))
    load = partial(import_table, transactions=card_txns(spark, data_dir))
    run_configs = ({}, {"rule": SwipeRule(max_gap_s=120)}, {"periods": TRUE_PERIODS})
    last_run_by_stage = dict.fromkeys(("loaded", "clean", "features"), 0)
    for run, config in enumerate(run_configs, 1):
        reused = run_stages(workspace, load, until="features", **config)
        last_run_by_stage |= {
            stage: run for stage in last_run_by_stage if not reused[stage]
        }
    indicators = one_hot.active_indicator_names(
        load_encoding(workspace.features).vocabulary
    )
    run_cols = (
        lit(run).alias(f"{stage}_run") for stage, run in last_run_by_stage.items()
    )
    features_df = workspace.features.read(TRANSACTIONS)
    return features_df.select(
        TXN_ID, *_POINTS, indicators.alias("indicators"), *run_cols
    )


REBUILD_WITH_NEW_SETTINGS_SQL = f"""
WITH {sql.build_cleaning_ctes(max_gap_s=120)}, {_indicators_sql("FROM fitted")}
SELECT txn_id, {_TRUE_POINTS}, coalesce(names, '') AS indicators,
       1 AS loaded_run, 2 AS clean_run, 3 AS features_run
FROM rows LEFT JOIN marks USING (txn_id)
"""


def account_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time account features for each clean transaction from prior activity only."""
    return history.account_history_features(deduplicate(card_txns(spark, data_dir)))


ACCOUNT_HISTORY_FEATURES_SQL = f"""
WITH {sql.CLEANING_CTES},
pairs AS (
    SELECT own.txn_id, own.merchant_name AS own_merchant, past.merchant_name,
           past.transaction_amount, date_diff('second', past.ts, own.ts) AS age
    FROM clean AS own
    LEFT JOIN clean AS past ON past.account_number = own.account_number AND past.ts < own.ts
    WHERE own.account_number IS NOT NULL AND own.ts IS NOT NULL
)
SELECT * FROM (SELECT txn_id FROM clean) LEFT JOIN (
    SELECT txn_id,
           count(*) FILTER (age <= 3600) AS n_last_hour,
           count(*) FILTER (age <= 86400) AS n_last_day,
           count(*) FILTER (age <= 2592000) AS n_last_30_days,
           {sql.sum_amount_sql("age <= 2592000")} AS amount_last_30_days,
           count(DISTINCT merchant_name) FILTER (age <= 86400) AS n_merchants_last_day,
           min(age) AS seconds_since_last,
           if(own_merchant IS NULL, NULL, count(*) FILTER (merchant_name = own_merchant))
               AS n_before_at_merchant
    FROM pairs GROUP BY txn_id, own_merchant
) USING (txn_id)
"""


def one_hot_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode low-cardinality string columns, save the table, and return the vocabulary."""
    transactions = card_txns(spark, data_dir)
    vocabulary = one_hot.fit_vocabulary(transactions)
    vocabulary_df = one_hot.vocabulary_table(spark, vocabulary)
    with open_output_store(spark, out_dir).update() as update:
        update.replace(TRANSACTIONS, one_hot.one_hot_encode(transactions, vocabulary))
        update.replace("vocabulary", vocabulary_df)
    return vocabulary_df


ONE_HOT_ENCODE_SQL = _vocabulary_sql("card_txns")


def model_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the label and numeric feature array for each labelled row of the feature table.

    The feature order and the excluded string columns are saved in the store's metadata.
    """
    features_df = features.extract_features(prepare_feature_input(spark, data_dir))
    with open_output_store(spark, out_dir).update() as update:
        update.notes.update(inputs.describe_inputs(features_df))
    return inputs.model_inputs(features_df)


def target_encode_merchants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Target-encode the feed's merchants and categories with saved, smoothed fraud rates."""
    store = open_output_store(spark, out_dir)
    publish_target_encoding(deduplicate(card_txns(spark, data_dir)), store)
    encoded_df = with_saved_target_encoding(
        read_deduplicated_feed(spark, data_dir), store
    )
    return encoded_df.select(TXN_ID, "merchant_code", "category_code")


TARGET_ENCODE_MERCHANTS_SQL = f"""
WITH {sql.CLEANING_CTES},
fitted AS (SELECT *, avg(is_fraud::INTEGER) OVER () AS share FROM clean WHERE is_fraud IS NOT NULL),
merchants AS (
    SELECT merchant_name, (sum(is_fraud::INTEGER) + 20 * max(share)) / (count(*) + 20) AS code
    FROM fitted GROUP BY ALL
),
categories AS (
    SELECT merchant_category_code,
           (sum(is_fraud::INTEGER) + 20 * max(share)) / (count(*) + 20) AS code
    FROM fitted GROUP BY ALL
)
SELECT DISTINCT txn_id,
       coalesce(merchants.code, (SELECT max(share) FROM fitted)) AS merchant_code,
       coalesce(categories.code, (SELECT max(share) FROM fitted)) AS category_code
FROM txn_feed
LEFT JOIN merchants USING (merchant_name) LEFT JOIN categories USING (merchant_category_code)
"""


def embed_high_cardinality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save an embedding per value for string columns with over five distinct values."""
    store = open_output_store(spark, out_dir)
    with scratch_scope(spark), store.update() as update:
        features_df = features.extract_features(prepare_feature_input(spark, data_dir))
        update.replace(VECTORS, fit_embeddings(features_df))
    return store.read(VECTORS)


def train_test_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create an exact, deterministic 70/30 split of the transactions. Saves `train` and `test`."""
    transactions = card_txns(spark, data_dir)
    split = splits.train_test_split(transactions)
    with open_output_store(spark, out_dir).update() as update:
        update.replace("train", split.train(transactions))
        update.replace("test", split.test(transactions))
    n_test = lit(split.n_test).cast("bigint")
    return transactions.select(
        TXN_ID, split.is_test.alias("is_test"), n_test.alias("n_test")
    )
