"""Profiling queries for the transaction table's columns and distributions."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import columns, drift, histograms, profile, sketches
from cardsieve.operators.cleaning import deduplicate, preview_clean
from cardsieve.queries import sql_parts as sql
from cardsieve.queries.tables import (
    card_txns,
    read_deduplicated_feed,
    resolve_output_dir,
    read_repartitioned_card_txns,
)
from cardsieve.schema import LEAKAGE_COLUMNS, TRANSACTION_TYPES, TXN_ID
from cardsieve.sources.store import save_stage

_WITHOUT_NANS = (
    f"WITH rows AS (SELECT * REPLACE ({sql.NANS_AS_NULLS}) FROM card_txns)\n"
)
_KINDS = {
    "bigint": "numeric",
    "double": "numeric",
    "boolean": "boolean",
    "string": "text",
}


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded table's rows and columns."""
    return profile.table_shape(card_txns(spark, data_dir))


TABLE_SHAPE_SQL = (
    f"SELECT count(*) AS n_rows, {len(TRANSACTION_TYPES)} AS n_cols FROM card_txns"
)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cleaned rows with the lowest `txn_id`."""
    txns_df = card_txns(spark, data_dir)
    return preview_clean(txns_df, deduplicate(txns_df))


PREVIEW_SQL = f"""
WITH {sql.CLEANING_CTES} SELECT txn_id, {sql.RECORD_COLUMNS} FROM clean ORDER BY txn_id LIMIT 5
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the loaded transaction amounts with 100 equal-width bins."""
    return histograms.amount_histogram(card_txns(spark, data_dir))


AMOUNT_HISTOGRAM_SQL = """
WITH ranged AS (
    SELECT x, if(min(x) OVER () = max(x) OVER (), 0.5, 0) AS margin,
           min(x) OVER () - margin AS low, max(x) OVER () + margin - low AS span
    FROM (SELECT transaction_amount AS x FROM card_txns WHERE isfinite(x))
),
binned AS (SELECT x, least(floor((x - low) / span * 100), 99)::BIGINT AS bin FROM ranged),
bins AS (SELECT unnest(range(100)) AS bin, * FROM (SELECT DISTINCT low, span FROM ranged))
SELECT bin::INTEGER AS bin, low + bin * span / 100 AS lo, low + (bin + 1) * span / 100 AS hi,
       count(x) AS n
FROM bins LEFT JOIN binned USING (bin) GROUP BY ALL
"""


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded table's shape and each column's missing and distinct value counts."""
    return profile.column_cardinality(read_repartitioned_card_txns(spark, data_dir))


COLUMN_CARDINALITY_SQL = _WITHOUT_NANS + sql.union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, {len(TRANSACTION_TYPES)} AS n_cols,
               count(*) - count({name}) AS n_missing, count(DISTINCT {name}) AS n_distinct
        FROM rows"""
    for name in TRANSACTION_TYPES
)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts per column, with exact checks for empty and low-cardinality ones."""
    return sketches.approx_column_cardinality(card_txns(spark, data_dir))


def prune_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the table without leakage and empty columns, and report the decision per column."""
    pruned_df, report_df = profile.prune_columns(card_txns(spark, data_dir))
    if pruned_df.columns:
        save_stage(pruned_df, resolve_output_dir(spark, out_dir))
    return report_df


PRUNE_COLUMNS_SQL = _WITHOUT_NANS + sql.union_all(
    f"""SELECT '{name}' AS column_name, '{_KINDS[dtype]}' AS kind,
               CASE WHEN {name in LEAKAGE_COLUMNS} THEN 'leakage'
                    WHEN count({name}) = 0 THEN 'empty' ELSE 'kept' END AS decision,
               count(DISTINCT {name}) = 1 AS is_constant
        FROM rows""" for name, dtype in TRANSACTION_TYPES.items()
)


def drop_leakage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the identifier columns that would let a model memorise customers."""
    return columns.drop_leakage(card_txns(spark, data_dir))


DROP_LEAKAGE_SQL = f"SELECT * EXCLUDE ({', '.join(LEAKAGE_COLUMNS)}) FROM card_txns"


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the columns that contain only nulls and NaN."""
    return columns.drop_empty_columns(card_txns(spark, data_dir))


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the loaded table's numeric columns."""
    return columns.select_by_type(card_txns(spark, data_dir), "numeric")


_NUMERIC = [
    name for name, dtype in TRANSACTION_TYPES.items() if _KINDS[dtype] == "numeric"
]
SELECT_BY_TYPE_SQL = f"SELECT {', '.join(_NUMERIC)} FROM card_txns"


def classify_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the cleaned table's categorical columns as one-hot, high-cardinality or empty."""
    return profile.classify_categoricals(deduplicate(card_txns(spark, data_dir)))


CLASSIFY_CATEGORICALS_SQL = f"WITH {sql.CLEANING_CTES}\n" + sql.union_all(
    f"""SELECT '{name}' AS column_name, count(DISTINCT {name}) AS n_levels,
               count(*) > count({name}) AS has_null,
               CASE WHEN n_levels = 0 THEN 'empty' WHEN n_levels <= 5 THEN 'one_hot'
                    ELSE 'high_cardinality' END AS treatment
        FROM clean""" for name in sql.CATEGORICAL_COLUMNS
)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric feature for fraudulent, legitimate and unlabelled transactions."""
    return profile.numeric_profile(card_txns(spark, data_dir))


NUMERIC_PROFILE_SQL = sql.union_all(
    f"""SELECT '{name}' AS column_name, label_class, count(x) AS n_values,
               count(txn_id) - count(x) AS n_missing, min(x) AS min_value, max(x) AS max_value,
               avg(x) AS mean_value, stddev_samp(x) AS stddev_value
        FROM (VALUES ('fraud', true), ('honest', false), ('unlabelled', NULL)) c(label_class, label)
        LEFT JOIN (SELECT *, CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS x
                   FROM card_txns) ON label IS NOT DISTINCT FROM is_fraud
        GROUP BY label_class"""
    for name in _NUMERIC
    if name not in (TXN_ID, *LEAKAGE_COLUMNS)
)


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 256 equal-frequency bins for the skewed numeric features."""
    return sketches.approx_numeric_quantiles(card_txns(spark, data_dir))


def fraud_rate_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by calendar feature, CVV match and categorical value."""
    return profile.fraud_rate_by_feature(deduplicate(card_txns(spark, data_dir)))


FRAUD_RATE_BY_FEATURE_SQL = f"WITH {sql.CLEANING_CTES}\n" + sql.union_all(
    f"""SELECT '{name}' AS feature, ({expr})::VARCHAR AS level_value, count(*) AS n_txns,
               count(*) FILTER (is_fraud) AS n_fraud, n_fraud / n_txns AS fraud_rate
        FROM clean WHERE is_fraud IS NOT NULL GROUP BY level_value"""
    for name, expr in {
        "hour_of_day": "hour(ts)",
        "day_of_month": "day(ts)",
        "day_of_week": "isodow(ts) - 1",
        "month_of_year": "month(ts)",
        "entered_cvv_match": "coalesce(entered_cvv = card_cvv, false)",
        "merchant_category_code": "merchant_category_code",
        "entry_mode": "entry_mode",
        "acquirer_region": "acquirer_region",
    }.items()
)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between the feed and the stored rows, to decide when to refit."""
    return drift.compute_column_drift(
        read_repartitioned_card_txns(spark, data_dir),
        read_deduplicated_feed(spark, data_dir),
    )


def _bucketize_sql(name: str) -> str:
    if name not in _NUMERIC:
        return name
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN floor(4 * asinh({name}::DOUBLE * 100)) END"


FEED_DRIFT_SQL = """
WITH both_sides AS (
    SELECT *, false AS is_new FROM card_txns
    UNION ALL SELECT DISTINCT * EXCLUDE (received_at), true FROM txn_feed
)
""" + sql.union_all(
    f"""SELECT '{name}' AS column_name, sum(abs(shift)) / 2 AS distance,
               count(*) FILTER (n_old = 0) AS n_unseen_levels,
               sum(if(n_old = 0, n_new, 0))::BIGINT AS n_unseen_rows
        FROM (SELECT *, n_old / nullif(sum(n_old) OVER (), 0)
                        - n_new / nullif(sum(n_new) OVER (), 0) AS shift
              FROM (SELECT count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new
                    FROM both_sides GROUP BY {_bucketize_sql(name)}))
        HAVING count(*) > 0""" for name in drift.MONITORED_COLUMNS
)
