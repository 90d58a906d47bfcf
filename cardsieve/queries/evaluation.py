"""Queries that evaluate the card network's risk score against the fraud labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsieve.functions.times import format_month
from cardsieve.operators import metrics
from cardsieve.operators.parsing import transaction_time
from cardsieve.queries import sql_parts as sql
from cardsieve.queries.tables import card_txns
from cardsieve.schema import CATEGORY

_JUDGED = f"""
judged AS (
    SELECT * FROM ({sql.parsed_table_sql("card_txns")})
    WHERE is_fraud IS NOT NULL AND isfinite(auth_risk_score)
)"""


def _curve_points_sql(
    scores_sql: str = "SELECT 0 AS curve, auth_risk_score AS score, * FROM judged",
) -> str:
    """Build the CTEs up to `points`, which has one row per `curve` and `score`."""
    return f"""
WITH {_JUDGED},
scored AS ({scores_sql}),
counted AS (
    SELECT curve, score AS threshold, count(*) FILTER (is_fraud) AS f,
           count(*) FILTER (NOT is_fraud) AS h
    FROM scored GROUP BY ALL
),
points AS (
    SELECT curve, threshold, (sum(f) OVER down)::BIGINT AS tp, (sum(h) OVER down)::BIGINT AS fp,
           (sum(f) OVER whole)::BIGINT AS frauds, (sum(h) OVER whole)::BIGINT AS honest,
           tp + fp AS n_flagged, tp / n_flagged AS "precision",
           tp / nullif(frauds, 0) AS recall, fp / nullif(honest, 0) AS fpr
    FROM counted
    WINDOW whole AS (PARTITION BY curve), down AS (PARTITION BY curve ORDER BY threshold DESC)
)"""


_AREAS = """
strips AS (
    SELECT *,
           (fpr - lag(fpr, 1, 0) OVER down) * (recall + lag(recall, 1, 0) OVER down) / 2 AS roc,
           (recall - lag(recall, 1, 0) OVER down)
               * ("precision" + lag("precision", 1, 1) OVER down) / 2 AS pr
    FROM points WINDOW down AS (PARTITION BY curve ORDER BY threshold DESC)
),
areas AS (
    SELECT curve, sum(roc) AS roc_auc, sum(pr) AS pr_auc
    FROM strips WHERE frauds > 0 AND honest > 0 GROUP BY curve
)"""


def _raw_and_thresholded_areas_sql(auc_column: str) -> str:
    scores_sql = """
        SELECT 'raw' AS curve, auth_risk_score AS score, is_fraud FROM judged
        UNION ALL SELECT 'hard', (auth_risk_score > 0.5)::INTEGER, is_fraud FROM judged"""
    return f"""
{_curve_points_sql(scores_sql)}, {_AREAS}
SELECT curve AS scoring, (SELECT count(*) FROM judged) AS n_rows,
       (SELECT count(*) FROM judged WHERE is_fraud) AS n_fraud, {auc_column}
FROM (VALUES ('raw'), ('hard')) AS curves(curve) LEFT JOIN areas USING (curve)
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by actual and predicted class, predicting fraud for scores above 0.5."""
    return metrics.confusion_matrix(card_txns(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
WITH {_JUDGED}
SELECT actual, predicted, count(txn_id) AS n
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
LEFT JOIN judged ON actual = is_fraud::INTEGER AND predicted = (auth_risk_score > 0.5)::INTEGER
GROUP BY ALL
"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score threshold."""
    return metrics.precision_recall_curve(card_txns(spark, data_dir))


PRECISION_RECALL_CURVE_SQL = f"""
{_curve_points_sql()}
SELECT n_flagged, threshold, tp, "precision", recall FROM points UNION ALL SELECT 0, NULL, 0, 1, 0
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true-positive and false-positive rates at every distinct score threshold."""
    return metrics.roc_curve(card_txns(spark, data_dir))


ROC_CURVE_SQL = f"""
{_curve_points_sql()}
SELECT n_flagged, threshold, recall AS tpr, fpr FROM points UNION ALL SELECT 0, NULL, 0, 0
"""


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under the precision-recall curve for raw scores and hard predictions."""
    return metrics.pr_auc(card_txns(spark, data_dir))


PR_AUC_SQL = _raw_and_thresholded_areas_sql("pr_auc")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area under the ROC curve for raw scores and hard predictions."""
    return metrics.roc_auc(card_txns(spark, data_dir))


ROC_AUC_SQL = _raw_and_thresholded_areas_sql("roc_auc")


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and PR AUC, as a cheaper option for high-cardinality scores."""
    return metrics.approx_curve_areas(card_txns(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and AUCs by category, entry mode and month to find weak segments."""
    transactions = card_txns(spark, data_dir)
    segments = {
        CATEGORY: col(CATEGORY),
        "entry_mode": col("entry_mode"),
        "month": format_month(transaction_time(transactions)),
    }
    return metrics.metrics_by_segment(transactions, segments)


_SEGMENTED = """
SELECT unnest([['merchant_category_code', merchant_category_code], ['entry_mode', entry_mode],
               ['month', strftime(ts, '%Y-%m')]]) AS curve, auth_risk_score AS score, *
FROM judged"""
METRICS_BY_SEGMENT_SQL = f"""
{_curve_points_sql(_SEGMENTED)}, {_AREAS}
SELECT curve[1] AS segment, curve[2] AS segment_value, * EXCLUDE (curve)
FROM (SELECT curve, {sql.CONFUSION_COUNTS_SQL} FROM scored GROUP BY curve) LEFT JOIN areas USING (curve)
"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold with the highest F1."""
    return metrics.best_threshold(card_txns(spark, data_dir))


BEST_THRESHOLD_SQL = f"""
{_curve_points_sql()}
SELECT threshold, honest - fp AS tn, fp, frauds - tp AS fn, tp, "precision", recall,
       2 * tp / (2 * tp + fp + fn) AS f1
FROM points WHERE frauds > 0 ORDER BY f1 DESC, threshold DESC LIMIT 1
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check calibration by comparing mean score with observed fraud rate in 20 score bins."""
    return metrics.score_calibration(card_txns(spark, data_dir))


SCORE_CALIBRATION_SQL = f"""
WITH {_JUDGED}
SELECT least(greatest(floor(auth_risk_score * 20), 0), 19)::INTEGER AS band, count(*) AS n_rows,
       count(*) FILTER (is_fraud) AS n_fraud, avg(auth_risk_score) AS mean_score,
       n_fraud / n_rows AS fraud_rate
FROM judged GROUP BY band
"""
