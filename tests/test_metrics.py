import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col

from cardsieve.operators import metrics
from cardsieve.queries import evaluation
from cardsieve.runtime import create_small_df
from tests.comparing import assert_rows_equal, connect_duckdb

AUC_FUNCTIONS = (metrics.curve_areas, metrics.approx_curve_areas)


def make_scores_df(spark, rows):
    return create_small_df(spark, rows, "is_fraud boolean, auth_risk_score double")


def test_metrics_match_hand_computed_values(spark):
    rows = [(True, 1.0)] * 2 + [(True, 0.5)] * 2 + [(False, 1.0)] + [(False, 0.5)] * 5
    df = make_scores_df(
        spark, [*rows, (None, 1.0), (True, None), (True, math.nan), (True, math.inf)]
    )
    assert_rows_equal(
        metrics.confusion_matrix(df), [(0, 0, 5), (0, 1, 1), (1, 0, 2), (1, 1, 2)]
    )
    assert_rows_equal(
        metrics.hard_prediction_report(df), [(5, 1, 2, 2, 2 / 3, 41 / 60)]
    )
    assert_rows_equal(metrics.curve_areas(df), [(10, 4, 5, 1, 2, 2, 2 / 3, 41 / 60)])
    curve_df = metrics.precision_recall_curve(df).select("recall", "precision")
    assert_rows_equal(curve_df, [(1.0, 0.4), (0.5, 2 / 3), (0.0, 1.0)])


def test_auc_with_no_positive_predictions_or_single_class(spark):
    unflagged_df = make_scores_df(
        spark, [(True, 0.2), (False, 0.1), (False, 0.1), (False, 0.5)]
    )
    assert_rows_equal(
        metrics.hard_prediction_report(unflagged_df), [(3, 0, 1, 0, 0.5, 0.625)]
    )
    for label in (True, False):
        single_class_df = make_scores_df(spark, [(label, 0.2), (label, 0.9)])
        for metric_fn in (metrics.hard_prediction_report, *AUC_FUNCTIONS):
            assert metric_fn(single_class_df).first()[-2:] == (None, None)


def test_f1_tie_selects_highest_threshold(spark):
    df = make_scores_df(spark, [(True, 0.9), (False, 0.8), (False, 0.7), (True, 0.6)])
    assert metrics.best_threshold(df).first().threshold == 0.9


def test_roc_auc_matches_mllib(spark, small_tables):
    df = spark.read.parquet(f"{small_tables}/card_txns.parquet").filter(
        metrics.has_label_and_score()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="auth_risk_score", numBins=0
    )
    expected = evaluator.evaluate(
        df.withColumn("label", col("is_fraud").cast("double"))
    )
    assert metrics.curve_areas(df).first().roc_auc == pytest.approx(expected, abs=1e-12)


def test_approximate_auc_query(spark, small_tables):
    def fetch_exact_metrics(sql: str) -> tuple:
        return (
            connect_duckdb(small_tables)
            .sql(f"FROM ({sql}) WHERE scoring = 'raw'")
            .fetchall()[0]
        )

    _, n_rows, n_fraud, roc_auc = fetch_exact_metrics(evaluation.ROC_AUC_SQL)
    assert tuple(evaluation.approx_curve_areas(spark, small_tables).first()) == (
        n_rows,
        n_fraud,
        pytest.approx(roc_auc, abs=0.002),
        pytest.approx(fetch_exact_metrics(evaluation.PR_AUC_SQL)[-1], abs=0.01),
    )


@pytest.mark.parametrize("fraud_share", [0.0002, 0.4])
def test_approximate_auc_on_skewed_and_tied_scores(spark, fraud_share):
    rng = random.Random(6)
    labels = [rng.random() < fraud_share for _ in range(50_000)]
    rows = [
        (y, 1.0 if rng.random() < 0.3 else math.exp(9 * rng.gauss(2 * y, 1)))
        for y in labels
    ]
    exact, estimate = (
        metric_fn(make_scores_df(spark, rows)).first() for metric_fn in AUC_FUNCTIONS
    )
    assert estimate.approx_roc_auc == pytest.approx(exact.roc_auc, abs=0.002)
    assert estimate.approx_pr_auc == pytest.approx(exact.pr_auc, abs=0.01)
