"""Tests for the execution cost of score explanations, using synthetic transactions."""

import math

import pytest

from cardsieve.learning.classifier import BoostingConfig
from cardsieve.learning.explanations import explain_scores
from cardsieve.learning.model import FraudModel
from cardsieve.plans.models import publish_model
from cardsieve.sources.store import Store
from tests.builders import make_df, make_txn


def test_single_udf_pass_returns_score_and_explanation(spark, tmp_path):
    txns = [
        make_txn(n, n, transaction_amount=float(n), is_fraud=n % 50 > 35)
        for n in range(100)
    ]
    df = make_df(spark, txns)
    store = Store(spark, str(tmp_path))
    publish_model(df, store, BoostingConfig(n_trees=2, max_depth=2))
    explanations_df = explain_scores(df, store.latest())
    plan = explanations_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("ArrowEvalPython") == plan.count("judged(") == 1
        and "UDF(" not in plan
    )
    scores = dict(
        FraudModel.load(store).score(df)["txn_id", "fraud_probability"].collect()
    )
    assert len(set(scores.values())) > 1
    for row in explanations_df.collect():
        log_odds = row.base_log_odds + sum(row.contributions)
        assert row.fraud_probability == scores.pop(row.txn_id)
        assert row.fraud_probability == pytest.approx(
            1 / (1 + math.exp(-log_odds)), abs=1e-12
        )
    assert not scores
