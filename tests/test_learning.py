"""Tests for the classifier components, using synthetic data with a known signal."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, lit
from cardsieve.learning.classifier import (
    BoostingConfig,
    feature_importance,
    fit_classifier,
    predict,
)
from cardsieve.learning.correlations import feature_correlations
from cardsieve.learning.embeddings import fit_embeddings, with_embeddings
from cardsieve.learning.model import FraudModel
from cardsieve.operators.features import extract_features
from cardsieve.runtime import materialize, create_small_df
from cardsieve.sources.store import Store
from tests.builders import make_df, make_txn
from tests.comparing import assert_rows_equal
from tests.settings import session_setting

SMALL_BOOSTING_CONFIG = BoostingConfig(n_trees=3, max_depth=3)


@pytest.fixture(scope="module")
def rows(spark):
    """Return transactions labelled as fraud when the amount is large or the balance is missing.

    Amounts are high for jewellers and low for cafes.
    """
    rng = random.Random(9)
    txns = []
    for txn_id in range(800):
        merchant = rng.choice(["cafe 1", "cafe 2", "jeweller 1", "jeweller 2"])
        amount = rng.uniform(300, 900) if "jeweller" in merchant else rng.uniform(2, 9)
        balance = rng.choice(
            [None, math.nan, *(rng.uniform(-50, 50) for _ in range(10))]
        )
        is_fraud = amount > 700 or balance is None or math.isnan(balance)
        overrides = {
            "merchant_name": merchant,
            "transaction_amount": amount,
            "open_balance": balance,
        }
        txns.append(
            make_txn(txn_id, rng.randint(0, 10**7), is_fraud=is_fraud, **overrides)
        )
    txns += [
        make_txn(1000 + i, merchant_name=f"rare {i}", is_fraud=None) for i in range(3)
    ]
    return materialize(make_df(spark, txns))


@pytest.fixture(scope="module")
def features(rows):
    return materialize(extract_features(rows))


def test_saved_model_scores_missing_infinite_and_unseen_values(spark, rows, tmp_path):
    model = FraudModel.fit(rows, SMALL_BOOSTING_CONFIG)
    store = Store(spark, str(tmp_path))
    assert not {"txn_id", "is_fraud", "account_number"} & set(
        model.classifier.feature_names
    )
    with store.update() as update:
        model.save(update)

    new_txns = [
        make_txn(1, entry_mode="wallet", is_fraud=True),
        make_txn(2, open_balance=None),
        make_txn(3, transaction_amount=math.inf),
        make_txn(4, transaction_date_time=None, card_cvv=None, card_present=None),
        make_txn(5, current_exp_date="never"),
    ]
    scores_df = FraudModel.load(store).score(make_df(spark, new_txns))
    assert_rows_equal(
        scores_df.select("txn_id", "prediction"), [(1, 0), (2, 1), (3, 1), (4, 0)]
    )
    unlabelled_scores_df = model.score(make_df(spark, new_txns).drop("is_fraud"))
    assert_rows_equal(scores_df.drop("is_fraud"), unlabelled_scores_df.drop("is_fraud"))


def test_model_is_independent_of_cluster_size(spark, monkeypatch):
    def fit_and_dump_trees(n_cores: int) -> str:
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        df = spark.range(0, 120_000, 1, n_cores).selectExpr(
            "id AS txn_id", "sin(id) AS x", "sin(id) + cos(7 * id) > 1 AS is_fraud"
        )
        with session_setting(spark, "spark.sql.shuffle.partitions", str(n_cores)):
            return fit_classifier(
                df, SMALL_BOOSTING_CONFIG
            ).trees.toDebugString.partition("\n")[2]

    tree_params = (
        [float(n) for n in re.findall(r"-?\d+\.[\dE-]+", fit_and_dump_trees(cores))]
        for cores in (3, 8)
    )
    assert next(tree_params) == pytest.approx(next(tree_params), abs=1e-9)


def test_correlations_use_pairwise_finite_rows(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(500, 5)) @ rng.normal(size=(5, 5)) + [0, 1e6, 0, 0, 0]
    values[rng.random(500) < 0.2, 0], values[rng.random(500) < 0.1, 1] = np.nan, np.inf
    # `c` is constant on exactly the rows where `d` is not NaN, and `e` is all NaN.
    values[:100, 2], values[100:, 3], values[:, 4] = 0.1, np.nan, np.nan
    labels = np.nan_to_num(values[:, 0]) > 1
    records = [
        (*row, is_fraud) for row, is_fraud in zip(values.tolist(), labels.tolist())
    ]
    schema = "a double, b double, c double, d double, e double, is_fraud boolean"
    df = create_small_df(spark, [*records, (9.0,) * 5 + (None,)], schema).repartition(3)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        actual = feature_correlations(df).collect()

    columns = dict(zip("abcde", values.T), label=labels)
    assert sorted(row[:2] for row in actual) == list(combinations(columns, 2))
    for a, b, n_rows, correlation in actual:
        pair = np.array([columns[a], columns[b]])
        pair = pair[:, np.isfinite(pair).all(axis=0)]
        has_variance = all(len(set(row)) > 1 for row in pair)
        assert n_rows == pair.shape[1]
        assert correlation == (
            pytest.approx(np.corrcoef(pair)[0, 1], abs=1e-9) if has_variance else None
        )


def test_single_class_training_produces_no_splits(spark, features):
    non_fraud_df = features.filter(~col("is_fraud"))
    classifier = fit_classifier(non_fraud_df, SMALL_BOOSTING_CONFIG)
    assert {
        row.importance for row in feature_importance(spark, classifier).collect()
    } == {0.0}
    assert predict(classifier, non_fraud_df).filter("prediction = 1").isEmpty()


def test_model_without_labelled_rows_warns_and_predicts_no_fraud(
    spark, rows, tmp_path, caplog
):
    store = Store(spark, str(tmp_path))
    with store.update() as update:
        FraudModel.fit(rows.filter("is_fraud IS NULL"), SMALL_BOOSTING_CONFIG).save(
            update
        )
    assert "no labelled rows" in caplog.text
    assert_rows_equal(
        FraudModel.load(store).score(rows).select("prediction").distinct(), [(0,)]
    )


def test_similar_merchants_have_similar_embeddings_regardless_of_labels(features):
    embedding_rows = fit_embeddings(features).collect()
    vectors = {row.value: np.array(row.vector) for row in embedding_rows}
    assert {row.column_name for row in embedding_rows} == {"merchant_name"} and len(
        vectors
    ) == 7
    for category, other in (("cafe", "jeweller"), ("jeweller", "cafe")):
        intra_distance = np.linalg.norm(
            vectors[f"{category} 1"] - vectors[f"{category} 2"]
        )
        assert 3 * intra_distance < np.linalg.norm(
            vectors[f"{category} 1"] - vectors[f"{other} 1"]
        )

    unlabelled_embeddings_df = fit_embeddings(
        features.withColumn("is_fraud", lit(None).cast("boolean"))
    )
    for row in unlabelled_embeddings_df.collect():
        assert row.vector == pytest.approx(vectors[row.value], abs=1e-6)


def test_null_and_unseen_values_map_to_zero_vector(spark, features):
    names = [None, "new", "cafe 1"]
    new_df = make_df(
        spark, [make_txn(i, merchant_name=name) for i, name in enumerate(names)]
    )
    embedded_df = with_embeddings(
        new_df, materialize(fit_embeddings(features)), ["merchant_name"]
    )
    assert [any(row[-8:]) for row in embedded_df.orderBy("txn_id").collect()] == [
        False,
        False,
        True,
    ]
