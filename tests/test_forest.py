"""Tests that compare batch scoring with MLlib, using synthetic data with a known signal."""

import pytest
from pyspark.ml.classification import GBTClassificationModel

from cardsieve.learning.classifier import (
    BoostingConfig,
    feature_vector,
    fit_classifier,
    predict,
)


@pytest.mark.parametrize("max_depth", [0, 7])
def test_batch_scoring_matches_mllib_without_row_wise_transform(
    spark, monkeypatch, max_depth
):
    df = spark.range(0, 5000, 1, 1).selectExpr(
        "id AS txn_id",
        "CASE id % 13 WHEN 0 THEN null WHEN 1 THEN double('nan') ELSE sin(id) END AS amount",
        "if(id % 17 = 0, double('inf'), id % 32) AS day",
        "id % 3 = 0 AS present",
        "sin(id) + cos(7 * id) + id % 32 / 40 > if(id % 3 = 0, 1, 1.5) AS is_fraud",
    )
    # Train on even days so that odd days fall exactly on the split thresholds when scored.
    classifier = fit_classifier(
        df.filter("txn_id % 2 = 0"), BoostingConfig(3, max_depth)
    )
    vectors_df = df.withColumn("features", feature_vector(df, classifier.feature_names))
    expected = classifier.trees.transform(vectors_df).collect()
    monkeypatch.setattr(
        GBTClassificationModel, "transform", lambda *_: pytest.fail("Row by row.")
    )
    for actual_row, expected_row in zip(
        predict(classifier, df).collect(), expected, strict=True
    ):
        assert actual_row.fraud_probability == pytest.approx(
            expected_row.probability[1], abs=1e-14
        )
        assert actual_row.prediction == expected_row.prediction
