"""Explain a saved model's transaction scores with per-feature contributions.

Each tree node stores the mean value of its training rows. Along a row's decision path from root to
leaf, each change in that value is attributed to the split feature. Summed over all trees, the
contributions equal exactly the difference between the row's log-odds and the mean log-odds.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    lit,
    when,
)

from cardsieve.learning.classifier import PROBABILITY
from cardsieve.learning.forest import Forest, finite, probabilities, load_forest
from cardsieve.learning.inputs import feature_values
from cardsieve.learning.model import DEFAULT_NAME, FraudModel
from cardsieve.schema import TXN_ID
from cardsieve.sources.store import Version


def explain_scores(
    df: DataFrame, saved: Version, name: str = DEFAULT_NAME
) -> DataFrame:
    """Score and explain rows without a shuffle, skipping those with a malformed time or date.

    Returns `txn_id`, `fraud_probability`, the `base_log_odds` shared by all rows, the log-odds
    `contributions` in model feature order, and the `top_feature` with the largest contribution.
    Ties go to the first feature, and `top_feature` is null if no contribution is positive.
    """
    model = FraudModel.of_version(saved, name)
    names = model.classifier.feature_names
    trees = model.classifier.trees
    features = model.features(df)
    base_log_odds = 0.0
    probability = lit(0.0)
    contributions = array_repeat(lit(0.0), len(names))
    if trees is not None:
        forest = load_forest(saved.spark, saved.folder(name), trees.treeWeights)
        prediction = _predict_with_contributions(
            forest, feature_values(features, names)
        )
        base_log_odds = float(forest.value[forest.roots].sum())
        probability = prediction["probability"]
        contributions = prediction["credits"]

    max_contribution = array_max("contributions")
    top_feature = lit(list(names))[
        array_position("contributions", max_contribution).cast("int") - 1
    ]
    explanation_cols = lit(base_log_odds).alias("base_log_odds"), contributions.alias(
        "contributions"
    )
    explained_df = features.select(
        TXN_ID, probability.alias(PROBABILITY), *explanation_cols
    )
    return explained_df.withColumn(
        "top_feature", when(max_contribution > 0, top_feature)
    )


def _predict_with_contributions(forest: Forest, feature_cols: list[Column]) -> Column:
    """Compute each row's `probability` and feature contributions (`credits`) in one traversal."""
    n_features = len(feature_cols)

    @arrow_udf("probability double, credits array<double>")
    def explain_batch(rows: pa.Array) -> pa.Array:
        feature_matrix = finite(rows.flatten()).reshape(-1, n_features)
        contributions = np.zeros(feature_matrix.shape)
        probability = probabilities(forest.log_odds(feature_matrix, contributions))
        row_contributions = pa.ListArray.from_arrays(
            np.arange(0, feature_matrix.size + 1, n_features), contributions.ravel()
        )
        return pa.StructArray.from_arrays(
            [probability, row_contributions], ["probability", "credits"]
        )

    return explain_batch(array(*feature_cols))
