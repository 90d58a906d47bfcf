"""Tests for histogram-based boosting against MLlib, using synthetic data with a known signal."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier

from cardsieve.learning import binned, blocks, classifier
from cardsieve.learning.classifier import (
    BoostingConfig,
    Classifier,
    fit_classifier,
    predict,
)

BOOSTING = BoostingConfig(n_trees=4, max_depth=3, min_leaf_rows=40)


@pytest.fixture
def table(spark):
    return spark.range(0, 6000, 1, 2).selectExpr(
        "id AS txn_id",
        "if(id % 13 = 0, null, sin(id)) AS amount",
        "if(id % 17 = 0, double('inf'), id % 31) AS day",
        "id % 7 AS weekday",
        "id % 3 = 0 AS present",
        "1 AS constant",
        "sin(id) + cos(7 * id) + id % 7 / 9 + id % 31 / 40 > if(id % 3 = 0, 1, 2) AS is_fraud",
    )


def force_binned_training(monkeypatch) -> None:
    monkeypatch.setattr(classifier, "_ROWS_WORTH_BINNING", 1)
    monkeypatch.setattr(binned, "_BLOCK_ROWS", 1000)
    monkeypatch.setattr(binned, "_TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("The rows were not binned.")
    )


def probabilities(model: Classifier, df) -> list[float]:
    return [
        p
        for _, p in sorted(predict(model, df)["txn_id", "fraud_probability"].collect())
    ]


def test_binned_training_matches_mllib(table, monkeypatch, tmp_path):
    expected = fit_classifier(table, BOOSTING)
    force_binned_training(monkeypatch)
    fit_classifier(table, BOOSTING).trees.save(str(tmp_path / "trees"))
    trees = GBTClassificationModel.load(str(tmp_path / "trees"))
    assert (
        trees.getNumTrees == 4 and trees.totalNumNodes == expected.trees.totalNumNodes
    )
    expected_importances = expected.trees.featureImportances.toArray()
    assert trees.featureImportances.toArray() == pytest.approx(
        expected_importances, abs=1e-8
    )
    actual = probabilities(Classifier(expected.feature_names, trees), table)
    assert actual == pytest.approx(probabilities(expected, table), abs=1e-8)


def test_binned_training_is_independent_of_partitioning(table, monkeypatch):
    force_binned_training(monkeypatch)
    expected = fit_classifier(table, BOOSTING).trees.toDebugString
    monkeypatch.setattr(binned, "_HISTOGRAMS_PER_MERGE", 1)
    assert (
        fit_classifier(table.repartition(5), BOOSTING).trees.toDebugString == expected
    )


def test_single_class_or_constant_feature_produces_no_splits(table, monkeypatch):
    force_binned_training(monkeypatch)
    assert fit_classifier(table.filter("is_fraud"), BOOSTING).trees.totalNumNodes == 4
    assert fit_classifier(table, BOOSTING, ["constant"]).trees.totalNumNodes == 4


def test_histograms_are_exact_for_max_residuals_in_single_bin():
    n_rows = 50_000
    codes = np.full((1, n_rows), 255, np.uint8)
    labels = np.ones(n_rows, np.int8)
    root_request = blocks.HistogramRequest(questions={}, nodes=[1], lanes=[0])
    for sign in (1, -1):
        block = codes, sign * labels, [np.full(n_rows, -sign * 99.0)]
        [histogram] = blocks.histograms(
            [block], [root_request], n_lanes=1, scale=2.0**32
        )
        assert histogram[0, 0, 255].tolist() == [n_rows, sign * n_rows * 2**34]
        assert not histogram[0, 0, :255].any()


def test_joint_training_shares_passes_and_matches_separate_fits(table, monkeypatch):
    force_binned_training(monkeypatch)
    feature_sets = [["weekday", "amount"], ["constant"], ["amount", "day", "present"]]
    grow_results = []
    separate_models = [fit_classifier(table, BOOSTING, names) for names in feature_sets]

    def grow_spy(*args, original_grow=binned.BinnedRows._grow):
        grow_results.append(original_grow(*args))
        return grow_results[-1]

    monkeypatch.setattr(binned.BinnedRows, "_grow", grow_spy)
    joint_models = classifier.fit_classifiers(
        table, BOOSTING, feature_sets, table.count()
    )
    assert len(grow_results) == BOOSTING.n_trees
    for actual, expected in zip(joint_models, separate_models, strict=True):
        assert actual.feature_names == expected.feature_names
        assert actual.trees.toDebugString == expected.trees.toDebugString


def test_dependent_features_are_bundled(table, monkeypatch):
    force_binned_training(monkeypatch)
    cyclical_df = table.selectExpr(
        "*", "sin(txn_id % 31) AS sine", "cos(txn_id % 31) AS cosine"
    )
    assert (
        classifier.build_training_set(
            cyclical_df, ["sine", "cosine", "weekday"]
        ).n_lanes
        == 1
    )


@pytest.mark.parametrize(
    ("sampled", "n_lanes"), [("a = b", 2), ("a = b AND a < 3", 1), ("true", 2)]
)
def test_value_combinations_missing_from_sample_are_binned_correctly(
    spark, sampled, n_lanes
):
    df = spark.range(900).selectExpr(
        "id % 2 AS label", "id % 30 AS a", "id div 30 AS b"
    )
    binned_rows = binned.BinnedRows.of(df, df.filter(sampled), 900, 256, np.array)
    [(codes, _, _)] = blocks.unpacked(
        binned_rows.table.collect(), binned_rows.saved, binned_rows.lanes, 900, 1
    )
    bins = (
        [bin_lookup[code] for code in codes[lane]]
        for _, lane, bin_lookup in binned_rows.binnings
    )
    expected = [min(value, len(binned_rows.binnings[0].edges)) for value in range(30)]
    assert sorted(zip(*bins)) == sorted((a, b) for a in expected for b in expected)
    assert binned_rows.n_lanes == n_lanes


def test_binned_rows_are_balanced_across_partitions(table, monkeypatch):
    force_binned_training(monkeypatch)
    binned_rdd = classifier.build_training_set(table, ["amount"]).table.rdd
    partition_sizes = binned_rdd.mapPartitions(
        lambda rows: [sum(len(row[0]) for row in rows)]
    ).collect()
    assert len(partition_sizes) > 1 and max(partition_sizes) < 1.1 * min(
        partition_sizes
    )


def test_binning_input_is_single_array_column(table, monkeypatch):
    force_binned_training(monkeypatch)
    input_dtypes = []

    def map_in_arrow_spy(df, *args, original_map_in_arrow=type(table).mapInArrow):
        input_dtypes.extend(dtype for _, dtype in df.dtypes)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(table), "mapInArrow", map_in_arrow_spy)
    classifier.build_training_set(table, ["amount", "day", "present"])
    assert input_dtypes == ["array<double>"]
