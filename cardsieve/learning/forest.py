"""Fitted trees stored as flat arrays for vectorized inference. This module is pickled by value."""

import sys
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from cardsieve.runtime import new_scratch_path, scratch_scope

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# MLlib only accepts finite values. Splits depend on order rather than magnitude, so missing values get
# a sentinel below every real value, where a split can isolate them. This avoids fitting an imputer.
MAX_FEATURE_VALUE = 1e300
MISSING_SENTINEL = -2 * MAX_FEATURE_VALUE

# Small enough for a slice to stay in the CPU cache between trees.
_SLICE_ROWS = 4096


class Forest(NamedTuple):
    """A flattened tree ensemble. Node `n` has the children `children[2n]` and `children[2n + 1]`.

    A row takes the second if its split feature, indexed by `asked`, exceeds `threshold`. `value` is
    added to the log-odds of a row that ends at the node. Leaves point to themselves.
    """

    roots: np.ndarray
    depths: np.ndarray
    asked: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def log_odds(
        self, rows: np.ndarray, contributions: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's log-odds, accumulating per-feature `contributions` in place if given."""
        totals = np.zeros(len(rows))
        deltas = self.value[self.children] - self.value.repeat(2)
        for start in range(0, len(rows), _SLICE_ROWS):
            row_slice = slice(start, start + _SLICE_ROWS)
            flat_values = rows[row_slice].ravel()
            row_offsets = np.arange(0, len(flat_values), rows.shape[1])
            for node, depth in zip(self.roots, self.depths):
                for _ in range(depth):
                    flat_indices = row_offsets + _take(self.asked, node)
                    branch = 2 * node + (
                        _take(flat_values, flat_indices) > _take(self.threshold, node)
                    )
                    node = _take(self.children, branch)
                    if contributions is not None:
                        np.add.at(
                            contributions[row_slice].reshape(-1),
                            flat_indices,
                            _take(deltas, branch),
                        )
                totals[row_slice] += _take(self.value, node)
        return totals


_forest_cache: WeakKeyDictionary[GBTClassificationModel, Forest] = WeakKeyDictionary()


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return values.take(indices, mode="wrap")


def finite(values: pa.Array) -> np.ndarray:
    """Clamp feature values to a finite range and replace missing ones with `MISSING_SENTINEL`."""
    clamped = (
        values.to_numpy(zero_copy_only=False)
        .astype(float)
        .clip(-MAX_FEATURE_VALUE, MAX_FEATURE_VALUE)
    )
    return np.where(np.isnan(clamped), MISSING_SENTINEL, clamped)


def probabilities(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 - 1 / (1 + np.exp(log_odds))


def get_forest(spark: SparkSession, trees: GBTClassificationModel) -> Forest:
    """Convert a model to a `Forest` by saving it and reading back its nodes. Cached per model."""
    if trees not in _forest_cache:
        with scratch_scope(spark):
            model_path = new_scratch_path(spark, "trees")
            trees.save(model_path)
            _forest_cache[trees] = load_forest(spark, model_path, trees.treeWeights)
    return _forest_cache[trees]


def load_forest(
    spark: SparkSession, model_path: str, tree_weights: list[float]
) -> Forest:
    """Load saved MLlib trees as a `Forest`. Relies on parents having lower IDs than their children."""
    nodes = spark.read.parquet(f"{model_path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.prediction",
        "nodeData.leftChild",
        "nodeData.rightChild",
        "bigint(greatest(nodeData.split.featureIndex, 0)) AS asked",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
    )
    nodes = nodes.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    tree_id, node_id, prediction, left, right, split_feature, threshold = map(
        np.array, nodes.columns
    )
    roots = np.flatnonzero(node_id == 0)
    levels = np.zeros(len(node_id), int)
    children = (roots[tree_id] + np.where(left >= 0, [left, right], node_id)).T
    for node in np.flatnonzero(left >= 0):
        levels[children[node]] = levels[node] + 1
    depths = np.maximum.reduceat(levels, roots)
    # MLlib's weighted tree outputs sum to half the log-odds.
    value = 2 * np.array(tree_weights)[tree_id] * prediction
    return Forest(roots, depths, split_feature, threshold, children.ravel(), value)
