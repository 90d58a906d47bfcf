"""MLlib-compatible gradient boosting for large tables, with each row packed into a few bytes.

The loss, split gains and stopping criteria match `GBTClassifier`, and the result is an MLlib model.
Unlike MLlib, each tree level aggregates only the smaller child of each split and derives its
sibling by histogram subtraction. Features with few distinct combinations, such as a weekday and its
sine, are bundled into one byte (a lane) and aggregated together. Rows stay cached on the executors;
the driver collects only a bounded sample for the bin edges, the combinations and the histograms.
"""

import json
import math
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.learning import blocks
from cardsieve.learning.blocks import N_CODES, Binning, Lane, HistogramRequest
from cardsieve.runtime import (
    checkpoint,
    new_scratch_path,
    scratch_scope,
    create_small_df,
)

_BLOCK_ROWS = 1 << 17
_PIECES_PER_BLOCK = 32
_TASK_ROWS = 16_000_000
_HISTOGRAMS_PER_MERGE = 32
_TREES_PER_CHECKPOINT = 25

_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>,
        rawCount: bigint, gain: double, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


@dataclass
class _Node:
    """A tree node with its row count, mean residual and, for internal nodes, its split."""

    n_rows: int
    value: float
    gain: float = -1.0
    feature: int = -1
    edge: int = -1


@dataclass(frozen=True)
class BinnedRows:
    """Binned training rows packed into binary chunks.

    `saved` is the lane layout used for storage, and `lanes` is the layout used for histograms.
    """

    table: DataFrame
    saved: list[Lane]
    lanes: list[Lane]
    binnings: list[Binning]
    n_rows: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        sample_df: DataFrame,
        n_rows: int,
        max_bins: int,
        to_numpy: Callable[[pa.Array], np.ndarray],
    ) -> Self:
        """Bin the features of `rows` at the quantiles of `sample_df`, a sample of those rows.

        The first column must be the 0/1 label, followed by the feature columns.
        """
        sample_columns = [
            to_numpy(column) for column in sample_df.toArrow().columns[1:]
        ]
        edges = [_compute_bin_edges(column, max_bins) for column in sample_columns]
        n_bins = {
            feature: len(feature_edges) + 1
            for feature, feature_edges in enumerate(edges)
        }
        saved = _build_dense_lanes(n_bins)
        pack_rows = blocks.packed
        chunk_size = -(-_BLOCK_ROWS // _PIECES_PER_BLOCK)

        # Each pass waits for the largest partition, so limit skew by distributing rows in chunks
        # much smaller than a block.
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = to_numpy(batch["values"].flatten()).reshape(-1, 1 + len(edges))
                label, *features = np.ascontiguousarray(values.T)
                codes = pack_rows(
                    label, list(map(np.searchsorted, edges, features)), saved
                )
                chunks = np.hsplit(codes, range(chunk_size, len(batch), chunk_size))
                yield pa.record_batch({"piece": [chunk.tobytes() for chunk in chunks]})

        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_tasks = n_cores * -(-n_rows // (n_cores * _TASK_ROWS))
        n_tasks = min(n_tasks, -(-n_rows // (2 * _BLOCK_ROWS)))
        # Spark transfers one array column to Python much faster than many scalar columns.
        array_df = rows.select(array("*").alias("values"))
        packed_df = checkpoint(
            array_df.mapInArrow(pack_batches, "piece binary").repartition(n_tasks)
        )
        sparse_lanes = _build_sparse_lanes(
            n_bins, list(map(np.searchsorted, edges, sample_columns))
        )
        lanes = min(saved, _finalize_lanes(sparse_lanes, packed_df, saved), key=len)
        binnings = {
            feature: Binning(edges[feature], lane_idx, bins)
            for lane_idx, lane in enumerate(lanes)
            for feature, bins in lane.tables()
        }
        return cls(
            packed_df, saved, lanes, [binnings[feature] for feature in n_bins], n_rows
        )

    @property
    def n_lanes(self) -> int:
        return len(self.lanes)

    def boost(
        self,
        feature_sets: Sequence[Sequence[int]],
        n_trees: int,
        max_depth: int,
        learning_rate: float,
        min_leaf_rows: int,
        min_gain: float,
    ) -> list[GBTClassificationModel]:
        """Train one model per set of feature indices, sharing every pass over the data.

        The first tree is fit to the labels, and each subsequent tree to the negative gradient of
        the logistic loss.
        """
        weights = [1.0] + [learning_rate] * (n_trees - 1)
        ensembles = [[] for _ in feature_sets]
        layout = {"saved": self.saved, "lanes": self.lanes, "block_rows": _BLOCK_ROWS}
        unpack_partition = partial(
            blocks.unpacked, **layout, n_models=len(feature_sets)
        )
        rows = self.table.rdd.mapPartitions(unpack_partition)
        cached_rdds = []
        try:
            for iteration, weight in enumerate(weights):
                # Any other storage level would deserialize the rows again at every tree level.
                cached_rdds.append(rows.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                if iteration and iteration % _TREES_PER_CHECKPOINT == 0:
                    rows.checkpoint()
                trees = self._grow(
                    rows, feature_sets, max_depth, min_leaf_rows, min_gain
                )
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                new_trees = []
                for ensemble, tree in zip(ensembles, trees):
                    ensemble.append(tree)
                    leaves = {
                        n: weight * node.value
                        for n, node in tree.items()
                        if node.feature < 0
                    }
                    new_trees.append((self._questions(tree), leaves))
                rows = rows.map(partial(blocks.with_trees, trees=new_trees))
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return [
            _to_mllib_model(
                self.table.sparkSession, ensemble, weights, self.binnings, features
            )
            for ensemble, features in zip(ensembles, feature_sets)
        ]

    def _questions(self, tree: dict[int, _Node]) -> blocks.SplitConditions:
        conditions = {}
        for node_id, node in tree.items():
            if node.feature >= 0:
                _, lane_idx, bin_lookup = self.binnings[node.feature]
                if list(bin_lookup) == sorted(bin_lookup):
                    conditions[node_id] = (
                        lane_idx,
                        None,
                        bisect_right(bin_lookup, node.edge),
                    )
                else:
                    conditions[node_id] = lane_idx, bin_lookup, node.edge + 1
        return conditions

    def _grow(
        self,
        rows: RDD,
        feature_sets: Sequence[Sequence[int]],
        max_depth: int,
        min_leaf_rows: int,
        min_gain: float,
    ) -> list[dict[int, _Node]]:
        """Grow one tree per feature set, keyed by node ID, in one pass over the data per level."""
        # Each residual is at most 4, and their scaled sum must fit in 63 bits.
        scale = 2.0 ** min(32, 60 - self.n_rows.bit_length())
        states = [
            _TreeGrowthState(features, self.binnings, scale)
            for features in feature_sets
        ]
        for _ in range(max(max_depth, 1)):
            requests = [
                HistogramRequest(self._questions(state.tree), state.due, state.lanes)
                for state in states
            ]
            hist_rdd = rows.mapPartitions(
                partial(
                    blocks.histograms,
                    requests=requests,
                    n_lanes=self.n_lanes,
                    scale=scale,
                )
            )
            reduce_on_driver = rows.getNumPartitions() <= _HISTOGRAMS_PER_MERGE
            merged = iter(
                hist_rdd.reduce(np.add)
                if reduce_on_driver
                else hist_rdd.treeReduce(np.add)
            )
            for state in states:
                state.receive({node_id: next(merged) for node_id in state.due})
                if max_depth:
                    state.split(min_leaf_rows, min_gain)
            if not any(state.due for state in states):
                break
        return [state.tree for state in states]


class _TreeGrowthState:
    """State for growing a `tree` level by level.

    `level` holds the latest level's histograms, and `due` lists the nodes to aggregate next.
    """

    def __init__(self, features: Sequence[int], binnings: list[Binning], scale: float):
        self.binnings = [binnings[feature] for feature in features]
        self.scale = scale
        self.lanes = sorted({0, *(binning.lane for binning in self.binnings)})
        self.splits = [
            (f, edge) for f in features for edge in range(len(binnings[f].edges))
        ]
        self.tree: dict[int, _Node] = {}
        self.level: dict[int, np.ndarray] = {}
        self.due = [1]

    def receive(self, histograms: dict[int, np.ndarray]) -> None:
        """Store the pending nodes' histograms and derive their siblings' by subtraction."""
        if not self.tree:
            self.tree[1] = self._node(histograms[1][0].sum(axis=0))
        siblings = {
            n ^ 1: self.level[n // 2] - hist for n, hist in histograms.items() if n > 1
        }
        self.level, self.due = histograms | siblings, []

    def split(self, min_leaf_rows: int, min_gain: float) -> None:
        """Split each node in the level that reaches `min_gain`, and queue its smaller child."""
        if not self.level or not self.splits:
            return
        split_stats = _compute_split_stats(
            np.stack(list(self.level.values())), self.binnings
        )
        for node_id, left, right in zip(self.level, *split_stats):
            gains = _compute_split_gains(left, right, min_leaf_rows) / self.scale**2
            best, node = gains.argmax(), self.tree[node_id]
            if gains[best] >= min_gain:
                node.gain, (node.feature, node.edge) = (
                    float(gains[best]),
                    self.splits[best],
                )
                self.tree[2 * node_id] = self._node(left[best])
                self.tree[2 * node_id + 1] = self._node(right[best])
                self.due.append(2 * node_id + int(right[best, 0] < left[best, 0]))

    def _node(self, totals: np.ndarray) -> _Node:
        return _Node(int(totals[0]), float(totals[1] / self.scale / totals[0]))


def _compute_bin_edges(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return bin edges at the midpoints between adjacent distinct values.

    With more than `max_bins` distinct values, keep those that best approximate equal-frequency bins.
    """
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    edge_indices = []
    stride = len(sample) / max_bins
    cum_counts = counts.cumsum().tolist()
    target = stride
    for i in range(len(midpoints)):
        if abs(cum_counts[i] - target) < abs(cum_counts[i + 1] - target):
            edge_indices.append(i)
            target += stride
    return midpoints[edge_indices]


def _build_dense_lanes(n_bins: Mapping[int, int]) -> list[Lane]:
    """Build lanes with a code for every bin combination, using first-fit decreasing packing."""
    groups: list[dict[int, int]] = []
    for feature in sorted(n_bins, key=n_bins.get, reverse=True):
        candidates = [
            g for g in groups if math.prod(g.values()) * n_bins[feature] <= N_CODES
        ]
        if candidates:
            candidates[0][feature] = n_bins[feature]
        else:
            groups.append({feature: n_bins[feature]})
    return [Lane([*g], [*g.values()], np.arange(math.prod(g.values()))) for g in groups]


def _build_sparse_lanes(
    n_bins: Mapping[int, int], sample_bins: Sequence[np.ndarray]
) -> list[Lane]:
    """Build lanes for the bin combinations observed in a sample.

    Each feature is assigned to the lane whose cardinality it increases by the smallest factor.
    """
    lanes: list[Lane] = []
    sampled_keys: dict[int, np.ndarray] = {}
    for feature in sorted(n_bins, key=n_bins.get, reverse=True):
        size = n_bins[feature]
        bins = sample_bins[feature]
        growth_factors = {}
        for lane_idx, lane in enumerate(lanes):
            if math.prod(lane.n_bins) * size < 1 << 63:
                counts = np.unique(
                    sampled_keys[lane_idx] * size + bins, return_counts=True
                )[1]
                # Use combinations sampled only once to estimate how many the sample missed.
                n_expected = len(counts) + 2 * np.count_nonzero(counts == 1)
                if n_expected <= N_CODES or len(counts) == len(lane.keys):
                    growth_factors[lane_idx] = len(counts) / max(len(lane.keys), 1)
        if not growth_factors:
            lanes.append(Lane([], [], np.arange(1)))
        lane_idx = min(growth_factors, key=growth_factors.get, default=len(lanes) - 1)
        keys = sampled_keys[lane_idx] = sampled_keys.get(lane_idx, 0) * size + bins
        features, sizes, _ = lanes[lane_idx]
        lanes[lane_idx] = Lane([*features, feature], [*sizes, size], np.unique(keys))
    return lanes


def _finalize_lanes(
    lanes: list[Lane], packed_df: DataFrame, saved: list[Lane]
) -> list[Lane]:
    """Recompute lane keys from all rows, falling back to `_build_dense_lanes` on overflow."""
    find_keys = partial(
        blocks.occurring_keys, saved=saved, lanes=lanes, block_rows=_BLOCK_ROWS
    )
    valid_lanes, overflow_n_bins = [], {}
    for lane, keys in zip(
        lanes, packed_df.rdd.mapPartitions(find_keys).reduce(blocks.united)
    ):
        if len(keys) <= N_CODES:
            valid_lanes.append(lane._replace(keys=keys))
        else:
            overflow_n_bins.update(zip(lane.features, lane.n_bins))
    return valid_lanes + _build_dense_lanes(overflow_n_bins)


def _compute_split_stats(
    histograms: np.ndarray, binnings: list[Binning]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right (row count, residual sum) for each node and candidate split."""
    left_by_feature = []
    for edges, lane_idx, bin_lookup in binnings:
        bins = np.frombuffer(bin_lookup, np.uint8)
        cum_stats = np.zeros((len(histograms), len(bins) + 1, 2), np.int64)
        histograms[:, lane_idx, bins.argsort()].cumsum(axis=1, out=cum_stats[:, 1:])
        left_by_feature.append(
            cum_stats[:, np.sort(bins).searchsorted(np.arange(len(edges)), "right")]
        )
    left = np.concatenate(left_by_feature, axis=1)
    return left, histograms[:, 0].sum(axis=1, keepdims=True) - left


def _compute_split_gains(
    left: np.ndarray, right: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Return each split's variance reduction, or -inf if either child has too few rows."""
    (n_left, sum_left), (n_right, sum_right) = left.T.astype(float), right.T.astype(
        float
    )
    mean_diff = sum_left / np.maximum(n_left, 1) - sum_right / np.maximum(n_right, 1)
    gains = mean_diff**2 * (n_left * n_right) / (n_left + n_right) ** 2
    return np.where(np.minimum(n_left, n_right) >= min_leaf_rows, gains, -np.inf)


def _to_mllib_model(
    spark: SparkSession,
    trees: list[dict[int, _Node]],
    weights: list[float],
    binnings: list[Binning],
    features: Sequence[int],
) -> GBTClassificationModel:
    """Write the trees in MLlib's persistence format and load them as a model.

    Node impurity (variance) is not tracked, so it is written as NaN.
    """

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": "binned",
            "timestamp": 0,
        }
        params = {"paramMap": {}, "defaultParamMap": {"impurity": "variance"}}
        return json.dumps(
            {**header, "sparkVersion": spark.version, **params, **extra_fields}
        )

    nodes = []
    feature_indices = {-1: -1} | {feature: i for i, feature in enumerate(features)}
    for tree_id, tree in enumerate(trees):
        mllib_ids = {node_id: i for i, node_id in enumerate(sorted(tree, key=bin))}
        for node_id, node in tree.items():
            threshold = (
                [float(binnings[node.feature].edges[node.edge])]
                if node.feature >= 0
                else []
            )
            impurity_stats = [node.n_rows, node.n_rows * node.value, np.nan]
            fields = (
                mllib_ids[node_id],
                node.value,
                np.nan,
                impurity_stats,
                node.n_rows,
                node.gain,
            )
            children = mllib_ids.get(2 * node_id, -1), mllib_ids.get(
                2 * node_id + 1, -1
            )
            nodes.append(
                (
                    tree_id,
                    (
                        *fields,
                        *children,
                        (feature_indices[node.feature], threshold, -1),
                    ),
                )
            )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel")
    sizes = {"numFeatures": len(features), "numTrees": len(trees)}
    metadata_rows = [
        (build_metadata("classification.GBTClassificationModel", **sizes),)
    ]
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    schema = to_arrow_schema(StructType.fromDDL(_NODE_SCHEMA))
    tables = {
        "data": spark.createDataFrame(
            pa.table(list(map(list, zip(*nodes))), schema=schema)
        ),
        "treesMetadata": create_small_df(
            spark, tree_rows, "_1 int, _2 string, _3 double"
        ),
    }
    with scratch_scope(spark):
        model_dir = new_scratch_path(spark, "trees")
        create_small_df(spark, metadata_rows, "value string").coalesce(1).write.text(
            f"{model_dir}/metadata"
        )
        for name, df in tables.items():
            df.coalesce(1).write.parquet(f"{model_dir}/{name}")
        return GBTClassificationModel.load(model_dir)
