"""Compute pairwise correlations between the classifier's features and label in a single scan.

Each pair uses its pairwise-complete rows, which MLlib's `Correlation` does not support, and a
thousand `corr` aggregates would be far too slow. Tasks compute moments with matrix products, so
only one row per partition and pair is shuffled. This module is pickled by value.
"""

import sys
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from cardsieve.functions.cycles import DECIMALS
from cardsieve.functions.values import finite_or_null
from cardsieve.learning.inputs import (
    feature_names,
    feature_values,
    numeric_label,
    filter_labelled,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Statistics for variable `a` over the rows where both `a` and `b` are finite. `squares` is the sum of
# squared deviations from `mean`, and `products` is the sum of cross-products with the deviations of `b`.
_MOMENTS = ("n", "mean", "squares", "products", "low", "high")
_PARTIAL_MOMENT_COLUMNS = [f"{moment}_{side}" for side in "ab" for moment in _MOMENTS]


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute the pairwise Pearson `correlation` of all features and `label` over labelled rows.

    `n_rows` counts the rows where both variables are finite. The correlation is null if either is
    constant on those rows. `variable_a` sorts before `variable_b`.
    """
    names = sorted([*feature_names(features), "label"])
    labelled_df = filter_labelled(features).withColumn("label", numeric_label())
    values_df = labelled_df.select(*feature_values(labelled_df, names)).toDF(*names)
    schema = ", ".join(
        [
            "a bigint",
            "b bigint",
            *(f"{name} double" for name in _PARTIAL_MOMENT_COLUMNS),
        ]
    )
    partial_moments_df = values_df.mapInArrow(_task_moments, schema)

    n = col("n_a")
    pair_window = Window.partitionBy("a", "b")
    mean_deltas = {
        f"shift_{side}": mean
        - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)
        for side, mean in (("a", col("mean_a")), ("b", col("mean_b")))
    }
    norm_a, norm_b = (
        when(
            F.min(f"low_{side}") < F.max(f"high_{side}"),
            sqrt(F.sum(col(f"squares_{side}") + n * col(f"shift_{side}") ** 2)),
        )
        for side in "ab"
    )
    cross_products = F.sum(col("products_a") + n * col("shift_a") * col("shift_b"))
    raw_correlation = finite_or_null(
        try_divide(cross_products, finite_or_null(norm_a * norm_b))
    )
    correlation = F.round(raw_correlation, DECIMALS) + 0.0
    correlations_df = (
        partial_moments_df.withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(F.sum(n).cast("bigint").alias("n_rows"), correlation.alias("correlation"))
    )
    b_index = explode(sequence(col("a") + 1, lit(len(names) - 1)))
    pairs_df = (
        features.sparkSession.range(0, len(names) - 1, 1, 1)
        .toDF("a")
        .withColumn("b", b_index)
    )
    return pairs_df.join(correlations_df, ["a", "b"], "left").select(
        *(lit(names)[col(side).cast("int")].alias(f"variable_{side}") for side in "ab"),
        zeroifnull("n_rows").alias("n_rows"),
        "correlation",
    )


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        moments = _batch_moments(
            np.array([np.asarray(column) for column in batch.columns])
        )
        total = moments if total is None else _merge_moments(total, moments)
    if total is not None:
        a, b = np.nonzero(np.triu(total[0], 1))
        yield pa.record_batch(
            [a, b, *total[:, a, b], *total[:, b, a]],
            ["a", "b", *_PARTIAL_MOMENT_COLUMNS],
        )


def _batch_moments(values: np.ndarray) -> np.ndarray:
    """Compute pairwise moments in a few large blocks, as most variables share a missingness pattern."""
    is_finite = np.isfinite(values)
    variables_by_pattern = {}
    for variable, pattern in enumerate(is_finite):
        variables_by_pattern.setdefault(pattern.tobytes(), []).append(variable)
    moments = np.zeros((len(_MOMENTS), len(values), len(values)))
    moments[-2], moments[-1] = np.inf, -np.inf
    for groups in combinations_with_replacement(variables_by_pattern.values(), 2):
        complete_rows = np.flatnonzero(
            is_finite[groups[0][0]] & is_finite[groups[1][0]]
        )
        if not len(complete_rows):
            continue
        blocks = [values[group].take(complete_rows, axis=1) for group in groups]
        centred = [block - block.mean(axis=1, keepdims=True) for block in blocks]
        cross_products = centred[0] @ centred[1].T
        for side, other_side, products in (
            (0, 1, cross_products),
            (1, 0, cross_products.T),
        ):
            mean, low, high = (
                agg(blocks[side], axis=1)[:, None] for agg in (np.mean, np.min, np.max)
            )
            sum_squares = np.square(centred[side]).sum(axis=1)[:, None]
            for moment, value in zip(
                moments, (len(complete_rows), mean, sum_squares, products, low, high)
            ):
                moment[np.ix_(groups[side], groups[other_side])] = value
    return moments


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    n, delta = left[0] + right[0], right[1] - left[1]
    right_weight = right[0] / np.maximum(n, 1)
    return np.array(
        [
            n,
            left[1] + delta * right_weight,
            left[2] + right[2] + left[0] * right_weight * delta * delta,
            left[3] + right[3] + left[0] * right_weight * delta * delta.T,
            np.minimum(left[4], right[4]),
            np.maximum(left[5], right[5]),
        ]
    )
