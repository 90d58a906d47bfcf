"""Train and apply gradient-boosted trees on the feature table."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    greatest,
    least,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from cardsieve.learning.binned import BinnedRows
from cardsieve.learning.blocks import N_CODES
from cardsieve.learning.forest import (
    MAX_FEATURE_VALUE,
    MISSING_SENTINEL,
    finite,
    get_forest,
    probabilities,
)
from cardsieve.learning.inputs import (
    feature_names,
    feature_values,
    numeric_label,
    filter_labelled,
)
from cardsieve.operators.calendar import CALENDAR_COLUMNS
from cardsieve.operators.columns import require_columns
from cardsieve.operators.metrics import is_flagged
from cardsieve.operators.splits import SEED, random_sort_key
from cardsieve.runtime import checkpoint, run_concurrently, create_small_df
from cardsieve.schema import TXN_ID

log = logging.getLogger(__name__)

PROBABILITY = "fraud_probability"
PREDICTION = "prediction"

# Floating-point error alone can produce gains this small on rows with equal residuals.
_ROUNDING_NOISE = 1e-12

# Each tree level runs as a Spark job, where more tasks mean more overhead but less work per task.
# The optimal task count therefore scales with the square root of the row count, until cached partitions
# no longer fit in memory. It must not depend on the cluster: MLlib samples bin edges per partition.
_ROWS_WORTH_A_TASK = 4_000
_MAX_ROWS_PER_TASK = 2_000_000

# Binned training is much cheaper per row, but has more overhead per job than MLlib.
_ROWS_WORTH_BINNING = 500_000
_LEAST_SAMPLED_ROWS = 10_000


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient-boosted trees with logistic loss."""

    n_trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    max_bins: int = 256
    min_leaf_rows: int = 10
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.n_trees < 1:
            raise ValueError(f"There must be at least one tree, not {self.n_trees}.")


STANDARD = BoostingConfig()


@dataclass(frozen=True)
class Classifier:
    """A fitted tree ensemble and its input feature columns.

    If the training set was empty, `trees` is None and every row gets a fraud probability of 0.
    """

    feature_names: tuple[str, ...]
    trees: GBTClassificationModel | None


def feature_array(features: DataFrame, names: Sequence[str]) -> Column:
    """Build an array of the named features, clamped to a finite range, with a sentinel for nulls."""

    def clamp_and_fill(value: Column) -> Column:
        clamped = greatest(
            least(value, lit(MAX_FEATURE_VALUE)), lit(-MAX_FEATURE_VALUE)
        )
        return when(value.isNull(), MISSING_SENTINEL).otherwise(clamped)

    return transform(array(*feature_values(features, names)), clamp_and_fill)


def feature_vector(features: DataFrame, names: Sequence[str]) -> Column:
    return array_to_vector(feature_array(features, names))


def build_training_set(
    features: DataFrame,
    names: Sequence[str],
    n_rows: int | None = None,
    boosting: BoostingConfig = STANDARD,
) -> DataFrame | BinnedRows:
    """Return labelled rows as (`label`, `features`), checkpointed in balanced, deterministic partitions.

    Pass the labelled row count as `n_rows` if it is known. Large tables are binned instead, using
    the `max_bins` and `seed` of `boosting`.
    """
    labelled_df = filter_labelled(features)
    n_rows = labelled_df.count() if n_rows is None else n_rows
    if _should_bin(n_rows, boosting):
        return _bin_rows(labelled_df, names, n_rows, boosting)
    optimal_partitions = math.isqrt(n_rows // _ROWS_WORTH_A_TASK)
    n_partitions = max(1, optimal_partitions, math.ceil(n_rows / _MAX_ROWS_PER_TASK))
    partitioned_df = labelled_df.repartition(n_partitions, TXN_ID).sortWithinPartitions(
        TXN_ID
    )
    return checkpoint(
        partitioned_df.select(
            numeric_label(), feature_vector(labelled_df, names).alias("features")
        )
    )


def _should_bin(n_rows: int, boosting: BoostingConfig) -> bool:
    return n_rows >= _ROWS_WORTH_BINNING and boosting.max_bins <= N_CODES


def _bin_rows(
    rows: DataFrame, names: Sequence[str], n_rows: int, boosting: BoostingConfig
) -> BinnedRows:
    """Bin all rows, computing the bin edges from a sample of the same size that MLlib uses."""
    require_columns(rows, names)
    columns = [numeric_label(), *(col(name).cast("double") for name in names)]
    hash_bucket = pmod(xxhash64(random_sort_key(boosting.seed)), n_rows)
    sample_df = rows.filter(
        hash_bucket < max(boosting.max_bins**2, _LEAST_SAMPLED_ROWS)
    )
    return BinnedRows.of(
        rows.select(columns),
        sample_df.select(columns),
        n_rows,
        boosting.max_bins,
        finite,
    )


def _fit_binned_models(
    training_set: BinnedRows,
    feature_sets: Sequence[Sequence[int]],
    boosting: BoostingConfig,
) -> list[GBTClassificationModel]:
    return training_set.boost(
        feature_sets,
        boosting.n_trees,
        boosting.max_depth,
        boosting.learning_rate,
        boosting.min_leaf_rows,
        _ROUNDING_NOISE,
    )


def fit_trees(
    training_set: DataFrame | BinnedRows, boosting: BoostingConfig
) -> GBTClassificationModel | None:
    """Fit trees on the output of `build_training_set`, or return None if it is empty."""
    if isinstance(training_set, BinnedRows):
        return _fit_binned_models(
            training_set, [range(len(training_set.binnings))], boosting
        )[0]
    if training_set.isEmpty():
        log.warning(
            "There are no labelled rows to train on. The classifier will flag nothing."
        )
        return None
    return GBTClassifier(
        maxIter=boosting.n_trees,
        maxDepth=boosting.max_depth,
        stepSize=boosting.learning_rate,
        maxBins=boosting.max_bins,
        minInstancesPerNode=boosting.min_leaf_rows,
        minInfoGain=_ROUNDING_NOISE,
        seed=boosting.seed,
        lossType="logistic",
    ).fit(training_set)


def fit_classifier(
    features: DataFrame,
    boosting: BoostingConfig = STANDARD,
    names: Sequence[str] | None = None,
    n_rows: int | None = None,
) -> Classifier:
    """Fit on the labelled rows of a feature table, using all its features or only `names`."""
    names = tuple(feature_names(features) if names is None else names)
    return Classifier(
        names, fit_trees(build_training_set(features, names, n_rows), boosting)
    )


def fit_classifiers(
    features: DataFrame,
    boosting: BoostingConfig,
    feature_sets: Sequence[Sequence[str]],
    n_rows: int,
) -> list[Classifier]:
    """Fit one classifier per feature set. On large tables, the models share binning and scans."""
    if not _should_bin(n_rows, boosting):
        fit_jobs = (
            partial(fit_classifier, features, boosting, names, n_rows)
            for names in feature_sets
        )
        return run_concurrently(features.sparkSession, fit_jobs)
    all_names = sorted(set().union(*feature_sets))
    feature_indices = [
        [all_names.index(name) for name in names] for names in feature_sets
    ]
    models = _fit_binned_models(
        _bin_rows(filter_labelled(features), all_names, n_rows, boosting),
        feature_indices,
        boosting,
    )
    return [
        Classifier(tuple(names), trees) for names, trees in zip(feature_sets, models)
    ]


def predict(classifier: Classifier, features: DataFrame) -> DataFrame:
    """Add `fraud_probability` and `prediction`, which is 1 if the probability exceeds 0.5."""
    if classifier.trees is None:
        return features.withColumns({PROBABILITY: lit(0.0), PREDICTION: lit(0)})
    feature_cols = feature_values(features, classifier.feature_names)
    forest = get_forest(features.sparkSession, classifier.trees)
    n_features = len(feature_cols)

    @arrow_udf("double")
    def predict_probability(rows: pa.Array) -> pa.Array:
        return pa.array(
            probabilities(
                forest.log_odds(finite(rows.flatten()).reshape(-1, n_features))
            )
        )

    scored_df = features.select(
        *features.columns, predict_probability(array(*feature_cols)).alias(PROBABILITY)
    )
    return scored_df.withColumn(PREDICTION, is_flagged(col(PROBABILITY)).cast("int"))


def feature_importance(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return each feature's share of the total gain, ranked from 1 with ties broken by name."""
    importances = dict.fromkeys(classifier.feature_names, 0.0)
    if classifier.trees is not None:
        importances.update(
            zip(importances, classifier.trees.featureImportances.toArray().tolist())
        )
    ranked = sorted(importances.items(), key=lambda pair: (-pair[1], pair[0]))
    rows = [
        (name, name in CALENDAR_COLUMNS, importance, rank)
        for rank, (name, importance) in enumerate(ranked, 1)
    ]
    schema = (
        "feature string, is_calendar boolean, importance double, importance_rank int"
    )
    return create_small_df(spark, rows, schema)
