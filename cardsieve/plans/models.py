"""Jobs that fit, save and apply models, target encodings and embeddings."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardsieve.learning.classifier import STANDARD, BoostingConfig
from cardsieve.learning.embeddings import (
    dimension_names,
    fit_embeddings,
    with_embeddings,
)
from cardsieve.learning.explanations import explain_scores
from cardsieve.learning.inputs import (
    feature_names,
    filter_labelled,
    unencoded_text_columns,
)
from cardsieve.learning.model import DEFAULT_NAME, FraudModel, flag_accounts
from cardsieve.learning.validation import areas_of_each, compare_feature_sets, counts
from cardsieve.operators.parsing import malformed_rows, parse_columns
from cardsieve.operators.splits import latest_split, train_test_split
from cardsieve.operators.target_encoding import (
    fit_target_encoding,
    with_target_encoding,
)
from cardsieve.plans.merge import FROM_FEED
from cardsieve.plans.workspace import QUARANTINE
from cardsieve.runtime import run_concurrently, materialize
from cardsieve.schema import CATEGORY, MERCHANT, RECEIVED_AT, TXN_ID
from cardsieve.sources.store import Store

log = logging.getLogger(__name__)

SCORES = "scores"
EXPLANATIONS = "explanations"
ACCOUNTS = "accounts"
CODES = "codes"
VECTORS = "vectors"
COMPARISON = "comparison"


def publish_model(
    clean_df: DataFrame,
    models: Store,
    config: BoostingConfig = STANDARD,
    use_embeddings: bool = False,
) -> None:
    """Fit a model on all labelled rows of a saved clean table, and save it."""
    model = FraudModel.fit(clean_df, config, use_embeddings)
    with models.update() as update:
        model.save(update)


def score_incoming(incoming_df: DataFrame, models: Store, output_store: Store) -> None:
    """Score rows with the saved model. Saves `scores`, an `accounts` summary and `quarantine`."""
    model = FraudModel.load(models)
    with output_store.update() as update:
        update.replace(SCORES, model.score(incoming_df))
        update.replace(QUARANTINE, malformed_rows(incoming_df))
        update.replace(ACCOUNTS, flag_accounts(update.read(SCORES)))


def explain_incoming(
    incoming_df: DataFrame, models: Store, output_store: Store
) -> None:
    """Explain the saved model's scores. Saves `explanations`, `quarantine` and feature names."""
    model_version = models.latest()
    with output_store.update() as update:
        update.replace(EXPLANATIONS, explain_scores(incoming_df, model_version))
        update.replace(QUARANTINE, malformed_rows(incoming_df))
        update.notes["feature_names"] = model_version.notes[DEFAULT_NAME][
            "feature_names"
        ]
    log.info(
        "The contributions are those of, in order: %(feature_names)s.", update.notes
    )


def publish_target_encoding(clean_df: DataFrame, store: Store) -> None:
    """Fit and save the smoothed fraud rate of each merchant and category."""
    encoding_df, base_rate = fit_target_encoding(clean_df)
    with store.update() as update:
        update.replace(CODES, encoding_df)
        update.notes["base_rate"] = base_rate


def with_saved_target_encoding(df: DataFrame, store: Store) -> DataFrame:
    """Add `merchant_code` and `category_code` using the encoding from `publish_target_encoding`."""
    version = store.latest()
    return with_target_encoding(df, version.read(CODES), version.notes["base_rate"])


def train_with_embeddings(
    features_df: DataFrame,
    store: Store,
    columns: Sequence[str] = (MERCHANT, CATEGORY),
    config: BoostingConfig = STANDARD,
) -> DataFrame:
    """Compare a `baseline` classifier with an `embedded` one that adds embeddings for `columns`.

    The embeddings are fitted on the training rows only and saved as `vectors`. Low-cardinality
    columns that are already one-hot encoded are skipped.
    """
    labelled_df = filter_labelled(features_df)
    columns = [name for name in columns if name in unencoded_text_columns(labelled_df)]
    split = train_test_split(labelled_df, seed=config.seed)
    with store.update() as update:
        update.replace(VECTORS, fit_embeddings(split.train(labelled_df), columns))
    embedded_df = materialize(
        with_embeddings(labelled_df, store.read(VECTORS), columns)
    )
    base_features = feature_names(labelled_df)
    feature_sets = {
        "baseline": base_features,
        "embedded": [*base_features, *dimension_names(columns)],
    }
    return compare_feature_sets(embedded_df, split, feature_sets, config)


def retrain_after_merge(
    loaded_df: DataFrame,
    clean_df: DataFrame,
    merged_df: DataFrame,
    models: Store,
    config: BoostingConfig = STANDARD,
) -> None:
    """Fit models on the pre- and post-merge data, and compare them on the latest transactions.

    `clean_df` and `merged_df` are the output of `merge.read_clean` before and after the feed, and
    `loaded_df` is the initial load. The test set is the most recently received 30% of the labelled
    rows with new ids. Saves the `stored` and `retrained` models and their `comparison`.
    """
    loaded_ids_df = loaded_df.select(TXN_ID, lit(True).alias("was_loaded"))
    labelled_df = materialize(filter_labelled(parse_columns(merged_df)))
    # Only feed rows can have new ids, so skip the join for all other rows.
    feed_df = materialize(
        labelled_df.filter(FROM_FEED).join(loaded_ids_df, TXN_ID, "left")
    )
    unchanged_df = labelled_df.filter(~col(FROM_FEED)).withColumn(
        "was_loaded", lit(True)
    )
    labelled_df = feed_df.unionByName(unchanged_df)
    is_new = col("was_loaded").isNull()
    split = latest_split(labelled_df.filter(is_new), RECEIVED_AT)
    metadata_columns = (FROM_FEED, RECEIVED_AT, "was_loaded")
    test_df = labelled_df.filter(is_new & split.is_test)
    training_sets = {
        "stored": parse_columns(clean_df).drop(*metadata_columns),
        "retrained": labelled_df.filter(~(is_new & split.is_test)).drop(
            *metadata_columns
        ),
    }

    with models.update() as update:

        def fit_and_score(name: str) -> tuple[tuple[str, int], DataFrame]:
            model = FraudModel.fit(training_sets[name], config)
            model.save(update, name)
            return (name, filter_labelled(training_sets[name]).count()), model.score(
                test_df
            )

        scores_by_model = dict(
            run_concurrently(
                models.spark, (partial(fit_and_score, n) for n in training_sets)
            )
        )
        comparison_df = areas_of_each(
            scores_by_model, "model string, n_train bigint"
        ).select(
            "model",
            "n_train",
            *counts(n_test=split.n_test),
            col("n_fraud").alias("n_test_fraud"),
            "roc_auc",
            "pr_auc",
        )
        update.replace(COMPARISON, comparison_df)
