"""A classifier bundled with its fitted feature encoding, so that it can score raw rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from cardsieve.learning.classifier import (
    PREDICTION,
    PROBABILITY,
    STANDARD,
    BoostingConfig,
    Classifier,
    fit_classifier,
    predict,
)
from cardsieve.learning.embeddings import (
    dimension_names,
    fit_embeddings,
    with_embeddings,
)
from cardsieve.learning.inputs import feature_names, filter_labelled
from cardsieve.operators.features import FeatureEncoding
from cardsieve.runtime import checkpoint
from cardsieve.schema import ACCOUNT, CATEGORY, LABEL, MERCHANT, TXN_ID
from cardsieve.sources.store import Store, Update, Version

DEFAULT_NAME = "model"

# Text columns that a model can embed, keyed by output column prefix.
EMBEDDED_COLUMNS = {"merchant": MERCHANT, "category": CATEGORY}


@dataclass(frozen=True)
class FraudModel:
    """The feature encoding, classifier and optional embeddings needed to score a transaction."""

    encoding: FeatureEncoding
    classifier: Classifier
    vectors: DataFrame | None = None

    @classmethod
    def fit(
        cls, clean: DataFrame, boosting: BoostingConfig = STANDARD, embed: bool = False
    ) -> Self:
        """Fit the encoding on a saved table of cleaned rows, and the trees on its labelled rows.

        With `embed`, also fit embeddings for `EMBEDDED_COLUMNS` on the labelled rows as extra features.
        """
        encoding = FeatureEncoding.fit(clean)
        if not embed:
            return cls(encoding, fit_classifier(encoding.transform(clean), boosting))
        labelled_df = filter_labelled(_encode_with_texts(encoding, clean))
        embeddings_df = checkpoint(fit_embeddings(labelled_df, list(EMBEDDED_COLUMNS)))
        names = [*feature_names(labelled_df), *dimension_names(list(EMBEDDED_COLUMNS))]
        classifier = fit_classifier(
            with_embeddings(labelled_df, embeddings_df, list(EMBEDDED_COLUMNS)),
            boosting,
            names,
        )
        return cls(encoding, classifier, embeddings_df)

    def features(self, df: DataFrame) -> DataFrame:
        """Return the classifier inputs and account, skipping rows with a malformed time or date."""
        if LABEL not in df.columns:
            df = df.withColumn(LABEL, lit(None).cast("boolean"))
        if self.vectors is None:
            return self.encoding.transform(df, also_keep=(ACCOUNT,))
        encoded_df = _encode_with_texts(self.encoding, df, [ACCOUNT])
        return with_embeddings(encoded_df, self.vectors, list(EMBEDDED_COLUMNS))

    def score(self, df: DataFrame) -> DataFrame:
        """Score each row independently, skipping rows with a malformed time or date.

        Returns `txn_id`, `account_number`, `is_fraud`, `fraud_probability` and `prediction`. The
        label is only passed through, and may be absent from `df`. A model with embeddings also
        returns `NAME_seen` (value is in the vocabulary) and `NAME_vector` for each embedded column.
        """
        embedding_cols = []
        if self.vectors is not None:
            embedding_cols += [f"{name}_seen" for name in EMBEDDED_COLUMNS]
            embedding_cols += [
                array(*dimension_names([name])).alias(f"{name}_vector")
                for name in EMBEDDED_COLUMNS
            ]
        scored_df = predict(self.classifier, self.features(df))
        return scored_df.select(
            TXN_ID, ACCOUNT, LABEL, *embedding_cols, PROBABILITY, PREDICTION
        )

    def save(self, update: Update, name: str = DEFAULT_NAME) -> None:
        """Add the model to a store's next version. All its artifacts are published atomically."""
        model_path = update.new_folder(name)
        trees = self.classifier.trees
        if trees is not None:
            trees.save(model_path)
        if self.vectors is not None:
            update.replace(f"{name}_vectors", self.vectors)
        update.notes[name] = {
            "has_trees": trees is not None,
            "has_vectors": self.vectors is not None,
            "encoding": self.encoding.to_dict(),
            "feature_names": self.classifier.feature_names,
        }

    @classmethod
    def load(cls, store: Store, name: str = DEFAULT_NAME) -> Self:
        """Load the named model from the store's latest complete version."""
        return cls.of_version(store.latest(), name)

    @classmethod
    def of_version(cls, version: Version, name: str = DEFAULT_NAME) -> Self:
        model_path = version.folder(name)
        metadata = version.notes[name]
        trees = (
            GBTClassificationModel.load(model_path) if metadata["has_trees"] else None
        )
        return cls(
            FeatureEncoding.from_dict(metadata["encoding"]),
            Classifier(tuple(metadata["feature_names"]), trees),
            version.read(f"{name}_vectors") if metadata.get("has_vectors") else None,
        )


def _encode_with_texts(
    encoding: FeatureEncoding, df: DataFrame, also_keep: Sequence[str] = ()
) -> DataFrame:
    """Build the feature table, passing through unencoded copies of `EMBEDDED_COLUMNS`."""
    text_cols = {name: col(column) for name, column in EMBEDDED_COLUMNS.items()}
    return encoding.transform(df.withColumns(text_cols), (*text_cols, *also_keep))


def flag_accounts(scored_df: DataFrame) -> DataFrame:
    """Aggregate `FraudModel.score` output by account, flagging those with any flagged transaction."""
    return (
        scored_df.filter(col(ACCOUNT).isNotNull())
        .groupBy(ACCOUNT)
        .agg(
            count("*").alias("n_txns"),
            F.sum(PREDICTION).alias("n_flagged"),
            F.max(PROBABILITY).alias("max_probability"),
        )
        .withColumn("is_flagged", col("n_flagged") > 0)
    )
