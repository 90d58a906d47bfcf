"""Select and order the feature table columns used as classifier inputs."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from cardsieve.operators.columns import columns_of_kind, present, require_columns
from cardsieve.schema import LABEL, LEAKAGE_COLUMNS, TXN_ID

log = logging.getLogger(__name__)


def feature_names(features: DataFrame) -> list[str]:
    """Return sorted numeric and boolean column names, excluding the ID, label and leakage columns."""
    excluded = (TXN_ID, LABEL, *LEAKAGE_COLUMNS)
    return sorted(
        set(columns_of_kind(features, "numeric", "boolean")).difference(excluded)
    )


def unencoded_text_columns(features: DataFrame) -> list[str]:
    """Return the high-cardinality text columns left unencoded, which the classifier ignores."""
    return columns_of_kind(features, "text")


def describe_inputs(features: DataFrame) -> dict[str, list[str]]:
    """Log and return the ordered `feature_names` and the unencoded `leftover_text` columns."""
    names = feature_names(features)
    text_columns = unencoded_text_columns(features)
    log.info(
        "Model features, in order: %s. Text columns left out: %s.", names, text_columns
    )
    return {"feature_names": names, "leftover_text": text_columns}


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label; raise if the label column is missing."""
    require_columns(df, [LABEL])
    return df.filter(col(LABEL).isNotNull())


def numeric_label() -> Column:
    """Cast the label to an integer `label` column: 1 for fraud, 0 for non-fraud."""
    return col(LABEL).cast("int").alias("label")


def feature_values(features: DataFrame, names: Sequence[str]) -> list[Column]:
    """Cast the named features to doubles. Booleans become 1 or 0, and NaN becomes null."""
    require_columns(features, names)
    return [present(features, name).cast("double") for name in names]


def model_inputs(features: DataFrame) -> DataFrame:
    """Return (`txn_id`, `label`, `features`) per labelled row, with features in `feature_names` order."""
    feature_array = array(*feature_values(features, feature_names(features)))
    return filter_labelled(features).select(
        TXN_ID, numeric_label(), feature_array.alias("features")
    )
