"""Dense embeddings for text columns whose cardinality is too high for one-hot encoding.

Each value, such as a merchant, is profiled by how its transactions deviate from the average in
amount, risk score, entry mode, region, weekday and so on. The profiles are projected onto their
leading singular vectors, so values with similar transactions get similar embeddings. This is the
low-rank encoding of Johannemann et al., "Sufficient Representations for Categorical Variables" (2019).

The label is never used. The vocabulary stays distributed regardless of its size: only one small
features-by-features matrix per column is collected to the driver.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    avg,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    posexplode,
    transform,
    zeroifnull,
    zip_with,
)

from cardsieve.functions.once import evaluate_once
from cardsieve.functions.values import finite_or_null
from cardsieve.learning.inputs import (
    feature_names,
    feature_values,
    unencoded_text_columns,
)
from cardsieve.operators.calendar import ANGLE_COLUMNS, CALENDAR_PART_COLUMNS
from cardsieve.operators.skew import join_lookup
from cardsieve.runtime import checkpoint, create_small_df
from cardsieve.schema import TXN_ID

VECTOR_SIZE = 8

# Numeric columns with no meaningful average: arbitrary codes and cyclical calendar features.
_PROFILE_EXCLUDED_COLUMNS = (
    "card_cvv",
    "entered_cvv",
    *CALENDAR_PART_COLUMNS,
    *ANGLE_COLUMNS,
)
_SCHEMA = "column_name string, value string, n_rows bigint, vector array<double>"


def fit_embeddings(
    features: DataFrame,
    columns: Sequence[str] | None = None,
    size: int = VECTOR_SIZE,
    smoothing: float = 5.0,
) -> DataFrame:
    """Return (`column_name`, `value`, `n_rows`, `vector`) for each non-null value in `columns`.

    `columns` defaults to all unencoded text columns in the feature table. `smoothing` is a
    pseudo-count of average rows added to every value, which shrinks rare values' vectors toward zero.
    """
    columns = unencoded_text_columns(features) if columns is None else list(columns)
    if not columns:
        return create_small_df(features.sparkSession, [], _SCHEMA)
    names = [
        name
        for name in feature_names(features)
        if name not in _PROFILE_EXCLUDED_COLUMNS
    ]
    profiles_df = checkpoint(
        _compute_value_profiles(features, columns, names, smoothing)
    )
    components = from_json(
        lit(json.dumps(_compute_principal_components(profiles_df, len(names), size))),
        "map<string, array<array<double>>>",
    )
    vector = transform(
        components[col("column_name")],
        lambda component: aggregate(
            zip_with(component, "profile", lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        ),
    )
    return profiles_df.select("column_name", "value", "n_rows", vector.alias("vector"))


def _compute_value_profiles(
    features: DataFrame, columns: list[str], names: list[str], smoothing: float
) -> DataFrame:
    """Compute the smoothed mean of each standardized feature per categorical value."""
    # asinh compresses long tails like a log transform, but also accepts zero and negative values.
    transformed = transform(
        array(*feature_values(features, names)), lambda x: asinh(finite_or_null(x))
    )
    context_df = features.select(*columns, evaluate_once(transformed).alias("context"))
    context_cols = [get("context", index) for index in range(len(names))]
    means, stddevs = context_df.agg(
        array(*map(avg, context_cols)), array(*map(F.stddev, context_cols))
    ).first()
    z_score_sums = (
        zeroifnull(F.sum(value - mean) / stddev) if stddev else lit(0.0)
        for value, mean, stddev in zip(context_cols, means, stddevs)
    )
    profile = array(*(total / (count("*") + smoothing) for total in z_score_sums))
    return (
        context_df.unpivot("context", columns, "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"), profile.alias("profile"))
    )


def _compute_principal_components(
    profiles_df: DataFrame, n_features: int, size: int
) -> dict[str, list]:
    """Return the top `size` principal components of each column's profiles, weighted by row count."""
    weighted_entry = col("n_rows") * col("entry")
    gram_rows = (
        profiles_df.select("*", posexplode("profile").alias("place", "entry"))
        .groupBy("column_name", "place")
        .agg(
            array(
                *(F.sum(weighted_entry * col("profile")[j]) for j in range(n_features))
            )
        )
        .collect()
    )
    gram_matrices: dict[str, np.ndarray] = {}
    for column, index, sums in gram_rows:
        gram_matrices.setdefault(column, np.zeros((n_features, n_features)))[
            index
        ] = sums

    components = {}
    for column, gram in gram_matrices.items():
        eigenvectors = np.linalg.eigh(gram)[1].T[::-1][:size]
        # An eigenvector's sign is arbitrary. Normalize it to make the embeddings deterministic.
        top_loadings = np.take_along_axis(
            eigenvectors, np.abs(eigenvectors).argmax(axis=1, keepdims=True), axis=1
        )
        padded = np.pad(
            eigenvectors * np.sign(top_loadings),
            ((0, size - len(eigenvectors)), (0, 0)),
        )
        components[column] = padded.tolist()
    return components


def dimension_names(columns: Sequence[str], size: int = VECTOR_SIZE) -> list[str]:
    return [f"{column}_dim_{dim}" for column in columns for dim in range(1, size + 1)]


def with_embeddings(
    features: DataFrame,
    embeddings_df: DataFrame,
    columns: Sequence[str],
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Add `NAME_seen` and `NAME_dim_1` onward for each text column, from saved `fit_embeddings` output.

    Null and unseen values get the zero vector, which represents an average value.
    """
    vector = col("vector")
    for column in columns:
        lookup_df = embeddings_df.filter(col("column_name") == column).select(
            "value", "vector"
        )
        embedding_cols = {f"{column}_seen": vector.isNotNull()}
        for index, name in enumerate(dimension_names([column], size)):
            embedding_cols[name] = coalesce(vector[index], lit(0.0))
        features = join_lookup(
            features, lookup_df.toDF(column, "vector"), [column], spread_by=TXN_ID
        )
        features = features.withColumns(embedding_cols).drop("vector")
    return features
