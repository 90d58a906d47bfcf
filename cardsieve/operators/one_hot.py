"""One-hot encoding of low-cardinality string columns.

MLlib's encoder orders values by frequency or alphabetically, drops the last one and outputs a
vector. Here each value gets its own 0/1 column, numbered by first appearance, so appending rows to
a table never renumbers existing values.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat_ws,
    count,
    create_map,
    lit,
    when,
    xxhash64,
)

from cardsieve.operators.columns import categorical_columns
from cardsieve.operators.profile import MAX_ONE_HOT_LEVELS
from cardsieve.runtime import create_small_df
from cardsieve.schema import TXN_ID

# Screening only needs to distinguish low from high cardinality, so a small sketch is enough.
_SCREEN_ERROR = 0.1
_SCREEN_ROWS = 10_000


class Level(NamedTuple):
    """An indicator column, its value, and that value's first `txn_id` and count at fit time."""

    indicator: str
    column_name: str
    level_value: str | None
    first_txn_id: int
    n_ones: int


Vocabulary = Sequence[Level]


def approx_level_counts(df: DataFrame) -> Column:
    """Build an aggregate that maps each string column to its approximate distinct count."""
    pairs = (
        (lit(name), approx_count_distinct(name, _SCREEN_ERROR))
        for name in categorical_columns(df)
    )
    return create_map(*(expr for pair in pairs for expr in pair))


def find_one_hot_candidates(df: DataFrame, max_levels: int) -> list[str]:
    """Return the string columns with at most `max_levels` distinct values in the first rows."""
    names = categorical_columns(df)
    hashes = (when(col(name).isNotNull(), xxhash64(name)).alias(name) for name in names)
    column_samples = zip(*df.select(*hashes).take(_SCREEN_ROWS))
    return [
        name
        for name, values in zip(names, column_samples)
        if len({*values} - {None}) <= max_levels
    ]


def fit_vocabulary(
    df: DataFrame,
    max_levels: int = MAX_ONE_HOT_LEVELS,
    approx_counts: Mapping[str, int] | None = None,
    weight: str | None = None,
) -> Vocabulary:
    """Collect the levels of each string column that has 1 to `max_levels` distinct values.

    Values are numbered by their lowest `txn_id`. Null does not count toward the limit and is
    numbered last. An initial `approx_level_counts` scan, skipped if `approx_counts` is provided,
    excludes clearly high-cardinality columns, so only a few values per column are shuffled and
    collected. `weight` names a column holding the number of rows that each input row represents.
    """
    if approx_counts is None:
        approx_counts = df.agg(approx_level_counts(df)).first()[0]
    candidates = [
        name for name in df.columns if 0 < approx_counts.get(name, 0) <= 2 * max_levels
    ]
    if not candidates:
        return ()
    id_cols, n_ones = (
        ([TXN_ID, weight], F.sum(weight)) if weight else ([TXN_ID], count("*"))
    )
    level_rows = (
        df.unpivot(id_cols, candidates, "column_name", "level_value")
        .groupBy("column_name", "level_value")
        .agg(F.min(TXN_ID).alias("first_txn_id"), n_ones.alias("n_ones"))
        .collect()
    )
    level_rows.sort(key=lambda row: (row.level_value is None, row.first_txn_id))
    vocabulary = []
    for name in candidates:
        rows = [row for row in level_rows if row.column_name == name]
        if sum(row.level_value is not None for row in rows) <= max_levels:
            vocabulary += [
                Level(f"{name}_{index}", *row) for index, row in enumerate(rows, 1)
            ]
    return tuple(vocabulary)


def one_hot_encode(df: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """Replace each vocabulary column with 0/1 indicators. Unseen values encode as all zeros."""
    if vocabulary is None:
        vocabulary = fit_vocabulary(df)
    columns = []
    for name in df.columns:
        columns += [
            col(name).eqNullSafe(level.level_value).cast("int").alias(level.indicator)
            for level in vocabulary
            if level.column_name == name
        ] or [col(name)]
    return df.select(columns)


def active_indicator_names(vocabulary: Vocabulary) -> Column:
    """Return the sorted, comma-separated names of the indicators set to 1 in an encoded row."""
    names = sorted(level.indicator for level in vocabulary)
    return concat_ws(",", *(when(col(name) == 1, name) for name in names))


def vocabulary_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """Return the vocabulary as a DataFrame with one row per indicator."""
    schema = (
        "indicator string, column_name string, level_value string,"
        " first_txn_id bigint, n_ones bigint"
    )
    return create_small_df(spark, vocabulary, schema)
