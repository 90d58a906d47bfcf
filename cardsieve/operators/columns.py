"""Select, drop and normalize columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from cardsieve.functions.times import TIME_AND_DATE_FORMATS
from cardsieve.functions.values import MISSING_TOKENS, nan_to_null, token_to_null
from cardsieve.schema import LEAKAGE_COLUMNS

_KINDS = {"numeric": NumericType, "boolean": BooleanType, "text": StringType}


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise if a column is missing. `DataFrame.drop` would silently ignore a misspelt name."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"The table lacks required columns: {', '.join(missing_columns)}."
        )


def column_kind(df: DataFrame, name: str) -> str:
    """Classify a column as `numeric`, `boolean`, `text` or `other` by its data type."""
    data_type = df.schema[name].dataType
    return next(
        (kind for kind, cls in _KINDS.items() if isinstance(data_type, cls)), "other"
    )


def columns_of_kind(df: DataFrame, *kinds: str) -> list[str]:
    """Return the names of the columns of the given kinds, in schema order."""
    return [name for name in df.columns if column_kind(df, name) in kinds]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Select the columns of one kind. Booleans are not numeric."""
    return df.select(columns_of_kind(df, kind))


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, excluding unparsed times and dates."""
    return [
        name
        for name in columns_of_kind(df, "text")
        if name not in TIME_AND_DATE_FORMATS
    ]


def _can_be_nan(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, DoubleType | FloatType)


def present(df: DataFrame, name: str) -> Column:
    """Return the column with NaN replaced by null."""
    return nan_to_null(col(name)) if _can_be_nan(df, name) else col(name)


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return df.withColumns(
        {name: present(df, name) for name in df.columns if _can_be_nan(df, name)}
    )


def normalize_missing(
    df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Replace NaN and missing-value tokens with null in every column."""
    string_exprs = {
        name: token_to_null(col(name), tokens) for name in columns_of_kind(df, "text")
    }
    return nans_to_nulls(df).withColumns(string_exprs)


def drop_leakage(df: DataFrame, columns: Sequence[str] = LEAKAGE_COLUMNS) -> DataFrame:
    """Drop identifier columns that must not leak into a model; raise if one is missing."""
    require_columns(df, columns)
    return df.drop(*columns)


def capped_distinct_counts(df: DataFrame) -> dict[str, int]:
    """Return each column's distinct count, capped at 2 and ignoring null and NaN.

    Compares each column's min and max in a single scan, which avoids shuffling distinct values.
    """
    count_exprs = []
    for name in df.columns:
        min_value = F.min(present(df, name))
        max_value = F.max(present(df, name))
        count_exprs.append(
            when(min_value.isNull(), 0)
            .when(min_value == max_value, 1)
            .otherwise(2)
            .alias(name)
        )
    return df.agg(*count_exprs).first().asDict()


def drop_empty_columns(df: DataFrame, drop_constant: bool = False) -> DataFrame:
    """Drop columns that contain only null and NaN, and optionally constant columns."""
    if drop_constant:
        return df.drop(
            *(
                name
                for name, n_distinct in capped_distinct_counts(df).items()
                if n_distinct < 2
            )
        )
    non_null_counts = df.agg(
        *(F.count(present(df, name)) for name in df.columns)
    ).first()
    return df.drop(
        *(name for name, count in zip(df.columns, non_null_counts) if not count)
    )
