"""Build the feature table from clean transactions.

`FeatureEncoding.fit` learns a small set of parameters from a table. `transform` is then a pure
projection, so stored, incoming and streaming rows all get the same features without a shuffle.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from cardsieve.functions.cards import cvv_matches
from cardsieve.operators.calendar import (
    Periods,
    calendar_maxima,
    with_cyclical_encoding,
)
from cardsieve.operators.columns import (
    column_kind,
    drop_leakage,
    nans_to_nulls,
    present,
    require_columns,
)
from cardsieve.operators.one_hot import (
    Level,
    Vocabulary,
    fit_vocabulary,
    approx_level_counts,
    one_hot_encode,
    find_one_hot_candidates,
)
from cardsieve.operators.parsing import parse_columns
from cardsieve.operators.profile import MAX_ONE_HOT_LEVELS
from cardsieve.runtime import checkpoint, create_small_df
from cardsieve.schema import LABEL, LEAKAGE_COLUMNS, TXN_ID

CVV_MATCH = "entered_cvv_match"


def with_cvv_match(df: DataFrame) -> DataFrame:
    """Add `entered_cvv_match`: whether the entered CVV matches the card's CVV."""
    return df.withColumn(CVV_MATCH, cvv_matches())


def _aggregate_struct_fields(
    agg_func: Callable[[Column], Column], df: DataFrame, struct_col: str
) -> Column:
    field_names = df.schema[struct_col].dataType.names
    return struct(
        *(agg_func(col(struct_col)[name]).alias(name) for name in field_names)
    )


@dataclass(frozen=True)
class FeatureEncoding:
    """Fitted parameters that determine the feature table's schema and values."""

    kept_columns: tuple[str, ...]
    empty_columns: tuple[str, ...]
    periods: Periods
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        max_levels: int = MAX_ONE_HOT_LEVELS,
        periods: Periods | None = None,
    ) -> Self:
        """Fit the encoding in one full scan, skipping rows with a malformed time or date.

        Empty columns are dropped, except for the id and the label; constant columns are kept.
        Calendar periods default to the observed maxima unless overridden by `periods`.
        """
        parsed_df = drop_leakage(parse_columns(df))
        count_exprs = (
            count(present(parsed_df, name)).alias(name) for name in parsed_df.columns
        )
        grouped_df = checkpoint(
            parsed_df.groupBy(
                find_one_hot_candidates(parsed_df.drop(TXN_ID), max_levels)
            ).agg(
                F.min(TXN_ID).alias(TXN_ID),
                count("*").alias("_n_rows"),
                struct(*count_exprs).alias("_n_values"),
                calendar_maxima(parsed_df).alias("_maxima"),
            )
        )
        non_null_counts, maxima, level_counts = grouped_df.agg(
            _aggregate_struct_fields(F.sum, grouped_df, "_n_values"),
            _aggregate_struct_fields(F.max, grouped_df, "_maxima"),
            approx_level_counts(grouped_df.drop(TXN_ID)),
        ).first()
        kept_columns = tuple(
            name
            for name in parsed_df.columns
            if non_null_counts[name] or name in (TXN_ID, LABEL)
        )
        return cls(
            kept_columns=kept_columns,
            empty_columns=tuple(
                name for name in parsed_df.columns if name not in kept_columns
            ),
            periods=dict(periods or maxima.asDict()),
            vocabulary=fit_vocabulary(
                grouped_df, max_levels, level_counts, weight="_n_rows"
            ),
        )

    def transform(self, df: DataFrame, also_keep: tuple[str, ...] = ()) -> DataFrame:
        """Build the feature table, skipping rows with a malformed time or date.

        `parsing.malformed_rows` returns the skipped rows. `also_keep` lists columns to pass through.
        """
        require_columns(df, self.kept_columns)
        parsed_df = nans_to_nulls(parse_columns(df))
        derived_df = with_cyclical_encoding(with_cvv_match(parsed_df), self.periods)
        derived_columns = derived_df.columns[len(parsed_df.columns) :]
        return one_hot_encode(
            derived_df.select(*self.kept_columns, *derived_columns, *also_keep),
            self.vocabulary,
        )

    def column_report(self, features_df: DataFrame) -> DataFrame:
        """Report the `role` of each feature column and each dropped or encoded input column."""
        roles = dict.fromkeys(LEAKAGE_COLUMNS, "dropped_leakage")
        roles |= dict.fromkeys(self.empty_columns, "dropped_empty")
        roles |= {level.column_name: "one_hot" for level in self.vocabulary}
        roles |= {level.indicator: "indicator" for level in self.vocabulary}
        roles |= {TXN_ID: "id", LABEL: "label"}
        role_by_kind = {"text": "high_cardinality", "other": "time_or_date"}
        for name in features_df.columns:
            kind = column_kind(features_df, name)
            roles.setdefault(name, role_by_kind.get(kind, kind))
        return create_small_df(
            features_df.sparkSession,
            list(roles.items()),
            "column_name string, role string",
        )

    def to_dict(self) -> dict[str, Any]:
        """Return the encoding as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def from_dict(cls, saved: dict[str, Any]) -> Self:
        return cls(
            kept_columns=tuple(saved["kept_columns"]),
            empty_columns=tuple(saved["empty_columns"]),
            periods=saved["periods"],
            vocabulary=tuple(Level(*level) for level in saved["vocabulary"]),
        )


def extract_features(
    df: DataFrame, encoding: FeatureEncoding | None = None
) -> DataFrame:
    """Build the feature table using `encoding`, fitting one on `df` if none is given."""
    return (encoding or FeatureEncoding.fit(df)).transform(df)
