"""Measure data drift between incoming transactions and a model's training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, count_if, floor, lit, try_divide, when

from cardsieve.functions.values import finite_or_null
from cardsieve.operators.columns import column_kind
from cardsieve.schema import AMOUNT, CATEGORY, MERCHANT, RISK_SCORE, TYPE

MONITORED_COLUMNS = (
    AMOUNT,
    "credit_limit",
    "open_balance",
    RISK_SCORE,
    "card_present",
    MERCHANT,
    CATEGORY,
    TYPE,
    "entry_mode",
    "acquirer_region",
    "terminal_kind",
    "currency_code",
)


def _bucketize(df: DataFrame, name: str) -> Column:
    """Bucket numbers on a log scale, four buckets per factor of e; cast other values to string."""
    if column_kind(df, name) != "numeric":
        return col(name).cast("string")
    # Approximates a logarithm above about 0.01, but is also defined for zero and negative numbers.
    scaled = finite_or_null(asinh(col(name).cast("double") * 100))
    return floor(4 * scaled).cast("string")


def compute_column_drift(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    columns: Sequence[str] = MONITORED_COLUMNS,
) -> DataFrame:
    """Compare each column's distribution between the incoming and stored rows.

    `distance` is the total variation distance: the fraction of rows, from 0 to 1, that would have to
    change level for the distributions to match; null if either input is empty. `n_unseen_levels`
    counts the levels found only in incoming rows, and `n_unseen_rows` counts those rows. Missing
    values form a separate level.
    """

    def unpivot_levels(df: DataFrame, is_incoming: bool) -> DataFrame:
        levels_df = df.select(*(_bucketize(df, name).alias(name) for name in columns))
        long_df = levels_df.unpivot([], list(columns), "column_name", "level")
        return long_df.withColumn("is_incoming", lit(is_incoming))

    n_stored = col("n_stored")
    n_incoming = col("n_incoming")
    freq_diff = try_divide(n_stored, lit(stored_df.count())) - try_divide(
        n_incoming, lit(incoming_df.count())
    )
    return (
        unpivot_levels(stored_df, False)
        .union(unpivot_levels(incoming_df, True))
        .groupBy("column_name", "level")
        .agg(
            count_if(~col("is_incoming")).alias("n_stored"),
            count_if("is_incoming").alias("n_incoming"),
        )
        .groupBy("column_name")
        .agg(
            (F.sum(F.abs(freq_diff)) / 2).alias("distance"),
            count_if(n_stored == 0).alias("n_unseen_levels"),
            F.sum(when(n_stored == 0, n_incoming).otherwise(0)).alias("n_unseen_rows"),
        )
    )
