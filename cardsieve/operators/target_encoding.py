"""Target encoding of high-cardinality string columns as smoothed fraud rates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from cardsieve.operators.skew import join_lookup
from cardsieve.runtime import checkpoint
from cardsieve.schema import CATEGORY, LABEL, MERCHANT, TXN_ID

TARGET_ENCODING_COLUMNS = {MERCHANT: "merchant_code", CATEGORY: "category_code"}


def fit_target_encoding(
    df: DataFrame,
    columns: Sequence[str] = tuple(TARGET_ENCODING_COLUMNS),
    smoothing: float = 20.0,
) -> tuple[DataFrame, float | None]:
    """Return the (`column_name`, `value`, `code`) table and base fraud rate of the labelled rows.

    `code` is the value's fraud rate after adding `smoothing` pseudo-observations at the base rate,
    which shrinks rare values toward that rate. The base rate is None if no row has a label.
    """
    counts_df = checkpoint(
        df.filter(col(LABEL).isNotNull())
        .unpivot(LABEL, list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"), count_if(LABEL).alias("n_fraud"))
    )
    # Every row is counted once per column, which cancels out in the ratio.
    base_rate = counts_df.agg(F.sum("n_fraud") / F.sum("n")).first()[0]
    smoothed_rate = (col("n_fraud") + smoothing * (base_rate or 0.0)) / (
        col("n") + smoothing
    )
    encoding_df = counts_df.dropna(subset="value").select(
        "column_name", "value", smoothed_rate.alias("code")
    )
    return encoding_df, base_rate


def with_target_encoding(
    df: DataFrame,
    encoding_df: DataFrame,
    base_rate: float | None,
    output_columns: Mapping[str, str] = TARGET_ENCODING_COLUMNS,
) -> DataFrame:
    """Add an encoded column per `output_columns` entry. Null and unseen values get `base_rate`."""
    for input_col, output_col in output_columns.items():
        lookup_df = encoding_df.filter(col("column_name") == input_col).select(
            "value", "code"
        )
        df = join_lookup(
            df, lookup_df.toDF(input_col, output_col), [input_col], spread_by=TXN_ID
        )
        df = df.withColumn(output_col, coalesce(output_col, lit(base_rate)))
    return df
