"""Equal-width histograms of amounts and of the gaps between repeated charges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, try_divide
from pyspark.sql.types import IntegralType

from cardsieve.functions.values import is_finite
from cardsieve.operators.gaps import GAP, find_short_gaps
from cardsieve.operators.repeats import REPEAT_WINDOW_S
from cardsieve.runtime import checkpoint, create_small_df
from cardsieve.schema import AMOUNT

_BIN_SCHEMA = "bin int, lo double, hi double"


def histogram(
    df: DataFrame, column: str, bins: int, weight: str | None = None
) -> DataFrame:
    """Count a column's finite values in `bins` equal-width bins from their minimum to their maximum.

    Returns (`bin`, `lo`, `hi`, `n`), empty bins included, or no rows if there are no values. Bins
    are closed on the left, and the last one also on the right. If all values are equal, the range
    is widened by 0.5 on each side. `weight` names a column of frequency weights.
    """
    spark = df.sparkSession
    value = col(column).cast("double")
    finite_df = df.filter(is_finite(value))
    low, high = finite_df.agg(F.min(value), F.max(value)).first()
    if low is None:
        return create_small_df(spark, [], f"{_BIN_SCHEMA}, n bigint")
    if low == high:
        low, high = low - 0.5, high + 0.5

    # For very large equal values the 0.5 is lost to rounding: the span stays 0 and they fall in
    # the last bin.
    span = high - low
    if isinstance(df.schema[column].dataType, IntegralType):
        # Multiply first so that an integer exactly on a bin edge falls in the correct bin.
        bin_position = try_divide((value - low) * bins, lit(span))
    else:
        bin_position = try_divide(value - low, lit(span)) * bins
    counts_df = finite_df.groupBy(
        least(floor(bin_position), lit(bins - 1)).cast("int").alias("bin")
    ).agg(F.sum(weight or lit(1)).alias("n"))
    bin_edges = [
        (i, low + i * span / bins, low + (i + 1) * span / bins) for i in range(bins)
    ]
    return (
        create_small_df(spark, bin_edges, _BIN_SCHEMA)
        .join(counts_df, "bin", "left")
        .fillna(0, ["n"])
    )


def amount_histogram(df: DataFrame, bins: int = 100) -> DataFrame:
    """Return a histogram of transaction amounts."""
    return histogram(df, AMOUNT, bins)


def swipe_gap_histogram(
    df: DataFrame, within_s: int = REPEAT_WINDOW_S, bins: int = 300
) -> DataFrame:
    """Return a histogram of gaps in the range [1, `within_s`) seconds, before any cleaning."""
    gap_counts_df = checkpoint(find_short_gaps(df, within_s - 1).groupBy(GAP).count())
    return histogram(gap_counts_df, GAP, bins, weight="count")
