"""Deduplicate a stored delivery feed and split it into batches by arrival time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, size

from cardsieve.functions.times import to_clock_seconds
from cardsieve.operators.sketches import quantile_cuts
from cardsieve.schema import RECEIVED_AT, TXN_ID


def deduplicate_deliveries(feed_df: DataFrame) -> DataFrame:
    """Return the latest delivery for each `txn_id`. Ties are identical redeliveries.

    Spark drops duplicates within each task before the shuffle, so a hot id does not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(TXN_ID).orderBy(desc(RECEIVED_AT))
    )
    return feed_df.withColumn("copy", row_number).filter(col("copy") == 1).drop("copy")


def assign_batch_number(feed_df: DataFrame, n_batches: int) -> Column:
    """Return a batch number from 0 to `n_batches - 1`, splitting evenly in `received_at` order."""
    if n_batches < 1:
        raise ValueError(f"There must be at least one batch, not {n_batches}.")
    if n_batches == 1:
        return lit(0)
    received_second = to_clock_seconds(col(RECEIVED_AT))
    boundaries = quantile_cuts(feed_df, received_second, n_batches, 50 * n_batches)
    return size(
        F.filter(lit(boundaries).cast("array<bigint>"), lambda x: x < received_second)
    )
