"""Read the live transaction feed, deduplicate redeliveries and track the watermark.

First deliveries arrive in `received_at` order, but event times are out of order, and a terminal
with a wrong clock can send timestamps far in the future. One such timestamp would advance an
event-time watermark and make Spark drop valid rows. The watermark here is therefore based on
arrival time and trails the latest `received_at` by one day. A row is late if it arrives more than a
day after its event time, so all on-time rows before the watermark have been received. A file can
still be delayed on its way to the input directory. Its rows are never dropped: a job either
processes them or quarantines them as `delayed`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct, when

from cardsieve.functions.times import SECONDS_PER_DAY, to_clock_seconds
from cardsieve.operators.gaps import transaction_second
from cardsieve.operators.parsing import transaction_time
from cardsieve.runtime import materialize
from cardsieve.schema import FEED_TYPES, RECEIVED_AT, TXN_ID, to_ddl
from cardsieve.sources.store import Update, Version, get_partition_labels

ALLOWED_LATENESS_S = SECONDS_PER_DAY

SEEN_IDS_TABLE = "seen"
LATE = "late"
DELAYED = "delayed"
WATERMARK_KEY = "horizon"
END_OF_INPUT_WATERMARK = 2**62


def read_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream feed records from the Parquet files in `input_dir` and its subdirectories."""
    return spark.readStream.schema(to_ddl(FEED_TYPES)).parquet(
        input_dir, recursiveFileLookup=True
    )


def drop_redeliveries(batch: DataFrame, update: Update) -> DataFrame:
    """Drop redeliveries of any age from a batch and record the remaining IDs in `seen`.

    A redelivery has the same `received_at` as the original. IDs are therefore partitioned by
    arrival date, and a batch is checked only against the partitions for its own dates.
    """
    received_date = coalesce(
        col(RECEIVED_AT).cast("date").cast("string"), lit("unknown")
    )
    # A struct makes the join key null-safe.
    join_key = struct(TXN_ID, RECEIVED_AT).alias("delivery")
    new_df = batch.dropDuplicates([TXN_ID, RECEIVED_AT])
    if SEEN_IDS_TABLE in update.tables:
        seen_df = update.read(
            SEEN_IDS_TABLE, get_partition_labels(batch, received_date)
        ).select(join_key)
        new_df = (
            new_df.select("*", join_key)
            .join(seen_df, "delivery", "left_anti")
            .drop("delivery")
        )
    new_df = materialize(new_df)
    update.append_parts(
        SEEN_IDS_TABLE, new_df.select(TXN_ID, RECEIVED_AT), received_date
    )
    return new_df


def classify_lateness(df: DataFrame, version: Version) -> Column:
    """Return `late` if `is_late`, `delayed` if the event time precedes the watermark, else null."""
    is_before_watermark = transaction_second(df) < version.notes.get(WATERMARK_KEY, 0)
    return when(is_late(df), LATE).when(is_before_watermark, DELAYED)


def is_late(df: DataFrame) -> Column:
    """Return whether a row arrived over a day after its event time; false without a valid time."""
    delay = col(RECEIVED_AT) - transaction_time(df)
    return (delay > expr(f"INTERVAL {ALLOWED_LATENESS_S} SECONDS")).eqNullSafe(True)


def next_watermark(version: Version) -> Column:
    """Return an aggregate expression for the watermark after a batch.

    The value is in clock seconds (see `to_clock_seconds`) and never decreases.
    """
    watermark = version.notes.get(WATERMARK_KEY, 0)
    if watermark == END_OF_INPUT_WATERMARK:
        raise RuntimeError(
            f"The input of {version.root.path()} was declared ended, but more came."
        )
    return greatest(
        F.max(to_clock_seconds(col(RECEIVED_AT))) - ALLOWED_LATENESS_S, lit(watermark)
    )
