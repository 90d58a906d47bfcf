"""Backfill a streaming job from a stored feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.operators.deliveries import assign_batch_number
from cardsieve.sources.store import Store
from cardsieve.streaming.feed import read_feed

FeedJob = Callable[[DataFrame, Store], DataStreamWriter]

_QUEUE_DIR = "queue"
_INBOX_DIR = "inbox"


def replay(feed: DataFrame, job: FeedJob, store: Store, n_batches: int = 3) -> None:
    """Replay a stored feed through a job in arrival order, blocking until it completes.

    The feed is staged under the job's store with one directory per batch. The directories are
    moved into the stream's input directory one at a time, so each batch is read in parallel while
    batches stay in order. Call this again with the same store to resume after an interruption.
    """
    spark = store.spark
    staging = Store(spark, store.root.path("replay"))
    if not staging.latest().number:
        with staging.update() as update:
            batched_df = feed.withColumn("batch", assign_batch_number(feed, n_batches))
            update.replace_parts(_QUEUE_DIR, batched_df, by="batch")
            update.flush()
            if not update.parts(_QUEUE_DIR):
                # Stage an empty feed as one empty batch so the job still creates its tables.
                update.append(_QUEUE_DIR, batched_df, label="0")

    batch_dirs = staging.latest().parts(_QUEUE_DIR)
    delivered_labels = staging.root.names(_INBOX_DIR)
    staging.root.make(_INBOX_DIR)
    writer = job(read_feed(spark, staging.root.path(_INBOX_DIR)), store).trigger(
        availableNow=True
    )
    for label in sorted(batch_dirs, key=int):
        # Move while the stream is stopped, since directory renames are not atomic on object stores.
        if label not in delivered_labels:
            staging.root.rename(batch_dirs[label], f"{_INBOX_DIR}/{label}")
        writer.start().awaitTermination()
