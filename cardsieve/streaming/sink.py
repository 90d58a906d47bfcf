"""Write each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.runtime import cached, scratch_scope
from cardsieve.sources.store import Store, Update

_LAST_BATCH_KEY = "last_batch"


def store_writer(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, Update], None],
) -> DataStreamWriter:
    """Return a writer that commits each micro-batch as one store version. The caller starts it.

    All tables written by `process_batch` are committed atomically with the batch ID. On restart,
    Spark replays the last batch, which is either skipped or reprocessed against the same state.
    The streaming checkpoint is kept inside the store, so the two stay in sync.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        last_batch_id = store.latest().notes.get(_LAST_BATCH_KEY)
        if last_batch_id is not None and (batch_id <= last_batch_id or batch.isEmpty()):
            return
        with cached(batch), scratch_scope(store.spark), store.update() as update:
            process_batch(batch, update)
            update.notes[_LAST_BATCH_KEY] = batch_id

    writer = stream_df.writeStream.foreachBatch(commit_batch)
    return writer.option("checkpointLocation", store.root.path("_stream"))
