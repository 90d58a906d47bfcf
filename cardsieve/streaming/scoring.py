"""Score the live feed with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.learning.model import FraudModel
from cardsieve.operators.parsing import malformed_rows
from cardsieve.plans.models import SCORES
from cardsieve.plans.workspace import QUARANTINE
from cardsieve.sources.store import Store, Update
from cardsieve.streaming.feed import drop_redeliveries
from cardsieve.streaming.sink import store_writer


def score_stream(feed: DataFrame, store: Store, models: Store) -> DataStreamWriter:
    """Append each transaction's score to `scores` exactly once, and quarantine malformed rows.

    The model is loaded when the stream starts; restart the stream to pick up a newer one.
    """
    model = FraudModel.load(models)

    def score_batch(batch: DataFrame, update: Update) -> None:
        batch = drop_redeliveries(batch, update)
        update.append(SCORES, model.score(batch))
        update.append(QUARANTINE, malformed_rows(batch))

    return store_writer(feed, store, score_batch)
