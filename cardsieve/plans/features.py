"""Stage 3: build the feature table from the clean table, and encode new rows the same way."""

import logging

from pyspark.sql import DataFrame

from cardsieve.learning.inputs import describe_inputs
from cardsieve.operators.calendar import Periods
from cardsieve.operators.features import FeatureEncoding
from cardsieve.operators.parsing import malformed_rows
from cardsieve.plans.workspace import (
    QUARANTINE,
    SOURCE_VERSION,
    TRANSACTIONS,
    Workspace,
)
from cardsieve.sources.store import Store, Update, Version

log = logging.getLogger(__name__)

COLUMNS = "columns"

_ENCODING = "encoding"
_PERIODS = "periods"


def run_features(workspace: Workspace, periods: Periods | None = None) -> None:
    """Fit the encoding on the latest committed clean table and apply it.

    Saves `transactions`, rows with malformed dates as `quarantine`, each column's role as
    `columns`, and the fitted encoding for `load_encoding`. `periods` sets the calendar periods: an
    empty mapping uses the observed maxima, and None reuses the previous run's setting.
    """
    periods = saved_periods(workspace.features.latest()) if periods is None else periods
    source_version = workspace.clean.latest()
    clean_df = source_version.read(TRANSACTIONS)
    encoding = FeatureEncoding.fit(clean_df, periods=periods)
    features_df = encoding.transform(clean_df)
    with workspace.features.update() as update:
        update.replace(TRANSACTIONS, features_df)
        update.replace(QUARANTINE, malformed_rows(clean_df))
        update.replace(COLUMNS, encoding.column_report(features_df))
        save_encoding(update, encoding)
        update.notes[_PERIODS] = dict(periods)
        update.notes[SOURCE_VERSION] = source_version.number
        update.notes.update(
            describe_inputs(features_df), n_rows=update.read(TRANSACTIONS).count()
        )
    log.info("Saved features for %(n_rows)d rows.", update.notes)


def saved_periods(version: Version) -> Periods:
    """Return the feature stage's configured calendar periods. Empty means the observed maxima."""
    return version.notes.get(_PERIODS, {})


def save_encoding(update: Update, encoding: FeatureEncoding) -> None:
    """Add a fitted encoding to a store's next version."""
    update.notes[_ENCODING] = encoding.to_dict()


def load_encoding(store: Store) -> FeatureEncoding:
    """Load the latest committed encoding from a store, such as a workspace's `features`."""
    metadata = store.latest().notes
    if _ENCODING not in metadata:
        raise FileNotFoundError(f"{store.root.path()} holds no fitted encoding.")
    return FeatureEncoding.from_dict(metadata[_ENCODING])


def encode_incoming(
    incoming_df: DataFrame, encoding_store: Store, output_store: Store
) -> None:
    """Encode and save new rows with exactly the feature table's columns, without refitting."""
    with output_store.update() as update:
        update.replace(
            TRANSACTIONS, load_encoding(encoding_store).transform(incoming_df)
        )
        update.replace(QUARANTINE, malformed_rows(incoming_df))
