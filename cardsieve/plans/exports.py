"""Jobs that import plain JSON Lines and CSV files and export tables as CSV."""

from pyspark.sql import DataFrame

from cardsieve.plans.workspace import QUARANTINE, TRANSACTIONS
from cardsieve.runtime import materialize, scratch_scope
from cardsieve.sources.csv_files import read_written_csv, write_csv
from cardsieve.sources.records import get_valid_records, get_rejected_records
from cardsieve.sources.store import Store

EXPORTED_CSV = "csv"


def save_records(records_df: DataFrame, store: Store) -> None:
    """Save the output of `read_json_lines` or `read_csv` as `transactions` and `quarantine`."""
    with scratch_scope(store.spark), store.update() as update:
        materialized_df = materialize(records_df)
        update.replace(TRANSACTIONS, get_valid_records(materialized_df))
        update.replace(QUARANTINE, get_rejected_records(materialized_df))


def export_csv(df: DataFrame, store: Store) -> DataFrame:
    """Write `df` as the store's `csv` export, replacing any previous export, and read it back."""
    with store.update() as update:
        write_csv(df, update.new_folder(EXPORTED_CSV))
    return read_written_csv(store.spark, store.latest().folder(EXPORTED_CSV), df.schema)
