"""Stage 1: load zipped JSON Lines, via a CSV cache, into a typed table with sequential ids."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardsieve.operators.columns import require_columns
from cardsieve.operators.ordered import with_position, write_in_order
from cardsieve.plans.workspace import QUARANTINE, TRANSACTIONS, Workspace
from cardsieve.runtime import new_scratch_path, scratch_scope
from cardsieve.schema import RECORD_TYPES, TXN_ID, to_ddl
from cardsieve.sources.archives import ARCHIVE_ID, LINE_NUMBER, ArchiveInputs
from cardsieve.sources.csv_files import read_written_csv, write_csv
from cardsieve.sources.records import (
    REASON_DETAIL,
    REASON,
    get_valid_records,
    get_rejected_records,
)
from cardsieve.sources.store import Store, Update

log = logging.getLogger(__name__)

CACHED_CSV = "csv"


def run_load(
    workspace: Workspace, archive_folder: str, infer_schema: bool = False
) -> None:
    """Save the loaded table, always reading from the cache.

    The cache is built only if no committed one exists. It is not checked against the archives, so
    new archives need a new workspace. Rejected archives and lines go to the cache's `quarantine`.

    With `infer_schema`, camelCase field names are accepted and unknown fields are also loaded.
    Downstream stages handle those columns by data type.
    """
    import_table(workspace, load_cached(workspace, archive_folder, infer_schema))


def load_cached(
    workspace: Workspace, archive_folder: str, infer_schema: bool = False
) -> DataFrame:
    """Read the workspace's CSV cache, populating it from the archives first if needed."""
    if not workspace.cache.latest().number:
        _fill_cache(workspace.cache, archive_folder, infer_schema)
    cache = workspace.cache.latest()
    if (source_folder := cache.notes["archives"]) != archive_folder:
        log.warning(
            "%s is not read: the workspace has a cache of %s.",
            archive_folder,
            source_folder,
        )
    return read_written_csv(
        workspace.spark, cache.folder(CACHED_CSV), cache.notes["schema"]
    )


def _fill_cache(cache: Store, archive_folder: str, infer_schema: bool) -> None:
    with scratch_scope(cache.spark), cache.update() as update:
        archives = ArchiveInputs.in_folder(cache.spark, archive_folder)
        parsed_df = archives.records(
            None if infer_schema else RECORD_TYPES, in_order=True
        )
        numbered_df, rejected_df = number_records(parsed_df)
        numbered_df = numbered_df.drop(ARCHIVE_ID, LINE_NUMBER)
        update.replace(QUARANTINE, rejected_df)
        write_csv(numbered_df, update.new_folder(CACHED_CSV))
        update.notes.update(
            archives=archive_folder, schema=to_ddl(dict(numbered_df.dtypes))
        )


def number_records(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ordered `ArchiveInputs.records` into valid rows, numbered from 1, and rejected rows."""
    if TXN_ID in parsed_df.columns:
        raise ValueError(
            "The records have a txn_id of their own; import them as a table instead."
        )
    lineage_columns = (ARCHIVE_ID, LINE_NUMBER)
    is_rejected = col(REASON).isNotNull()
    # Write the records so that lines are parsed only once. Valid rows sort first in each range
    # partition, so their positions in the written files number them by archive, file and line.
    sorted_df = parsed_df.sortWithinPartitions(is_rejected, *lineage_columns)
    records_df = write_in_order(
        sorted_df, new_scratch_path(parsed_df.sparkSession, "parsed")
    )
    numbered_df = with_position(records_df.filter(~is_rejected), TXN_ID)
    return numbered_df.select(
        TXN_ID, *get_valid_records(records_df).columns
    ), get_rejected_records(records_df, [*lineage_columns, REASON_DETAIL])


def import_table(workspace: Workspace, transactions: DataFrame) -> None:
    """Save transactions that already have a unique `txn_id` as the loaded table."""
    with workspace.loaded.update() as update:
        update.replace(TRANSACTIONS, transactions)
        _record_shape(update)


def link_table(workspace: Workspace, parquet_path: str) -> None:
    """Like `import_table`, but reference immutable Parquet data without copying it."""
    with workspace.loaded.update() as update:
        update.link(TRANSACTIONS, parquet_path)
        _record_shape(update)


def _record_shape(update: Update) -> None:
    df = update.read(TRANSACTIONS)
    require_columns(df, [TXN_ID])
    update.notes.update(n_rows=df.count(), n_cols=len(df.columns))
    log.info("Loaded %(n_rows)d rows of %(n_cols)d columns.", update.notes)
