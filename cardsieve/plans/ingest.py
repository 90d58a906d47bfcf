"""Incremental ingestion of new archives into a saved loaded table and its clean table.

In addition to the `plans.merge` tables, the store contains:

* `loaded`: all valid records, each with its `txn_id` and its archive's path as `archive_id`.
* `archives`: every processed archive, with its `digest` and, for duplicates, `copy_of`.
* `rejected`: the archives and lines that could not be loaded, with their rejection reasons.

Each run commits all of these tables in a single version.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, struct

from cardsieve.operators.cleaning import SwipeRule
from cardsieve.operators.skew import broadcast_if_small, with_group_totals
from cardsieve.plans import merge
from cardsieve.plans.load import number_records
from cardsieve.plans.rules import resolve_rule
from cardsieve.runtime import materialize, scratch_scope
from cardsieve.schema import TXN_ID
from cardsieve.sources.archives import ARCHIVE_ID, LINE_NUMBER, ArchiveInputs
from cardsieve.sources.store import Store, Version

log = logging.getLogger(__name__)

LOADED = "loaded"
ARCHIVES = "archives"
REJECTED = "rejected"


def ingest_archives(folder: str, store: Store, rule: SwipeRule | None = None) -> None:
    """Load and clean the unprocessed archives in `folder`, in path order.

    Byte-identical duplicates of an earlier archive are registered but not loaded. New records
    continue the loaded table's `txn_id` sequence. Archives must be complete when they land and
    keep their paths. This is a no-op if there are no new archives.
    """
    version = store.latest()
    rule = resolve_rule(version, rule)
    with scratch_scope(store.spark):
        processed_df = version.read(ARCHIVES) if version.number else None
        new_archives = ArchiveInputs.in_folder(
            store.spark, folder, handled=processed_df
        )
        registry_df = materialize(
            _mark_duplicate_archives(materialize(new_archives.digests()), version)
        )
        if version.number and registry_df.isEmpty():
            return
        records_df = new_archives.without(
            registry_df.filter("copy_of IS NOT NULL")
        ).records(in_order=True)
        numbered_df, rejected_df = number_records(records_df)
        n_existing = version.notes.get("n_rows", 0)
        numbered_df = numbered_df.drop(LINE_NUMBER).withColumn(
            TXN_ID, col(TXN_ID) + n_existing
        )
        with store.update() as update:
            update.append(LOADED, numbered_df)
            update.append(ARCHIVES, registry_df)
            update.append(REJECTED, rejected_df)
            merge.add_loaded_rows(numbered_df.drop(ARCHIVE_ID), update, rule)
            update.notes["n_rows"] = n_existing + numbered_df.count()
    log.info(
        "The loaded table grew from %d to %d rows.", n_existing, update.notes["n_rows"]
    )


def _mark_duplicate_archives(digests_df: DataFrame, version: Version) -> DataFrame:
    """Add `copy_of`: the first archive with the same digest, or null for the first one itself."""
    archives_df = digests_df.withColumn("is_new", lit(True))
    if version.number:
        originals_df = version.read(ARCHIVES).filter("copy_of IS NULL")
        matched_df = originals_df.join(
            broadcast_if_small(digests_df), "digest", "left_semi"
        )
        archives_df = archives_df.union(
            matched_df.select(ARCHIVE_ID, "digest", lit(False))
        )
    arrival_order = {"first": struct("is_new", ARCHIVE_ID)}
    return (
        with_group_totals(archives_df, ["digest"], ARCHIVE_ID, mins=arrival_order)
        .filter("is_new")
        .select(
            ARCHIVE_ID,
            "digest",
            nullif(f"first.{ARCHIVE_ID}", ARCHIVE_ID).alias("copy_of"),
        )
    )


def read_loaded_with_clean_flag(version: Version) -> DataFrame:
    """Read the loaded table as of a version, flagging rows in the clean table with `is_clean`."""
    clean_ids_df = merge.read_clean(version).select(TXN_ID, lit(True).alias("is_clean"))
    return (
        version.read(LOADED)
        .join(clean_ids_df, TXN_ID, "left")
        .fillna({"is_clean": False})
    )
