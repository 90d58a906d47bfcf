"""Queries that load, validate and export transaction files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from cardsieve.operators import columns, parsing
from cardsieve.operators.sketches import quantile_cuts
from cardsieve.plans import ingest
from cardsieve.plans.exports import export_csv, save_records
from cardsieve.plans.load import import_table, run_load
from cardsieve.plans.report import SAVED_RUN, report_stages
from cardsieve.plans.stages import model_report, run_stages, stage_report
from cardsieve.plans.workspace import QUARANTINE, TRANSACTIONS, Workspace
from cardsieve.queries import sql_parts as sql
from cardsieve.queries.tables import (
    card_txns,
    resolve_output_dir,
    open_output_store,
    read_table,
    read_repartitioned_card_txns,
)
from cardsieve.runtime import new_scratch_path, scratch_scope, repartition_small_scan
from cardsieve.schema import ACCOUNT, AMOUNT, MERCHANT, RECORD_TYPES, TIME, TXN_ID
from cardsieve.sources import archives, csv_files, json_lines
from cardsieve.sources.csv_pieces import CSV_TEXT
from cardsieve.sources.landing import land_files, land_lines, file_number_from_path
from cardsieve.sources.records import (
    FILE,
    RAW_TEXT,
    get_valid_records,
    get_rejected_records,
)
from cardsieve.sources.store import Store


def _archive_folder(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "archives")
    archives_df = read_table(spark, data_dir, "txn_archives")
    land_files(archives_df, "archive_id", "zip_bytes", ".zip", landing_dir)
    return landing_dir


def _csv_folder(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_scratch_path(spark, "csv")
    land_files(
        read_table(spark, data_dir, "txn_csv_files"),
        "file_id",
        "csv_text",
        ".csv",
        landing_dir,
    )
    return landing_dir


def _json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = repartition_small_scan(
        read_table(spark, data_dir, "txn_json_lines"), "line_id"
    )
    return lines.select(col("line_text").alias(RAW_TEXT))


def load_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the zipped exports through a CSV cache into a typed table with transaction IDs."""
    workspace = Workspace(spark, resolve_output_dir(spark, out_dir))
    with scratch_scope(spark):
        run_load(workspace, _archive_folder(spark, data_dir))
    return workspace.loaded.read(TRANSACTIONS)


def archives_to_model_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run load, clean, features and training on the zipped exports, and report on all four."""
    workspace = Workspace(spark, resolve_output_dir(spark, out_dir))
    with scratch_scope(spark):
        run_stages(
            workspace,
            partial(run_load, archive_folder=_archive_folder(spark, data_dir)),
        )
    return model_report(workspace)


def report_saved_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and clean the archives, then return each saved table's shape and its two histograms."""
    workspace_dir = resolve_output_dir(spark, out_dir)
    with scratch_scope(spark):
        load = partial(run_load, archive_folder=_archive_folder(spark, data_dir))
        run_stages(Workspace(spark, workspace_dir), load, until="clean")
    return report_stages(Workspace(spark, workspace_dir)).drop(SAVED_RUN)


def ingest_new_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_batches: int = 3
) -> DataFrame:
    """Land the archives in batches, ingesting each incrementally into the loaded and clean tables."""
    archives_df = read_table(spark, data_dir, "txn_archives")
    store = open_output_store(spark, out_dir)
    archive_id = col(archives.ARCHIVE_ID)
    landing_store = Store(spark, store.root.path("landed"))
    if not landing_store.latest().number:
        with landing_store.update() as update:
            update.notes["cuts"] = quantile_cuts(
                archives_df, archive_id, n_batches, 50 * n_batches
            )
    batch_col = sum(
        (
            (archive_id > cut).cast("int")
            for cut in landing_store.latest().notes["cuts"]
        ),
        lit(0),
    )
    landing_store.root.make("inbox")
    for batch_id in range(n_batches):
        if not landing_store.root.exists(batch_dir := f"inbox/{batch_id:06d}"):
            with landing_store.update() as update:
                staging_dir = update.new_folder("draft")
                land_files(
                    archives_df.filter(batch_col == batch_id),
                    "archive_id",
                    "zip_bytes",
                    ".zip",
                    staging_dir,
                )
            landing_store.root.rename(staging_dir, batch_dir)
        ingest.ingest_archives(landing_store.root.path("inbox"), store)
    return ingest.read_loaded_with_clean_flag(store.latest()).select(
        TXN_ID,
        file_number_from_path(archive_id).alias("archive_id"),
        ACCOUNT,
        TIME,
        AMOUNT,
        MERCHANT,
        "is_clean",
    )


def resume_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the feature table in two runs, and report which stages the second run reused."""
    workspace = Workspace(spark, resolve_output_dir(spark, out_dir))
    load = partial(import_table, transactions=card_txns(spark, data_dir))
    run_stages(workspace, load, until="clean")
    return stage_report(workspace, run_stages(workspace, load, until="features"))


RESUME_STAGES_SQL = f"""
WITH {sql.CLEANING_CTES},
features AS (SELECT * FROM clean WHERE {sql.valid_dates_sql(*sql.DATE_COLUMNS)}),
loaded AS (FROM card_txns)
""" + sql.union_all(
    f"""SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT txn_id) AS n_ids,
               count(*) FILTER (is_fraud) AS n_fraud, {stage != "features"} AS reused
        FROM {stage}""" for stage in ("loaded", "clean", "features")
)


def archive_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archive's contents before loading, flagging unreadable and duplicate archives."""
    return archives.archive_load_report(read_table(spark, data_dir, "txn_archives"))


def read_zipped_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records with their source archive and line number, for lineage."""
    return get_valid_records(
        archives.ArchiveInputs(read_table(spark, data_dir, "txn_archives")).records()
    )


def load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a load would reject, by reason, for follow-up with the data provider."""
    records = archives.ArchiveInputs(
        read_table(spark, data_dir, "txn_archives")
    ).records()
    return (
        get_rejected_records(records, [archives.ARCHIVE_ID])
        .groupBy("reason")
        .agg(
            count("*").alias("n_rejected"),
            count_distinct(archives.ARCHIVE_ID).alias("n_archives"),
            F.min(archives.ARCHIVE_ID).alias("first_archive_id"),
        )
    )


def read_json_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the plain JSON Lines exports with the declared schema, and quarantine invalid lines."""
    store = open_output_store(spark, out_dir)
    with scratch_scope(spark):
        landing_dir = new_scratch_path(spark, "json")
        land_lines(read_table(spark, data_dir, "txn_json_lines"), landing_dir)
        save_records(json_lines.read_json_lines(spark, landing_dir), store)
    return store.read(TRANSACTIONS).select(*RECORD_TYPES)


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field names and types of the JSON Lines exports."""
    return json_lines.infer_json_schema(_json_lines(spark, data_dir))


def missing_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing-value tokens in each field of the JSON Lines exports."""
    return json_lines.missing_token_counts(_json_lines(spark, data_dir))


def read_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the CSV exports with the declared schema, and quarantine invalid records."""
    store = open_output_store(spark, out_dir)
    with scratch_scope(spark):
        save_records(csv_files.read_csv(spark, _csv_folder(spark, data_dir)), store)
    return store.read(TRANSACTIONS).select(*RECORD_TYPES)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of the CSV exports."""
    files = repartition_small_scan(
        read_table(spark, data_dir, "txn_csv_files"), "file_id"
    )
    return csv_files.infer_csv_schema(
        files.select(col("file_id").alias(FILE), CSV_TEXT)
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the transactions as CSV, and return the rows read back from those files."""
    return export_csv(
        read_repartitioned_card_txns(spark, data_dir), open_output_store(spark, out_dir)
    )


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaNs and missing-value tokens in the transactions with null."""
    return columns.normalize_missing(card_txns(spark, data_dir))


_TOKENS_AS_NULLS = ", ".join(
    f"CASE WHEN {name} NOT IN ({sql.MISSING_TOKENS_SQL}) THEN {name} END AS {name}"
    for name, dtype in RECORD_TYPES.items()
    if dtype == "string"
)
NORMALIZE_MISSING_SQL = (
    f"SELECT * REPLACE ({sql.NANS_AS_NULLS}, {_TOKENS_AS_NULLS}) FROM card_txns"
)
CSV_ROUND_TRIP_SQL = NORMALIZE_MISSING_SQL


def validate_times_and_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List malformed timestamps and dates. Saves the parsed valid rows and quarantines the rest."""
    transactions = card_txns(spark, data_dir)
    store = open_output_store(spark, out_dir)
    with store.update() as update:
        update.replace(TRANSACTIONS, parsing.parse_columns(transactions))
        update.replace(QUARANTINE, parsing.malformed_rows(transactions))
    return parsing.list_parse_errors(store.read(QUARANTINE))


VALIDATE_TIMES_AND_DATES_SQL = sql.union_all(
    f"""SELECT txn_id, '{name}' AS column_name, {name} AS raw_value,
               if(regexp_full_match({name}, '{pattern}'), 'calendar', 'format') AS fault
        FROM card_txns WHERE NOT {sql.valid_dates_sql(name)}"""
    for name, (pattern, _) in sql.DATETIME_FORMATS.items()
)


def parse_times_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four timestamp and date columns, dropping transactions with malformed values."""
    return parsing.parse_columns(card_txns(spark, data_dir))


PARSE_TIMES_AND_DATES_SQL = f"""
SELECT * REPLACE ({sql.parse_timestamp_sql("transaction_date_time")} AS transaction_date_time,
                  {", ".join(f"({sql.parse_timestamp_sql(name)})::DATE AS {name}" for name in sql.DATE_COLUMNS)})
FROM card_txns WHERE {sql.valid_dates_sql(*sql.DATETIME_FORMATS)}
"""
