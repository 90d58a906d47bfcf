"""Input table readers and output location helpers for the queries.

* `card_txns`: loaded transactions, not yet cleaned, with a unique `txn_id`.
* `txn_feed`: deliveries of incoming transactions, with `txn_id` and `received_at`.
* `txn_archives`, `txn_json_lines`, `txn_csv_files`: zip, JSON Lines and CSV exports.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.cleaning import deduplicate
from cardsieve.operators.deliveries import deduplicate_deliveries
from cardsieve.operators.parsing import parse_dates
from cardsieve.plans.load import link_table
from cardsieve.plans.workspace import Workspace
from cardsieve.runtime import materialize, new_scratch_path, repartition_small_scan
from cardsieve.schema import TXN_ID
from cardsieve.sources.store import Store


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def read_repartitioned_card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `card_txns` with enough partitions to run expensive per-row work in parallel."""
    return repartition_small_scan(card_txns(spark, data_dir), TXN_ID)


def txn_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_feed")


def read_deduplicated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `txn_feed` and drop duplicate deliveries."""
    return deduplicate_deliveries(txn_feed(spark, data_dir))


def prepare_feature_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cleaned rows with no malformed dates, for reuse across fitting passes."""
    return materialize(parse_dates(deduplicate(card_txns(spark, data_dir))))


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_scratch_path(spark, "output")


def open_output_store(spark: SparkSession, out_dir: str | None) -> Store:
    return Store(spark, resolve_output_dir(spark, out_dir))


def create_loaded_workspace(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Workspace:
    """Create a workspace with `card_txns` linked as its loaded table."""
    workspace = Workspace(spark, resolve_output_dir(spark, out_dir))
    link_table(workspace, table_path(data_dir, "card_txns"))
    return workspace
