"""Ingest JSON Lines files as they arrive in a landing directory.

Tables: `transactions` (typed records with their source file), `quarantine`, and `files`
(per-file counts that account for every input line).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from cardsieve.functions.values import money_subtotal, money_sum
from cardsieve.plans.workspace import QUARANTINE, TRANSACTIONS
from cardsieve.runtime import create_small_df
from cardsieve.schema import AMOUNT, to_ddl
from cardsieve.sources.json_lines import BLANK_LINE, parse_json_lines, read_text_lines
from cardsieve.sources.records import (
    FILE,
    REASON,
    get_valid_records,
    get_rejected_records,
)
from cardsieve.sources.store import Store, Update
from cardsieve.streaming.sink import store_writer

FILES_TABLE = "files"

_COUNT_COLUMNS = ("n_blank", "n_loaded", "n_rejected")
_FILES_SCHEMA = to_ddl(
    {FILE: "string", **dict.fromkeys(_COUNT_COLUMNS, "bigint"), AMOUNT: "double"}
)


def load_json_lines_stream(
    input_dir: str, store: Store, max_files_per_batch: int = 10_000
) -> DataStreamWriter:
    """Recursively load each line under `input_dir` exactly once. Files must be complete on arrival."""
    reader = store.spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
    return store_writer(
        parse_json_lines(read_text_lines(reader, input_dir)), store, _process_batch
    )


def _process_batch(lines: DataFrame, update: Update) -> None:
    is_blank = col(REASON).eqNullSafe(BLANK_LINE)
    is_valid = col(REASON).isNull()
    file_stats_df = lines.groupBy(FILE).agg(
        count_if(is_blank).alias("n_blank"),
        count_if(is_valid).alias("n_loaded"),
        count_if(~is_blank & ~is_valid).alias("n_rejected"),
        money_subtotal(when(is_valid, col(AMOUNT))).alias(AMOUNT),
    )
    update.append(TRANSACTIONS, get_valid_records(lines))
    update.append(QUARANTINE, get_rejected_records(lines.filter(~is_blank)))
    update.append(FILES_TABLE, file_stats_df)


def load_report(store: Store, group_by: Column | str = FILE) -> DataFrame:
    """Return blank, loaded and rejected line counts and the total dollar amount loaded.

    `group_by` is the `file` column or an expression derived from it.
    """
    version = store.latest()
    file_stats_df = (
        version.read(FILES_TABLE)
        if version.number
        else create_small_df(store.spark, [], _FILES_SCHEMA)
    )
    return file_stats_df.groupBy(group_by).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        money_sum(col(AMOUNT)).alias("total_amount"),
    )
