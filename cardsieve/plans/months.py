"""A clean table partitioned by month, where each partition can be rebuilt independently."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, translate

from cardsieve.functions.times import TIME_FORMATS, from_clock_seconds, format_month
from cardsieve.operators.cleaning import SwipeRule, deduplicate
from cardsieve.operators.columns import column_kind
from cardsieve.operators.gaps import GAP, CLOCK_SECOND, find_short_gaps
from cardsieve.operators.parsing import (
    malformed_rows,
    parse_transaction_time,
    transaction_time,
)
from cardsieve.plans.rules import save_rule, saved_rule, resolve_rule
from cardsieve.plans.workspace import QUARANTINE, TRANSACTIONS
from cardsieve.schema import TIME
from cardsieve.sources.store import Store

MONTH = "txn_month"
UNKNOWN_MONTH = "unknown"


def _with_month(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn(
        MONTH, coalesce(format_month(col(TIME)), lit(UNKNOWN_MONTH))
    )


def build_month_partitions(
    loaded_df: DataFrame, store: Store, rule: SwipeRule | None = None
) -> None:
    """Clean all loaded rows into `txn_month` partitions. `rule` defaults to the saved rule."""
    with store.update() as update:
        rule = rule or saved_rule(update)
        update.replace_parts(
            TRANSACTIONS, _with_month(deduplicate(loaded_df, rule)), by=MONTH
        )
        update.replace(QUARANTINE, malformed_rows(loaded_df, TIME_FORMATS))
        save_rule(update, rule)


def latest_month(loaded_df: DataFrame) -> str:
    """Return the month of the latest transaction, or `unknown` if no row has a valid timestamp."""
    return (
        loaded_df.agg(format_month(F.max(transaction_time(loaded_df)))).first()[0]
        or UNKNOWN_MONTH
    )


def _month_filter_with_lookback(
    loaded_df: DataFrame, month: str, max_gap_s: int
) -> Column:
    """Build a pushdown predicate for the month plus a lookback of `max_gap_s` seconds."""
    timestamp = col(TIME)
    if month == UNKNOWN_MONTH:
        return timestamp.isNull()
    if not re.fullmatch(r"(?!0000)[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(
            f"A month is written yyyy-MM or '{UNKNOWN_MONTH}', not '{month}'."
        )
    start = f"TIMESTAMP_NTZ'{month}-01'"
    bounds = [
        expr(f"{start} - INTERVAL {max_gap_s} SECONDS"),
        expr(f"{start} + INTERVAL 1 MONTH - INTERVAL 1 SECOND"),
    ]
    if column_kind(loaded_df, TIME) == "text":
        # Well-formed timestamp strings sort in chronological order.
        bounds = [translate(bound.cast("string"), " ", "T") for bound in bounds]
    return timestamp.between(*bounds)


def rebuild_month(
    loaded_df: DataFrame, store: Store, month: str, rule: SwipeRule | None = None
) -> None:
    """Overwrite one month partition (`yyyy-MM` or `unknown`) to match a full rebuild.

    Uses the table's rule. Malformed timestamps have no month, so the quarantine is fully rewritten.
    """
    with store.update() as update:
        update.require(TRANSACTIONS)
        rule = resolve_rule(update, rule)
        input_df = loaded_df.filter(
            _month_filter_with_lookback(loaded_df, month, rule.max_gap_s)
        )
        clean_df = _with_month(deduplicate(input_df, rule))
        update.replace_parts(
            TRANSACTIONS, clean_df.filter(col(MONTH) == month), MONTH, only=[month]
        )
        update.replace(QUARANTINE, malformed_rows(loaded_df, TIME_FORMATS))


def month_report(loaded_df: DataFrame, store: Store) -> DataFrame:
    """Count each month's input rows, clean rows and multi-swipes of a prior-month transaction."""
    rule = saved_rule(store.latest())
    timestamp = transaction_time(loaded_df)
    max_gap = expr(f"INTERVAL {rule.max_gap_s} SECONDS")
    # If a pair spans a month boundary, both rows are within `max_gap` of that boundary.
    is_near_boundary = F.month(timestamp - max_gap) != F.month(timestamp + max_gap)
    txn_month = format_month(from_clock_seconds(col(CLOCK_SECOND)))
    boundary_swipes_df = (
        find_short_gaps(loaded_df.filter(is_near_boundary), rule.max_gap_s, rule.keys)
        .filter(
            format_month(from_clock_seconds(col(CLOCK_SECOND) - col(GAP))) != txn_month
        )
        .withColumn(MONTH, txn_month)
    )
    dfs_by_metric = {
        "n_input": _with_month(parse_transaction_time(loaded_df)),
        "n_clean": store.read(TRANSACTIONS),
        "n_border_swipes": boundary_swipes_df,
    }
    input_df, clean_df, boundary_df = (
        df.select(MONTH, lit(n).alias("kind")) for n, df in dfs_by_metric.items()
    )
    return (
        input_df.union(clean_df)
        .union(boundary_df)
        .groupBy(MONTH)
        .agg(*(count_if(col("kind") == name).alias(name) for name in dfs_by_metric))
    )
