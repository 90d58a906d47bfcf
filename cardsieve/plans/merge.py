"""Incrementally update a stored clean table with new, late and corrected transactions.

A late swipe can turn a stored row into a multi-swipe, and a correction can restore a removed row,
so the store retains removed rows as well. Corrections can affect any past date; rewriting every
affected partition would rewrite the table for each batch. Batches are therefore append-only:

* `rows`: every version of every row with its initial outcome, partitioned by transaction period.
  Versions of a row differ in `received_at`, which is null for bulk-loaded rows.
* `verdicts`: outcome updates for those row versions, partitioned by the same periods.
* `index`: the period of every row version, partitioned by ID block.
* `quarantine`: rows with a malformed timestamp.

A batch reads only the index blocks for its IDs, and a few columns of the periods around its rows.
`read_clean` merges the latest outcome updates on read, and `compact` rewrites the affected periods.
"""

import math
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    left,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
)

from cardsieve.functions.times import SECONDS_PER_DAY, TIME_FORMATS, time_bucket
from cardsieve.operators.cleaning import (
    KEPT,
    OUTCOME,
    SwipeRule,
    cast_to_clean_schema,
    with_outcome,
    with_outcome_via_join,
)
from cardsieve.operators.deliveries import deduplicate_deliveries, assign_batch_number
from cardsieve.operators.gaps import has_key_and_time, transaction_second
from cardsieve.operators.parsing import malformed_rows
from cardsieve.operators.skew import (
    broadcast_if_small,
    is_small,
    join_lookup,
    bloom_filter_by_keys,
)
from cardsieve.plans.rules import save_rule, saved_rule, resolve_rule
from cardsieve.plans.workspace import QUARANTINE
from cardsieve.runtime import checkpoint, materialize, scratch_scope
from cardsieve.schema import RECEIVED_AT, TIME, TXN_ID, TYPE
from cardsieve.sources.store import Store, Update, Version, get_partition_labels

FROM_FEED = "from_feed"
ROWS = "rows"
VERDICTS = "verdicts"
INDEX = "index"

_PERIOD = "period"
_NO_PERIOD = -1
_REPLACED = "replaced"
_COPY = [TXN_ID, RECEIVED_AT, _PERIOD]
_ROWS_PER_PART = 1_000_000
_LONGEST_PERIOD_DAYS = 64
_MAX_BLOCKS = 4096


@dataclass(frozen=True)
class PartitionLayout:
    """Partition granularity of the tables. Affects how much a batch reads, never the results."""

    days_per_period: int
    ids_per_block: int

    @classmethod
    def suiting(cls, loaded: DataFrame) -> Self:
        """Choose daily periods and about 1,000 ID blocks, or fewer to avoid small partitions."""
        day = left(col(TIME).cast("string"), lit(len("yyyy-MM-dd")))
        n_rows, n_days, min_id, max_id = loaded.agg(
            count("*"), approx_count_distinct(day), F.min(TXN_ID), F.max(TXN_ID)
        ).first()
        days_per_period = math.ceil(_ROWS_PER_PART * max(n_days, 1) / max(n_rows, 1))
        ids_per_block = max(
            ((max_id or 0) - (min_id or 0)) // (_MAX_BLOCKS // 4), _ROWS_PER_PART
        )
        return cls(min(days_per_period, _LONGEST_PERIOD_DAYS), ids_per_block)

    def period(self, epoch_seconds: Column) -> Column:
        width_s = self.days_per_period * SECONDS_PER_DAY
        return coalesce(time_bucket(epoch_seconds, width_s), lit(_NO_PERIOD))

    def with_period(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_PERIOD, self.period(transaction_second(df)))

    def block(self) -> Column:
        return pmod(expr(f"{TXN_ID} div {self.ids_per_block}"), lit(_MAX_BLOCKS))


def init_clean_table(
    loaded: DataFrame,
    store: Store,
    rule: SwipeRule | None = None,
    layout: PartitionLayout | None = None,
) -> None:
    """Clean the loaded rows and save them as the initial table, unless the store already has one.

    The rule is saved with the table and applies to all batches.
    """
    version = store.latest()
    rule = resolve_rule(version, rule)
    if not version.number:
        with store.update() as update:
            add_loaded_rows(loaded, update, rule, layout)


def add_loaded_rows(
    loaded: DataFrame,
    update: Update,
    rule: SwipeRule,
    layout: PartitionLayout | None = None,
) -> None:
    """Add rows that did not come from the feed. The first load initializes the table with `rule`."""
    loaded = loaded.withColumn(RECEIVED_AT, lit(None).cast("timestamp_ntz"))
    if ROWS in update.tables:
        _upsert_rows(_filter_unapplied_rows(loaded, update), update)
        return
    layout = layout or PartitionLayout.suiting(loaded)
    update.notes["layout"] = asdict(layout)
    save_rule(update, rule)
    classified = cast_to_clean_schema(with_outcome_via_join(loaded, rule))
    _append_batch(update, loaded, layout.with_period(classified))


def apply_batch(batch: DataFrame, store: Store) -> None:
    """Upsert a batch of deliveries as a single store version.

    A delivery fully replaces the row with its `txn_id`, or is inserted if the ID is new. It is
    skipped unless it was received after every delivery applied for that ID, so this is idempotent.
    The resulting table matches a full recomputation over all the merged rows.
    """
    with scratch_scope(batch.sparkSession):
        incoming = _filter_unapplied_rows(
            materialize(deduplicate_deliveries(batch)), store.latest()
        )
        if not incoming.isEmpty():
            with store.update() as update:
                _upsert_rows(incoming, update)


def merge_feed(feed: DataFrame, store: Store, n_batches: int = 3) -> None:
    """Apply a stored feed in batches by `received_at`. Rerun to resume after an interruption."""
    batch_number = assign_batch_number(feed, n_batches)
    for number in range(n_batches):
        apply_batch(feed.filter(batch_number == number), store)


def read_clean(version: Version) -> DataFrame:
    """Read the clean table as of a version, with `from_feed` and, for feed rows, `received_at`."""
    revised_periods = version.labels(VERDICTS)
    rows = version.read(ROWS, version.labels(ROWS) - revised_periods)
    if revised_periods:
        rows = rows.union(
            _get_current_rows(
                version.read(ROWS, revised_periods), version, revised_periods
            )
        )
    clean_rows = rows.filter(col(OUTCOME) == KEPT).drop(OUTCOME, _PERIOD)
    return clean_rows.withColumn(FROM_FEED, col(RECEIVED_AT).isNotNull())


def compact(store: Store) -> None:
    """Rewrite periods with outcome updates so that reads need no join. Results are unchanged."""
    version = store.latest()
    if revised_periods := version.labels(VERDICTS):
        rows = _get_current_rows(
            version.read(ROWS, revised_periods), version, revised_periods
        )
        with store.update() as update:
            update.replace_parts(
                ROWS, rows.hint("rebalance", _PERIOD), _PERIOD, only=revised_periods
            )
            del update.tables[VERDICTS]


def _load_layout(version: Version) -> PartitionLayout:
    version.require(ROWS)
    return PartitionLayout(**version.notes["layout"])


def _append_batch(update: Update, raw_rows: DataFrame, classified: DataFrame) -> None:
    update.append_parts(ROWS, classified, col(_PERIOD))
    layout = _load_layout(update)
    update.append_parts(
        INDEX, layout.with_period(raw_rows).select(_COPY), layout.block()
    )
    update.append(QUARANTINE, malformed_rows(raw_rows, TIME_FORMATS))


def _get_current_rows(
    row_versions: DataFrame, version: Version, periods: set[str]
) -> DataFrame:
    """Drop superseded row versions and apply the latest outcomes for the given periods."""
    if periods.isdisjoint(version.labels(VERDICTS)):
        return row_versions
    # A struct key makes the join null-safe, since bulk-loaded rows have a null `received_at`.
    join_key = struct(TXN_ID, RECEIVED_AT).alias("copy")
    grouped_updates = version.read(VERDICTS, periods).groupBy(join_key)
    latest_outcome = max_by(OUTCOME, "version").alias("verdict")
    latest_updates = checkpoint(
        grouped_updates.agg(latest_outcome).select("copy.*", "verdict")
    )
    return (
        row_versions.select("*", join_key)
        .join(
            broadcast_if_small(latest_updates).select(join_key, "verdict"),
            "copy",
            "left",
        )
        .withColumn(OUTCOME, coalesce("verdict", OUTCOME))
        .filter(col(OUTCOME) != _REPLACED)
        .select(row_versions.columns)
    )


def _filter_unapplied_rows(batch: DataFrame, version: Version) -> DataFrame:
    """Return rows that are new or newer than their `stored` index entry (null for a new ID)."""
    stored = checkpoint(
        version.read(INDEX, get_partition_labels(batch, _load_layout(version).block()))
        .join(broadcast_if_small(batch.select(TXN_ID)), TXN_ID, "left_semi")
        .groupBy(TXN_ID)
        .agg(F.max(struct(*_COPY)).alias("stored"))
        .select("stored.*")
    )
    stored = broadcast_if_small(stored).select(TXN_ID, struct(*_COPY).alias("stored"))
    is_newer = struct(RECEIVED_AT) > struct(f"stored.{RECEIVED_AT}")
    should_apply = col("stored").isNull() | is_newer
    return materialize(batch.join(stored, TXN_ID, "left").filter(should_apply))


def _upsert_rows(incoming: DataFrame, update: Update) -> None:
    """Classify incoming rows together with the stored rows they affect, and append the results."""
    rule = saved_rule(update)
    raw_rows = incoming.drop("stored")
    required_cols = list(dict.fromkeys([*_COPY, *rule.keys, TIME, TYPE]))
    new_rows = _load_layout(update).with_period(cast_to_clean_schema(raw_rows))
    superseded_keys = broadcast_if_small(
        incoming.filter("stored IS NOT NULL").select("stored.*")
    )
    partition_rows = update.read(
        ROWS, get_partition_labels(superseded_keys, col(_PERIOD))
    )
    superseded_rows = partition_rows.join(superseded_keys, TXN_ID, "left_semi")

    changed_rows = new_rows.select(required_cols).union(
        superseded_rows.select(required_cols)
    )
    affected_rows = _find_affected_rows(changed_rows, update, rule).join(
        superseded_keys, TXN_ID, "left_anti"
    )
    rows_to_classify = materialize(
        affected_rows.withColumnRenamed(OUTCOME, "old_outcome").unionByName(
            new_rows.select(*required_cols, lit(True).alias("in_doubt")),
            allowMissingColumns=True,
        )
    )
    # New rows default to KEPT, which keeps the set of outcome changes small.
    outcome_differs = col(OUTCOME) != coalesce("old_outcome", lit(KEPT))
    outcome_changes = checkpoint(
        with_outcome(rows_to_classify, rule).filter(col("in_doubt") & outcome_differs)
    )

    new_row_outcomes = broadcast_if_small(
        outcome_changes.filter("old_outcome IS NULL").select(TXN_ID, OUTCOME)
    )
    classified = new_rows.join(new_row_outcomes, TXN_ID, "left").fillna({OUTCOME: KEPT})
    _append_batch(
        update,
        raw_rows,
        update.read(ROWS, ()).unionByName(classified, allowMissingColumns=True),
    )
    revisions = outcome_changes.filter("old_outcome IS NOT NULL").select(
        *_COPY, OUTCOME
    )
    revisions = revisions.union(superseded_keys.select(*_COPY, lit(_REPLACED)))
    revisions = revisions.withColumn("version", lit(update.number))
    update.append_parts(VERDICTS, revisions, col(_PERIOD))


def _find_affected_rows(
    changed_rows: DataFrame, version: Version, rule: SwipeRule
) -> DataFrame:
    """Return stored rows whose outcome may change (flagged `in_doubt`) and their predecessors.

    Time is split into buckets as wide as the maximum multi-swipe gap. Adding or removing a row can
    only affect rows with the same key in its own bucket and the next, and reclassifying those also
    requires the previous bucket.
    """
    width_s = max(rule.max_gap_s, 1)
    layout = _load_layout(version)
    bucket = time_bucket(transaction_second(changed_rows), width_s)
    buckets = materialize(
        changed_rows.filter(has_key_and_time(changed_rows, rule.keys))
        .withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy(*rule.keys, (bucket + col("step")).alias("cell"))
        .agg(bool_or(col("step") >= 0).alias("in_doubt"))
    )
    period_bounds = (
        layout.period(col("cell") * width_s + offset) for offset in (0, width_s - 1)
    )
    periods = get_partition_labels(
        buckets.select(explode(sequence(*period_bounds)).alias(_PERIOD)), col(_PERIOD)
    )
    bucketed_rows = version.read(ROWS, periods).select(
        *changed_rows.columns, OUTCOME, bucket.alias("cell")
    )
    join_keys = [*rule.keys, "cell"]
    if (
        not is_small(buckets)
        and bucketed_rows.select(join_keys).dtypes == buckets.select(join_keys).dtypes
    ):
        bucketed_rows = bloom_filter_by_keys(bucketed_rows, buckets, join_keys)
    matched_rows = join_lookup(bucketed_rows, buckets, join_keys, TXN_ID).filter(
        "in_doubt IS NOT NULL"
    )
    return _get_current_rows(matched_rows, version, periods)
