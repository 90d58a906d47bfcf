"""Tests for streaming jobs across micro-batch boundaries, restarts and failures."""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardsieve.learning.classifier import BoostingConfig
from cardsieve.operators.cleaning import SwipeRule
from cardsieve.plans.models import SCORES, publish_model
from cardsieve.plans.workspace import QUARANTINE, TRANSACTIONS
from cardsieve.queries import streams
from cardsieve.queries.catalog import all_queries, get_reference_sql
from cardsieve.queries.tables import card_txns, read_table, txn_feed
from cardsieve.schema import FEED_TYPES
from cardsieve.sources.folders import Folder
from cardsieve.sources.store import Store
from cardsieve.streaming import (
    confusion,
    deduplicate,
    ingest,
    instruments,
    scoring,
    sessions,
)
from cardsieve.streaming.feed import read_feed
from cardsieve.streaming.replay import replay
from tests.builders import (
    NOON,
    make_arrow_table,
    make_edge_case_rows,
    make_delivery,
    make_df,
    make_txn,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, connect_duckdb

DAY = 86_400


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that writes one input file and resumes a job from its checkpoint to process it."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(job, *rows):
        filename = f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, FEED_TYPES), input_dir / filename)
        writer = job(read_feed(spark, str(input_dir)), store)
        writer.trigger(availableNow=True).start().awaitTermination()

    return write_and_process


def test_deduplication_buffers_rows_for_out_of_order_swipes(store, deliver):
    job = deduplicate.deduplicate_stream
    deliver(job, make_delivery(1, 100, 101), make_delivery(2, 400 * DAY, 102))
    assert store.read(deduplicate.OUTCOMES_TABLE).isEmpty()

    deliver(
        job,
        make_delivery(3, 0, DAY),
        make_delivery(4, -1, DAY),
        make_delivery(5, 9000, DAY + 150),
    )
    deliver(job, make_delivery(1, 100, 101), make_delivery(6, 200, DAY + 200))
    deduplicate.settle_waiting_rows(store)
    deduplicate.settle_waiting_rows(store)
    assert_rows_equal(
        store.read(deduplicate.OUTCOMES_TABLE),
        [
            (1, "multi_swipe", 100),
            (2, "kept", 0),
            (3, "kept", 0),
            (4, "late", None),
            (5, "kept", 0),
            (6, "multi_swipe", 100),
        ],
    )
    assert_rows_equal(store.read(TRANSACTIONS).select("txn_id"), [(2,), (3,), (5,)])
    assert_rows_equal(store.read(QUARANTINE).select("txn_id", "reason"), [(4, "late")])
    assert not store.latest().parts(deduplicate.PENDING_TABLE)

    with pytest.raises(StreamingQueryException, match="declared ended"):
        deliver(job, make_delivery(7, DAY, 2 * DAY))


def test_out_of_order_row_merges_two_sessions(store, deliver):
    job = sessions.repeat_sessions_stream
    deliver(
        job,
        make_delivery(1, 0, 1),
        make_delivery(2, 3598, 3600),
        make_delivery(3, 5398, 5400),
    )
    deliver(job, make_delivery(4, 1799, DAY, transaction_type="REVERSAL"))
    assert store.read(sessions.SESSIONS_TABLE).isEmpty()

    deliver(job, make_delivery(5, 3 * DAY, 3 * DAY))
    expected_session = (1, 1, "Cafe", 10.0, NOON, NOON + timedelta(seconds=3598), 3, 1)
    assert_rows_equal(store.read(sessions.SESSIONS_TABLE), [expected_session])
    assert store.read(sessions.OPEN_SESSIONS_TABLE).count() == 1


@pytest.fixture
def deliver_behind(deliver):
    """Simulate a file lagging the feed by three days, with redelivered row 1 and new row 3."""

    def run_with_delayed_file(job):
        deliver(job, make_delivery(1, 0, 1), make_delivery(2, 3 * DAY, 3 * DAY))
        deliver(
            job,
            make_delivery(1, 0, 1),
            make_delivery(3, 60, 61),
            make_delivery(3, 60, 61),
        )

    return run_with_delayed_file


@pytest.mark.parametrize(
    "job", [deduplicate.deduplicate_stream, sessions.repeat_sessions_stream]
)
def test_row_behind_watermark_is_quarantined_once(store, deliver_behind, job):
    deliver_behind(job)
    assert_rows_equal(
        store.read(QUARANTINE).select("txn_id", "reason"), [(3, "delayed")]
    )


def test_delayed_file_rows_are_counted_once(store, deliver_behind):
    deliver_behind(confusion.daily_confusion_stream)
    assert [
        row.tn for row in sorted(store.read(confusion.DAILY_COUNTS_TABLE).collect())
    ] == [2, 1]


def test_delayed_file_rows_are_scored_once(spark, store, tmp_path, deliver_behind):
    model_store = Store(spark, str(tmp_path / "model"))
    publish_model(
        make_df(spark, [make_txn(1), make_txn(2, is_fraud=True)]),
        model_store,
        BoostingConfig(n_trees=1),
    )
    deliver_behind(partial(scoring.score_stream, models=model_store))
    assert_rows_equal(store.read(SCORES).select("txn_id"), [(1,), (2,), (3,)])


def test_initial_swipe_rule_persists_across_restarts(store, deliver):
    job = deduplicate.deduplicate_stream
    deliver(partial(job, rule=SwipeRule(120)), make_delivery(1, 0, 1))
    deliver(job, make_delivery(2, 150, 151), make_delivery(3, 270, 271))
    deduplicate.settle_waiting_rows(store)
    expected = [(1, "kept", 0), (2, "kept", 0), (3, "multi_swipe", 120)]
    assert_rows_equal(store.read(deduplicate.OUTCOMES_TABLE), expected)


def inject_failure_at_version(patch, version: int, after_publishing: bool) -> None:
    """Make the job fail just before or just after it publishes the given store version."""
    original_rename = Folder.rename

    def rename_with_failure(folder, src, dst):
        is_target = dst.endswith(f"{version:012d}.json")
        if not is_target or after_publishing:
            original_rename(folder, src, dst)
        if is_target:
            raise InterruptedError

    patch.setattr(Folder, "rename", rename_with_failure)


JOBS = {
    "deduplicate": (deduplicate.deduplicate_stream, deduplicate.OUTCOMES_TABLE),
    "repeat_sessions": (sessions.repeat_sessions_stream, sessions.SESSIONS_TABLE),
    "shared_instruments": (
        instruments.shared_instruments_stream,
        instruments.ALERTS_TABLE,
    ),
    "daily_confusion": (confusion.daily_confusion_stream, confusion.DAILY_COUNTS_TABLE),
}
FINALIZERS = {
    "deduplicate": deduplicate.settle_waiting_rows,
    "repeat_sessions": sessions.close_open_sessions,
}


@pytest.mark.parametrize("name", JOBS)
def test_results_are_independent_of_failures_and_batch_boundaries(
    spark, store, tmp_path, monkeypatch, name
):
    job, output_table = JOBS[name]
    reference_sql = get_reference_sql(all_queries()[f"stream_{name}"])
    tables_dir = write_tables(
        tmp_path / "tables", *make_edge_case_rows(seed=3, n_rows=600)
    )
    if name == "shared_instruments":
        instruments.seed_known_pairs(card_txns(spark, tables_dir), store, n_buckets=5)

    for version, after_publishing in ((2, False), (4, True)):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            inject_failure_at_version(patch, version, after_publishing)
            replay(txn_feed(spark, tables_dir), job, store, n_batches=6)
    replay(txn_feed(spark, tables_dir), job, store, n_batches=6)
    if name in FINALIZERS:
        FINALIZERS[name](store)
    assert not store.read(output_table).isEmpty()
    assert_matches_sql(
        store.read(output_table),
        connect_duckdb(tables_dir, ("card_txns", "txn_feed")),
        reference_sql,
    )


def test_landing_files_are_loaded_exactly_once_across_restart(
    store, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for filename in "abc":
        lines = [
            '{"transaction_amount": 0.1}',
            "",
            '{"transaction_amount": "0.2"}',
            "{",
        ]
        (input_dir / filename).write_text("\n".join(lines))

    def run_ingestion():
        writer = ingest.load_json_lines_stream(
            str(input_dir), store, max_files_per_batch=2
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_at_version(patch, 1, after_publishing=True)
        run_ingestion()
    run_ingestion()
    assert_rows_equal(
        ingest.load_report(store),
        [(f"file:{input_dir / name}", 1, 2, 1, 0.3) for name in "abc"],
    )
    assert (store.read(TRANSACTIONS).count(), store.read(QUARANTINE).count()) == (6, 3)


def test_retry_after_partial_landing_write_loads_all_lines(
    spark, tiny_tables, tmp_path, monkeypatch
):
    original_land_lines = streams.land_lines

    def fail_after_partial_write(lines_df, landing_dir):
        original_land_lines(lines_df.limit(5), landing_dir)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(streams, "land_lines", fail_after_partial_write)
        streams.stream_load_json_lines(spark, tiny_tables, str(tmp_path))
    report = streams.stream_load_json_lines(spark, tiny_tables, str(tmp_path)).collect()
    n_lines = sum(row.n_blank + row.n_loaded + row.n_rejected for row in report)
    assert n_lines == read_table(spark, tiny_tables, "txn_json_lines").count()
