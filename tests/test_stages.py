"""Test batch job outputs and recovery after an interruption."""

import random
from functools import partial

import pytest
from pyspark.sql.functions import col

from cardsieve.operators.calendar import TRUE_PERIODS
from cardsieve.operators.cleaning import SwipeRule, deduplicate
from cardsieve.operators.features import extract_features
from cardsieve.plans import clean, features, merge, months
from cardsieve.plans.load import import_table
from cardsieve.plans.stages import run_stages
from cardsieve.plans.workspace import QUARANTINE, TRANSACTIONS, Workspace
from cardsieve.schema import FEED_TYPES
from cardsieve.sources.folders import Folder
from cardsieve.sources.store import Store, Version
from tests.builders import make_edge_case_rows, make_delivery, make_df, make_txn
from tests.comparing import assert_rows_equal


def stop(*_):
    raise InterruptedError


def ids(df) -> set[int]:
    return {row.txn_id for row in df.select("txn_id").collect()}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_interrupted_run_resumes_from_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    rows = [make_txn(1), make_txn(2, 60), make_txn(3, transaction_date_time="?")]
    rows.append(make_txn(4, 999, account_open_date="?"))
    input_df = make_df(spark, rows)
    workspace = Workspace(spark, str(tmp_path))
    run = partial(
        run_stages, workspace, partial(import_table, transactions=input_df), "features"
    )

    run_stages(workspace, partial(import_table, transactions=input_df), until="clean")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", stop)
        run()
    assert list((tmp_path / "features").rglob("*.parquet"))
    with pytest.raises(FileNotFoundError):
        workspace.features.read(TRANSACTIONS)

    assert run() == {"loaded": True, "clean": True, "features": False}
    assert_rows_equal(
        workspace.features.read(TRANSACTIONS), extract_features(deduplicate(input_df))
    )
    assert ids(workspace.clean.read(QUARANTINE)) == {3}
    assert ids(workspace.features.read(QUARANTINE)) == {4}
    assert workspace.clean.latest().notes.items() >= {"n_input": 4, "n_rows": 2}.items()
    assert_rows_equal(
        workspace.clean.read(clean.INSTRUMENTS), [("42:7:06/2027", 2, 1, False)]
    )
    assert all(run().values())

    clean.run_clean(workspace, SwipeRule(max_gap_s=30))
    assert run() == {"loaded": True, "clean": True, "features": False}
    assert ids(workspace.features.read(TRANSACTIONS)) == {1, 2}


def test_stage_is_rebuilt_only_when_settings_or_input_change(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    input_df = make_df(spark, [make_txn(1), make_txn(2, 150)])

    def run_and_list_rebuilt(**settings) -> list[str]:
        load = partial(import_table, transactions=input_df)
        reused = run_stages(workspace, load, "features", **settings)
        return [stage for stage in reused if not reused[stage]]

    assert run_and_list_rebuilt(periods=TRUE_PERIODS) == ["loaded", "clean", "features"]
    assert run_and_list_rebuilt(rule=SwipeRule(120)) == ["clean", "features"]
    assert (
        run_and_list_rebuilt()
        == run_and_list_rebuilt(rule=SwipeRule(120), periods=TRUE_PERIODS)
        == []
    )
    features_df = workspace.features.read(TRANSACTIONS)
    assert_rows_equal(features_df.select("txn_id", "cos_thod"), [(1, -1.0), (2, -1.0)])
    assert_rows_equal(
        features.load_encoding(workspace.features).transform(input_df), features_df
    )
    assert run_and_list_rebuilt(periods={}) == ["features"]


def test_stage_raises_when_upstream_output_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="clean holds no complete"):
        features.run_features(Workspace(spark, str(tmp_path)))


def test_merge_reevaluates_duplicates_after_late_and_corrected_records(spark, store):
    stored = [
        make_txn(1, 100),
        make_txn(2, 0, account_number=2),
        make_txn(3, 180, account_number=2),
    ]
    stored += [make_txn(4, 0, account_number=3), make_txn(5, 5, account_number=3)]
    merge.init_clean_table(make_df(spark, stored), store)
    assert ids(merge.read_clean(store.latest())) == {1, 2, 4}

    late_swipe = make_delivery(6, 0, 10**6)
    corrected_amount = make_delivery(
        2, 0, 10**6, account_number=2, transaction_amount=11.0
    )
    malformed_time = make_delivery(
        4, 0, 10**6, account_number=3, transaction_date_time="?"
    )
    batch_df = make_df(
        spark, [late_swipe, corrected_amount, malformed_time, late_swipe], FEED_TYPES
    )
    for _ in range(2):
        merge.apply_batch(batch_df, store)
        merged_df = merge.read_clean(store.latest()).select("txn_id", "from_feed")
        assert_rows_equal(merged_df, [(6, True), (2, True), (3, False), (5, False)])
        assert_rows_equal(store.read(QUARANTINE).select("txn_id"), [(4,)])


def test_merge_keeps_latest_correction_by_received_at(spark, store):
    merge.init_clean_table(make_df(spark, [make_txn(1, 100)]), store)
    for event_s, received_s, expected_ids in (
        (0, 10, {2}),
        (5000, 30, {1, 2}),
        (0, 20, {1, 2}),
    ):
        merge.apply_batch(
            make_df(spark, [make_delivery(2, event_s, received_s)], FEED_TYPES), store
        )
        assert_rows_equal(
            merge.read_clean(store.latest()).select("txn_id"),
            [(i,) for i in expected_ids],
        )


@pytest.mark.parametrize(
    ("rule", "layout"),
    [(SwipeRule(), None), (SwipeRule(120, True), merge.PartitionLayout(1, 300))],
)
def test_merge_handles_arbitrary_batches_interruption_and_compaction(
    spark, store, monkeypatch, rule, layout
):
    stored, feed = make_edge_case_rows(seed=8, n_rows=400)
    random.Random(1).shuffle(feed)
    first_batch, second_batch, third_batch = (
        make_df(spark, feed[i::3], FEED_TYPES) for i in range(3)
    )
    merge.init_clean_table(make_df(spark, stored), store, rule, layout)
    merge.apply_batch(first_batch, store)

    committed_rows = merge.read_clean(store.latest()).collect()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", stop)
        merge.apply_batch(second_batch, store)
    assert_rows_equal(merge.read_clean(store.latest()), committed_rows)

    merge.apply_batch(second_batch, store)
    merge.compact(store)
    merge.apply_batch(third_batch.union(first_batch), store)
    upserted_df = make_df(spark, {row["txn_id"]: row for row in stored + feed}.values())
    merged_df = merge.read_clean(store.latest()).drop("from_feed", "received_at")
    assert_rows_equal(merged_df, deduplicate(upserted_df, rule))
    with pytest.raises(ValueError, match="was cleaned by"):
        merge.init_clean_table(upserted_df, store, SwipeRule(60))


def test_merge_reads_only_affected_and_adjacent_partitions(spark, store, monkeypatch):
    midnight, day = 12 * 3600, 86_400
    stored = [make_txn(10 * n, n * day + midnight + 30) for n in range(20)]
    merge.init_clean_table(
        make_df(spark, stored), store, layout=merge.PartitionLayout(1, 10)
    )
    day_partitions = sorted(store.latest().labels(merge.ROWS))

    partitions_read = {merge.ROWS: set(), merge.INDEX: set()}
    original_read = Version.read

    def spy_read(version, table, labels):
        partitions_read[table] |= set(labels)
        return original_read(version, table, labels)

    # Correct the day 3 row's timestamp to just before midnight, one minute before the day 12 row.
    with monkeypatch.context() as patch:
        patch.setattr(Version, "read", spy_read)
        merge.apply_batch(
            make_df(
                spark, [make_delivery(30, 12 * day + midnight - 30, 0)], FEED_TYPES
            ),
            store,
        )
    assert partitions_read == {
        merge.ROWS: {*day_partitions[2:4], *day_partitions[11:13]},
        merge.INDEX: {"3"},
    }
    assert ids(merge.read_clean(store.latest())) == set(range(0, 200, 10)) - {120}


def test_month_partitions_can_be_rebuilt_independently(spark, store):
    times = ["2024-02-29T23:57:00", "2024-03-01T00:00:00", "2024-03-31T23:59:59", None]
    times += ["2024-04-01T00:00:10", "0001-01-01T00:00:00", "9999-12-31T23:59:59"]
    times.append("2024-03-32T00:00:00")
    input_df = make_df(
        spark, [make_txn(i, transaction_date_time=time) for i, time in enumerate(times)]
    )
    months.build_month_partitions(input_df, store)
    assert ids(store.read(QUARANTINE)) == {7}

    for month in ("2024-03", "2024-04", "unknown", "0001-01", "9999-12"):
        other_partitions = store.latest().parts(TRANSACTIONS)
        other_partitions.pop(month, None)
        months.rebuild_month(input_df, store, month)
        assert store.latest().parts(TRANSACTIONS).items() >= other_partitions.items()
        assert_rows_equal(
            store.read(TRANSACTIONS).select("txn_id"), [(0,), (2,), (3,), (5,), (6,)]
        )

    months.rebuild_month(input_df.filter(col("txn_id") == 1), store, "2024-03")
    assert ids(store.read(TRANSACTIONS)) == {0, 1, 3, 5, 6}
    with pytest.raises(ValueError, match="yyyy-MM"):
        months.rebuild_month(input_df, store, "2024-13")


def test_rebuild_adds_new_month_using_saved_rule_and_updates_quarantine(spark, store):
    months.build_month_partitions(make_df(spark, [make_txn(1)]), store, SwipeRule(120))
    june = 30 * 86_400
    new_rows = [
        make_txn(2, june),
        make_txn(3, june + 150),
        make_txn(4, june + 270),
        make_txn(5, transaction_date_time="?"),
    ]
    input_df = make_df(spark, [make_txn(1), *new_rows])
    months.rebuild_month(input_df, store, months.latest_month(input_df))
    assert (ids(store.read(TRANSACTIONS)), ids(store.read(QUARANTINE))) == (
        {1, 2, 3},
        {5},
    )
    assert_rows_equal(
        months.month_report(input_df, store),
        [("2024-05", 1, 1, 0), ("2024-06", 3, 2, 0)],
    )
