"""Test the output tables that queries write in addition to the rows they return."""

import pytest

from cardsieve.queries import cleaning, features, loading, profiling
from cardsieve.schema import TRANSACTION_TYPES
from cardsieve.sources.store import Store
from tests.builders import NOON, make_delivery, make_txn, write_tables
from tests.comparing import assert_rows_equal


@pytest.fixture
def saved_by(spark, tmp_path):
    stored = [
        make_txn(1),
        make_txn(2, 60),
        make_txn(3, 999, entry_mode="tap", transaction_type="REVERSAL"),
    ]
    stored += [
        make_txn(4, transaction_date_time="?"),
        make_txn(5, 2000, account_open_date="?"),
    ]
    stored += [make_txn(n, 1000 * n) for n in range(6, 11)]
    feed = [
        make_delivery(20, 0, 1),
        *[make_delivery(21, 0, 1, current_exp_date="?")] * 2,
    ]
    data_dir = write_tables(tmp_path / "tables", stored, feed)

    def run_query(query, store_subdir: str = ".") -> Store:
        query(spark, data_dir, str(tmp_path / "out"))
        return Store(spark, str(tmp_path / "out" / store_subdir))

    return run_query


def test_pruning_saves_all_rows_without_identifiers_and_empty_columns(saved_by):
    df = saved_by(profiling.prune_columns).read("transactions")
    dropped_columns = {"account_number", "customer_id", "card_last4_digits"}
    dropped_columns |= {"memo", "reserved_text", "reserved_number"}
    assert df.columns == [
        name for name in TRANSACTION_TYPES if name not in dropped_columns
    ]
    assert df.count() == 10


def test_one_hot_encoding_saves_indicators_in_place_of_source_column(saved_by):
    df = saved_by(features.one_hot_encode).read("transactions")
    expected = [(n, int(n != 3), int(n == 3)) for n in range(1, 11)]
    assert_rows_equal(df.select("txn_id", "entry_mode_1", "entry_mode_2"), expected)
    assert "entry_mode" not in df.columns


def test_validation_saves_parsed_rows_and_quarantines_invalid_rows(saved_by):
    store = saved_by(loading.validate_times_and_dates)
    timestamps_by_id = dict(
        store.read("transactions").select("txn_id", "transaction_date_time").collect()
    )
    assert (
        timestamps_by_id.keys() == set(range(1, 11)) - {4, 5}
        and timestamps_by_id[1] == NOON
    )
    assert_rows_equal(store.read("quarantine").select("txn_id"), [(4,), (5,)])


def test_cyclical_encoding_saves_preview_of_clean_rows(saved_by):
    preview_df = saved_by(features.cyclical_encoding).read("preview")
    assert_rows_equal(preview_df.select("txn_id"), [(1,), (5,), (6,), (7,), (8,)])


def test_feed_encoding_quarantines_duplicate_malformed_row_once(saved_by):
    quarantine_df = saved_by(features.encode_new_transactions, "encoded").read(
        "quarantine"
    )
    assert_rows_equal(
        quarantine_df.select("txn_id", "reason"), [(21, "malformed current_exp_date")]
    )


def test_dedupe_audit_saves_removed_rows(saved_by):
    removed_df = (
        saved_by(cleaning.dedupe_audit).read("removed").select("txn_id", "outcome")
    )
    assert_rows_equal(
        removed_df, [(2, "multi_swipe"), (3, "reversal"), (4, "malformed_time")]
    )


def test_split_saves_train_and_test_sets(saved_by):
    store = saved_by(features.train_test_split)
    train_ids, test_ids = (
        {row.txn_id for row in store.read(split).collect()}
        for split in ("train", "test")
    )
    assert (len(train_ids), len(test_ids), len(train_ids | test_ids)) == (7, 3, 10)
