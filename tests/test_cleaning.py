"""Tests for the cleaning rules against hand-computed expected results."""

import math
from datetime import timedelta

import pytest

from cardsieve.operators import cleaning, gaps, instruments, repeats
from cardsieve.operators.cleaning import SwipeRule
from tests.builders import NOON, make_df, make_txn
from tests.comparing import assert_rows_equal

SECONDS_TO_MIDNIGHT = 12 * 3600
REVERSAL = {"transaction_type": "REVERSAL"}

# Each case is a transaction with its expected recurrence count, gap in seconds and outcome.
CASES = [
    (make_txn(1, 0, account_number=1), 1, 0, "kept"),
    (make_txn(2, 0, account_number=2), 3, 0, "kept"),
    (make_txn(3, 180, account_number=2), 3, 180, "multi_swipe"),
    (make_txn(4, 361, account_number=2), 3, 181, "kept"),
    (make_txn(7, SECONDS_TO_MIDNIGHT - 130, account_number=3), 3, 0, "kept"),
    (make_txn(6, SECONDS_TO_MIDNIGHT - 10, account_number=3), 3, 120, "multi_swipe"),
    (make_txn(5, SECONDS_TO_MIDNIGHT + 110, account_number=3), 3, 120, "multi_swipe"),
    (make_txn(8, 0, account_number=4), 3, 0, "kept"),
    (make_txn(9, 60, account_number=4), 3, 60, "multi_swipe"),
    (make_txn(10, 60, account_number=4), 3, 0, "kept"),
    (make_txn(11, 0, account_number=5), 3, 0, "kept"),
    (make_txn(12, 600, account_number=5, **REVERSAL), 3, 600, "reversal"),
    (make_txn(13, 700, account_number=5), 3, 100, "multi_swipe"),
    (make_txn(14, 0, account_number=6, transaction_type=None), 2, 0, "kept"),
    (
        make_txn(15, 10**7, account_number=6, transaction_type="Reversal"),
        2,
        10**7,
        "kept",
    ),
    (make_txn(16, 0, account_number=7, merchant_name=None), None, 0, "kept"),
    (make_txn(17, 30, account_number=7, merchant_name=None), None, 0, "kept"),
    (make_txn(18, 0, account_number=7, transaction_amount=math.nan), None, 0, "kept"),
    (make_txn(19, 30, account_number=7, transaction_amount=math.nan), None, 0, "kept"),
    (make_txn(20, 0, account_number=8), 3, 0, "kept"),
    (make_txn(21, 30, account_number=8, transaction_amount=10.01), 1, 0, "kept"),
    (make_txn(22, 30, account_number=8, merchant_name="cafe"), 1, 0, "kept"),
    (make_txn(23, account_number=8, transaction_date_time=None), 3, 0, "kept"),
    (
        make_txn(24, account_number=8, transaction_date_time="soon", **REVERSAL),
        3,
        0,
        "malformed_time",
    ),
]
KEPT_IDS = {row["txn_id"] for row, _, _, outcome in CASES if outcome == "kept"}


@pytest.fixture
def cases(spark):
    return make_df(spark, [row for row, *_ in CASES])


def ids(df) -> set[int]:
    return {row.txn_id for row in df.collect()}


def test_computes_recurrence_counts_and_swipe_gaps(cases):
    gaps_df = gaps.with_swipe_gap(cases)
    expected = [
        (row["txn_id"], n, gap, gap if n and n > 1 else None)
        for row, n, gap, _ in CASES
    ]
    assert_rows_equal(gaps_df.select("txn_id", *gaps_df.columns[-3:]), expected)
    counts_df = gaps.with_recurrence_count(cases).select(
        "txn_id", gaps.RECURRENCE_COUNT
    )
    assert_rows_equal(counts_df, [row[:2] for row in expected])


def test_assigns_cleaning_outcomes(cases):
    outcomes_df = cleaning.with_outcome(cases).select("txn_id", "outcome")
    assert_rows_equal(
        outcomes_df, [(row["txn_id"], outcome) for row, _, _, outcome in CASES]
    )


def test_deduplicate_preserves_columns_and_is_independent_of_partitioning(cases):
    deduplicated_df = cleaning.deduplicate(cases.repartition(7))
    assert deduplicated_df.columns == cases.columns
    assert ids(deduplicated_df) == KEPT_IDS


def test_swipe_rule_max_gap_and_keys_are_configurable(cases):
    assert ids(cleaning.deduplicate(cases, SwipeRule(max_gap_s=100))) == KEPT_IDS | {
        3,
        5,
        6,
    }
    assert ids(
        cleaning.deduplicate(cases, SwipeRule(max_gap_s=10**7))
    ) == KEPT_IDS - {4, 15}
    any_amount_rule = SwipeRule(keys=("account_number", "merchant_name"))
    assert ids(cleaning.deduplicate(cases, any_amount_rule)) == KEPT_IDS - {19, 21}


def test_strict_rule_removes_same_timestamp_duplicates_and_is_idempotent(cases):
    strict_rule = SwipeRule(drop_same_instant=True)
    deduplicated_df = cleaning.deduplicate(cases, strict_rule)
    assert (
        ids(deduplicated_df)
        == ids(cleaning.deduplicate(deduplicated_df, strict_rule))
        == KEPT_IDS - {10}
    )


def test_same_second_duplicate_starts_new_burst(spark):
    rows = [
        make_txn(i, seconds) for i, seconds in enumerate([0, 100, 200, 200, 300, 481])
    ]
    bursts_df = repeats.multi_swipe_bursts(make_df(spark, rows))
    next_start = NOON + timedelta(seconds=200)
    assert_rows_equal(
        bursts_df,
        [
            (0, 2, 1, "Cafe", 10.0, NOON, 200, 2, 20.0),
            (3, 4, 1, "Cafe", 10.0, next_start, 100, 1, 10.0),
        ],
    )


def test_burst_can_span_multiple_days(spark):
    bursts_df = repeats.multi_swipe_bursts(
        make_df(spark, [make_txn(i, 180 * i) for i in range(2000)])
    )
    assert_rows_equal(
        bursts_df.select("first_txn_id", "last_txn_id", "n_repeats"), [(0, 1999, 1999)]
    )


def test_same_second_reversals_are_matched_in_txn_id_order(spark):
    rows = [
        make_txn(1, **REVERSAL),
        make_txn(2),
        make_txn(3, **REVERSAL),
        make_txn(4, **REVERSAL),
        make_txn(5),
    ]
    rows += [
        make_txn(0, 10**6, **REVERSAL),
        make_txn(6, transaction_date_time=None, **REVERSAL),
    ]
    assert_rows_equal(
        repeats.match_reversals(make_df(spark, rows)),
        [
            (1, None, None, "unmatched"),
            (3, 2, 0, "matched"),
            (4, 2, 0, "repeated"),
            (0, 5, 10**6, "matched"),
            (6, None, None, "unmatched"),
        ],
    )


def test_accounts_per_instrument_with_missing_card_details(spark):
    rows = [
        make_txn(1),
        make_txn(2),
        make_txn(3, account_number=2),
        make_txn(4, current_exp_date=None),
    ]
    rows += [
        make_txn(5, card_cvv=None, account_number=None),
        make_txn(6, current_exp_date="6/2027"),
    ]
    assert_rows_equal(
        instruments.accounts_per_instrument(make_df(spark, rows)),
        [
            ("42:7:06/2027", 3, 2, True),
            ("42:nan:06/2027", 1, 0, False),
            ("42:7:6/2027", 1, 1, False),
        ],
    )
