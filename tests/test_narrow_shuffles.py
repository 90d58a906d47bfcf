"""Test the optimizations that avoid full-table shuffles during a merge."""

from cardsieve.operators import skew
from cardsieve.operators.cleaning import (
    deduplicate,
    with_outcome,
    with_outcome_via_join,
)
from cardsieve.plans import merge
from cardsieve.schema import FEED_TYPES
from cardsieve.sources.store import Store
from tests.builders import make_edge_case_rows, make_df, make_txn
from tests.comparing import assert_rows_equal


def test_outcome_join_avoids_window_over_full_rows(spark):
    df = make_df(spark, make_edge_case_rows(seed=1)[0])
    outcomes_df = with_outcome_via_join(df)
    assert "Window" not in outcomes_df._jdf.queryExecution().optimizedPlan().toString()
    assert_rows_equal(
        outcomes_df["txn_id", "outcome"], with_outcome(df)["txn_id", "outcome"]
    )


def test_rows_with_duplicate_ids_keep_separate_outcomes(spark):
    outcomes_df = with_outcome_via_join(
        make_df(spark, [make_txn(1, 0), make_txn(2, 60), make_txn(2, 60)])
    )
    assert_rows_equal(
        outcomes_df["txn_id", "outcome"], [(1, "kept"), (2, "kept"), (2, "multi_swipe")]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "_FILTER_WORDS", 128)
    matches = skew.bloom_filter_by_keys(
        spark.range(20_000), spark.range(0, 20_000, 40), ["id"]
    ).collect()
    assert {row.id for row in matches} >= set(range(0, 20_000, 40)) and len(
        matches
    ) < 1000


def test_large_batch_merge_with_bloom_filter_matches_full_recompute(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "is_small", lambda _: False)
    (stored, feed), store = make_edge_case_rows(seed=2), Store(spark, str(tmp_path))
    merge.init_clean_table(make_df(spark, stored), store)
    merge.apply_batch(make_df(spark, feed, FEED_TYPES), store)
    expected_df = deduplicate(
        make_df(spark, {row["txn_id"]: row for row in stored + feed}.values())
    )
    assert_rows_equal(
        merge.read_clean(store.latest()).drop("from_feed", "received_at"), expected_df
    )
