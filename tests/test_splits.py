import math
from collections import defaultdict

import pytest

from cardsieve.operators.splits import latest_split, train_test_split
from cardsieve.queries import features as queries
from cardsieve.schema import FEED_TYPES
from cardsieve.sources.store import Store
from tests.builders import make_delivery, make_df
from tests.comparing import connect_duckdb


def held_out(df, **options) -> set[int]:
    return {row.txn_id for row in train_test_split(df, **options).test(df).collect()}


@pytest.mark.parametrize("n", [0, 1, 2, 10, 11, 50_001])
def test_holdout_has_exact_size(spark, n):
    assert len(held_out(spark.range(n).toDF("txn_id"))) == -(-3 * n // 10)


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(-500, 500).toDF("txn_id")
    assert held_out(df) == held_out(df.repartition(13)) != held_out(df, seed=1)
    assert len(held_out(df.limit(100), test_share=0.07)) == 7


def test_latest_split_orders_by_subsecond_timestamp_then_id(spark):
    rows = [
        make_delivery(1, 0, 5.000002),
        make_delivery(2, 0, 5.000001),
        make_delivery(3, 0, 5.000001),
    ]
    df = make_df(spark, rows + [make_delivery(i, 0, 5) for i in (4, 5, 6)], FEED_TYPES)
    test_df = latest_split(df, "received_at").test(df)
    assert {row.txn_id for row in test_df.collect()} == {1, 3}


def test_split_query_is_uniform_across_months_labels_and_id_ranges(
    spark, small_tables, tmp_path
):
    assignments = queries.train_test_split(spark, small_tables, str(tmp_path)).collect()
    is_test = {row.txn_id: row.is_test for row in assignments}
    n_test = -(-3 * len(assignments) // 10)
    assert {row.n_test for row in assignments} == {sum(is_test.values())} == {n_test}

    flags_by_stratum = defaultdict(list)
    sql = """SELECT txn_id, transaction_date_time[:7], is_fraud, ntile(10) OVER (ORDER BY txn_id)
             FROM card_txns"""
    for txn_id, *strata in connect_duckdb(small_tables).sql(sql).fetchall():
        for stratum in enumerate(strata):
            flags_by_stratum[stratum].append(is_test[txn_id])
    for flags in flags_by_stratum.values():
        assert len(flags) < 100 or abs(
            sum(flags) / len(flags) - 0.3
        ) <= 2.5 / math.sqrt(len(flags))

    store = Store(spark, str(tmp_path))
    assert store.read("train").count() == len(assignments) - n_test
    assert store.read("test").count() == n_test
