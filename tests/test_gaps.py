"""Tests that the previous-charge lookup is independent of how a key's rows are partitioned."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from cardsieve.operators import gaps, skew
from tests.builders import make_df, make_txn
from tests.comparing import assert_rows_equal
from tests.settings import session_setting

GAP_COLUMNS = (gaps.GAP, gaps.PREVIOUS_ID, gaps.PREVIOUS_GAP)


@pytest.fixture(scope="module")
def charges():
    """Return (account, second, id) tuples for bursts of duplicates and isolated charges.

    Times are centered on noon, which is a time bucket boundary.
    """
    rng = random.Random(6)
    burst_offsets = (-181, -180, -1, 0, 179, 360)
    return [
        (
            rng.choice((1, 1, 1, 2, rng.randint(3, 60), None)),
            rng.choice(
                (
                    rng.choice(burst_offsets),
                    rng.randint(-900, 900),
                    rng.randint(-40_000, 40_000),
                )
            ),
            txn_id,
        )
        for txn_id in rng.sample(range(-500, 5000), 1500)
    ]


def expected_lookback_gaps(charges, lookback_s: int) -> list[tuple]:
    expected, histories = [], {}
    for account, second, txn_id in sorted(charges, key=lambda charge: charge[1:]):
        history = [] if account is None else histories.setdefault(account, [])
        in_window = [
            (ts, earlier_id)
            for ts, earlier_id in history[-2:]
            if second - ts <= lookback_s
        ]
        gap = second - in_window[-1][0] if in_window else None
        previous_gap = (
            in_window[1][0] - in_window[0][0] if gap and len(in_window) == 2 else None
        )
        expected.append((txn_id, gap, in_window[-1][1] if gap else None, previous_gap))
        history.append((second, txn_id))
    return expected


@pytest.mark.parametrize(
    "sampled", [0.0, 1.0], ids=["whole slices", "slices in shares"]
)
@pytest.mark.parametrize("reach_s", [0, 180, 30_000])
def test_previous_charge_matches_reference_implementation(
    spark, charges, monkeypatch, sampled, reach_s
):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", sampled)
    rows = [
        make_txn(txn_id, second, account_number=account)
        for account, second, txn_id in charges
    ]
    result_df = gaps.with_previous_charge(make_df(spark, rows), reach_s)
    assert ("Union" in result_df._jdf.queryExecution().analyzed().toString()) == bool(
        sampled
    )
    assert_rows_equal(
        result_df.select("txn_id", *GAP_COLUMNS),
        expected_lookback_gaps(charges, reach_s),
    )


def test_duplicate_bursts_and_null_keys_do_not_skew_partitions(spark):
    df = spark.range(600_000).selectExpr(
        "id AS txn_id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS account_number",
        "'Cafe' AS merchant_name",
        "2.5D AS transaction_amount",
        "'2024-05-06T12:00:0' || id % 2 AS transaction_date_time",
    )
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        result_df = gaps.with_previous_charge(df, 180).withColumn(
            "task", spark_partition_id()
        )
        counts = result_df.groupBy("task", gaps.GAP).count().collect()
    rows_per_partition = Counter()
    rows_per_gap = Counter()
    for partition_id, gap, n_rows in counts:
        rows_per_partition[partition_id] += n_rows
        rows_per_gap[gap] += n_rows
    assert max(rows_per_partition.values()) < 0.12 * rows_per_partition.total()
    assert rows_per_gap == {None: 400_001, 1: 1, 0: 199_998}
