"""Test the operators that split skewed groups against plain Python reference implementations."""

import random
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from cardsieve.operators.components import connected_components
from cardsieve.operators.ordered import (
    cut_at_rank,
    with_position,
    with_running_aggregates,
    write_in_order,
)
from cardsieve.operators.skew import join_lookup, with_group_totals
from cardsieve.runtime import create_small_df
from tests.comparing import assert_rows_equal
from tests.settings import session_setting

pytestmark = pytest.mark.usefixtures("small_keys_are_hot")

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)


@pytest.fixture(scope="module")
def rows():
    """Return (key, place, value) rows with about half on one hot key and mostly null values."""
    rng = random.Random(2)
    keys = (
        ["hot"] * 200 + [None] * 60 + list("abcdefg") * 10 + [str(i) for i in range(70)]
    )
    return [
        (rng.choice(keys), i, i if rng.random() < 0.01 else None) for i in range(2000)
    ]


@pytest.fixture
def table(spark, rows):
    return create_small_df(spark, rows, "key string, place bigint, value bigint")


def largest_partition_fraction(df) -> float:
    sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize(
    ("keys", "few_groups"), [(["key"], False), (["key"], True), ([], False)]
)
def test_running_aggregates_carry_across_partition_boundaries(
    table, rows, keys, few_groups
):
    def get_group_key(row):
        return repr(row[0]) if keys else ""

    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (get_group_key(row), row[1])), get_group_key
    ):
        group_rows = list(group_rows)
        prefix_sum = 0
        last_value = None
        total = sum(position for _, position, _ in group_rows)
        for key, position, value in group_rows:
            expected.append((key, position, value, prefix_sum, total, last_value))
            prefix_sum = prefix_sum + position
            last_value = last_value if value is None else value
    sums = {"places": col("place")}
    lasts = {"last": col("value")}
    actual_df = with_running_aggregates(
        table, keys, ["place"], sums=sums, lasts=lasts, few_groups=few_groups
    )
    assert_rows_equal(actual_df, expected)


def test_group_totals_match_python_reference(table, rows):
    counts = Counter(key for key, _, _ in rows if key)
    min_positions = {key: position for key, position, _ in reversed(rows) if key}
    totals_df = with_group_totals(
        table, ["key"], "place", sums={"n": lit(1)}, mins={"first": col("place")}
    )
    assert_rows_equal(
        totals_df,
        [(*row, counts.get(row[0]), min_positions.get(row[0])) for row in rows],
    )


@pytest.mark.parametrize("limit", [0, 10**6], ids=["salted", "broadcast"])
def test_join_lookup_left_joins_and_broadcasts_only_below_limit(
    spark, table, rows, limit
):
    codes = {"hot": 1, "a": 2, "unused": 3}
    lookup_df = create_small_df(spark, list(codes.items()), "key string, code int")
    joined_df = join_lookup(
        table, lookup_df, ["key"], "place", broadcast_limit_bytes=limit
    )
    assert_rows_equal(joined_df, [(*row, codes.get(row[0])) for row in rows])
    plan = joined_df._jdf.queryExecution().optimizedPlan().toString()
    outermost_join = next(line for line in plan.splitlines() if "Join" in line)
    assert ("strategy=broadcast" in outermost_join) == (limit > 0)


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(90_000).selectExpr("if(id % 3 > 0, 0, id) AS key", "id")
    lookup_df = create_small_df(spark, [(0, 1)], "key bigint, code int")
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        assert (
            largest_partition_fraction(
                with_running_aggregates(skewed_df, ["key"], ["id"], sums={"n": lit(1)})
            )
            < 0.15
        )
        totals_df = with_group_totals(skewed_df, ["key"], "id", sums={"n": lit(1)})
        assert largest_partition_fraction(totals_df) < 0.15
        joined_df = join_lookup(
            skewed_df, lookup_df, ["key"], "id", broadcast_limit_bytes=0
        )
        assert largest_partition_fraction(joined_df) < 0.15
        assert_rows_equal(
            joined_df.groupBy("code").count(), [(1, 60_001), (None, 29_999)]
        )


def test_positions_follow_the_written_order(table, rows, tmp_path):
    written_df = write_in_order(table.orderBy(desc("place")), str(tmp_path / "sorted"))
    assert len(written_df.inputFiles()) > 1
    assert_rows_equal(
        with_position(written_df, "position"),
        [(*row, len(rows) - row[1]) for row in rows],
    )


@settings(max_examples=20, deadline=None, derandomize=True)
@given(st.lists(st.tuples(LONGS, LONGS), unique=True, max_size=30), st.floats(0, 1))
def test_cut_at_rank_splits_at_exact_rank(spark, pairs, fraction):
    df = create_small_df(spark, pairs, "a bigint, b bigint")
    cutoff = cut_at_rank(df, [col("a"), col("b")], lambda n: int(n * fraction))
    assert (cutoff.n_rows, cutoff.n_below) == (len(pairs), int(len(pairs) * fraction))
    assert_rows_equal(df.filter(cutoff.is_above), sorted(pairs)[cutoff.n_below :])


def test_cut_at_rank_rejects_ties_at_cutoff(spark):
    with pytest.raises(ValueError, match="ties"):
        cut_at_rank(spark.range(4), [col("id") * 0], lambda n: 2)


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1100), 100)
    edges = list(zip(chain, chain[1:])) + [(5000, leaf) for leaf in range(4000, 4300)]
    edges += [(rng.randint(-150, 150), rng.randint(-150, 150)) for _ in range(170)] + [
        (9000, 9000)
    ]

    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    actual_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert_rows_equal(
        actual_df,
        [(node, min(nodes)) for node, nodes in components.items() if len(nodes) > 1],
    )
