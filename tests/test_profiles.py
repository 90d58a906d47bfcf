import bisect
import math
import random

import pytest

from cardsieve.operators import columns, profile, sketches
from cardsieve.operators.histograms import histogram
from cardsieve.queries import profiling, repeats
from cardsieve.runtime import create_small_df
from tests.builders import make_edge_case_rows, make_df, make_txn, write_tables
from tests.comparing import assert_rows_equal, connect_duckdb


def bin_counts(spark, values, type_name, bins):
    df = create_small_df(spark, [(value,) for value in values], f"x {type_name}")
    return [row.n for row in sorted(histogram(df, "x", bins).collect())]


def test_histogram_bins(spark):
    values = [0.0, 2.0, 10.0, None, math.nan, math.inf]
    assert bin_counts(spark, values, "double", 5) == [1, 1, 0, 0, 1]
    assert bin_counts(spark, [3.0, 3.0], "double", 4) == [0, 0, 2, 0]
    assert bin_counts(spark, [1e300, 1e300], "double", 4) == [0, 0, 0, 2]
    assert bin_counts(spark, [None], "double", 4) == []
    assert bin_counts(spark, range(301), "bigint", 300) == [1] * 299 + [2]


def test_selects_columns_by_type_and_drops_empty_or_constant_columns(spark):
    df = create_small_df(
        spark,
        [(1, math.nan, True, "", None), (2, None, True, None, None)],
        "n bigint, x double, flag boolean, text string, nothing string",
    )
    assert columns.select_by_type(df, "numeric").columns == ["n", "x"]
    assert columns.select_by_type(df, "text").columns == ["text", "nothing"]
    assert columns.drop_empty_columns(df).columns == ["n", "flag", "text"]
    assert columns.drop_empty_columns(df, drop_constant=True).columns == ["n"]


@pytest.mark.parametrize("operator", [columns.drop_leakage, profile.prune_columns])
def test_missing_leakage_column_raises(spark, operator):
    with pytest.raises(ValueError, match="customer_id"):
        operator(make_df(spark, [make_txn(1)]).drop("customer_id"))


@pytest.fixture(scope="module", params=["small", "awkward", "empty"])
def tables(request, small_tables, tmp_path_factory):
    if request.param == "small":
        return small_tables
    rows = make_edge_case_rows()[0] if request.param == "awkward" else []
    return write_tables(tmp_path_factory.mktemp("tables"), rows)


def test_approx_cardinality_is_within_tolerance_and_correctly_classified(spark, tables):
    exact = (
        connect_duckdb(tables, ["card_txns"])
        .sql(profiling.COLUMN_CARDINALITY_SQL)
        .fetchall()
    )
    actual = profiling.approx_column_cardinality(spark, tables).collect()
    estimates = {name: rest for name, *rest in actual}
    assert len(estimates) == len(exact) == 26
    for name, *_, true_count in exact:
        estimate, cardinality_class = estimates[name]
        if true_count <= 5:
            assert (estimate, cardinality_class) == (
                true_count,
                "low" if true_count else "empty",
            )
        else:
            assert cardinality_class == "high" and estimate > 5
            assert abs(estimate - true_count) <= max(0.05 * true_count, 2)


def test_drop_empty_columns_query(spark, tables):
    exact = (
        connect_duckdb(tables, ["card_txns"])
        .sql(profiling.COLUMN_CARDINALITY_SQL)
        .fetchall()
    )
    pruned_df = profiling.drop_empty_columns(spark, tables)
    assert set(pruned_df.columns) == {
        name for name, *_, n_distinct in exact if n_distinct
    }
    assert pruned_df.count() == exact[0][1]


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    quantiles = sorted(profiling.approx_numeric_quantiles(spark, tables).collect())
    for name in sketches.SKEWED_FEATURES:
        sql = f"SELECT {name}::DOUBLE AS x FROM card_txns WHERE isfinite(x) ORDER BY x"
        values = [
            x for (x,) in connect_duckdb(tables, ["card_txns"]).sql(sql).fetchall()
        ]
        column_quantiles = [row for row in quantiles if row.column_name == name]
        assert [row.cut for row in column_quantiles] == (
            list(range(1, 256)) if values else []
        )
        assert [row.cut_value for row in column_quantiles] == sorted(
            row.cut_value for row in column_quantiles
        )
        for _, quantile_index, value, n in column_quantiles:
            min_rank = bisect.bisect_left(values, value) + 1
            max_rank = bisect.bisect_right(values, value)
            assert n == len(values) and min_rank <= max_rank
            assert (
                min_rank - (n / 1000 + 1)
                <= quantile_index * n / 256
                <= max_rank + (n / 1000 + 1)
            )


def assert_frequent_keys_within_bounds(actual, true_counts, one_in):
    n_keyed = sum(true_counts.values())
    estimates = {row[:3]: row.approx_count for row in actual}
    assert len(estimates) == len(actual) and all(
        row.n_keyed == n_keyed for row in actual
    )
    assert {
        key for key, n in true_counts.items() if n * one_in >= n_keyed
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert true_counts[key] * 2 * one_in >= n_keyed
        assert abs(estimate - true_counts[key]) * 2 * one_in <= n_keyed


def test_frequent_keys_query(spark, tables):
    counts = (
        connect_duckdb(tables, ["card_txns"])
        .sql(repeats.RECURRENCE_COUNTS_SQL)
        .fetchall()
    )
    actual = repeats.frequent_repeat_keys(spark, tables).collect()
    assert_frequent_keys_within_bounds(
        actual, {row[:3]: row[3] for row in counts}, 2000
    )


def test_frequent_keys_when_the_sketch_overflows(spark):
    true_counts = {(account, "Cafe", 1.0): 1 for account in range(100, 40_000)}
    true_counts |= {(account, "Cafe", 1.0): 40 * account for account in range(1, 40)}
    rows = [key for key, n in true_counts.items() for _ in range(n)]
    random.Random(1).shuffle(rows)
    schema = "account_number bigint, merchant_name string, transaction_amount double"
    df = create_small_df(spark, rows, schema)
    actual = sketches.frequent_repeat_keys(df, one_in=100).collect()
    assert len(actual) > 15
    assert_frequent_keys_within_bounds(actual, true_counts, 100)


def test_cardinality_supports_date_columns(spark):
    df = spark.range(10).selectExpr("make_date(2024, 1, id % 3 + 1) AS day")
    assert_rows_equal(profile.column_cardinality(df), [("day", 10, 1, 0, 3)])


def test_quantiles_of_skewed_sorted_partitions_are_within_error_bound(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_MERGE_GROUPS", 4)
    df = spark.range(0, 90_000, 1, 9).union(spark.range(90_000, 300_000, 1, 2))
    quantiles = sketches.quantile_cuts(df, df["id"], bins=64, accuracy=200)
    assert quantiles == pytest.approx(
        [i * 300_000 / 64 for i in range(1, 64)], abs=300_000 / 200
    )
