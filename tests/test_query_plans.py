"""Test physical plan properties that affect performance on large tables."""

import re

import pytest

from cardsieve.operators import cleaning, gaps, sketches
from cardsieve.operators.deliveries import deduplicate_deliveries
from cardsieve.operators.features import FeatureEncoding
from cardsieve.operators.splits import train_test_split
from cardsieve.plans import months
from cardsieve.queries.tables import card_txns, read_table, txn_feed
from cardsieve.schema import REPEAT_KEY
from cardsieve.sources.csv_files import parse_csv
from cardsieve.sources.json_lines import parse_json_lines
from cardsieve.sources.records import get_valid_records
from tests.settings import session_setting


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.maxMetadataStringLength", "5000"),
        session_setting(spark, "spark.sql.debug.maxToStringFields", "500"),
    ):
        yield


@pytest.fixture
def transactions(spark, tiny_tables):
    return card_txns(spark, tiny_tables)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df) -> list[list[str]]:
    exchanges = re.findall(r"Exchange (.*)", get_physical_plan(df))
    return [re.findall(r"(\w+)#\d+", exchange) for exchange in exchanges]


def test_deduplicate_shuffles_once_on_salted_repeat_key(transactions):
    clean_df = cleaning.deduplicate(transactions)
    (shuffle_key,) = get_shuffle_keys(clean_df)
    assert {*REPEAT_KEY, "_slice", "_salt"} <= set(shuffle_key)
    assert (
        "Join" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("RLIKE") == 1
    )


def test_find_short_gaps_prunes_columns_and_pushes_down_null_filters(transactions):
    plan = get_physical_plan(gaps.find_short_gaps(transactions, 180))
    assert len(re.search(r"ReadSchema: struct<(.*)>", plan)[1].split(",")) == 5
    assert re.search(r"PushedFilters: \[.*IsNotNull\(merchant_name\)", plan)


def test_month_rebuild_pushes_down_time_range_filter(transactions):
    plan = get_physical_plan(
        transactions.filter(
            months._month_filter_with_lookback(transactions, "2024-03", 180)
        )
    )
    assert "GreaterThanOrEqual(transaction_date_time,2024-02-29T23:57:00)" in plan
    assert "LessThanOrEqual(transaction_date_time,2024-03-31T23:59:59)" in plan


def test_encoding_and_splitting_avoid_shuffles_and_python_udfs(transactions):
    encoded_df = FeatureEncoding.fit(transactions).transform(transactions)
    assert not re.search(
        "Exchange|Python|Arrow",
        get_physical_plan(train_test_split(encoded_df).test(encoded_df)),
    )


def test_deliveries_are_partially_deduplicated_before_shuffle(spark, tiny_tables):
    plan = get_physical_plan(deduplicate_deliveries(txn_feed(spark, tiny_tables)))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_exports_are_parsed_once_in_the_jvm(spark, tiny_tables):
    lines_df = read_table(spark, tiny_tables, "txn_json_lines").toDF(
        "line_id", "file", "raw_text"
    )
    plan = get_physical_plan(get_valid_records(parse_json_lines(lines_df)))
    assert plan.count("from_json") == 1 and not re.search("Exchange|Python|Arrow", plan)

    files_df = read_table(spark, tiny_tables, "txn_csv_files").toDF(
        "file_id", "file", "csv_text"
    )
    plan = get_physical_plan(get_valid_records(parse_csv(files_df)))
    assert plan.count("regexp_extract_all") == 3 and not re.search(
        "Exchange|Python|Arrow", plan
    )


@pytest.mark.parametrize(
    "sketch", [sketches.approx_numeric_quantiles, sketches.frequent_repeat_keys]
)
def test_sketches_preserve_scan_partitions_and_merge_in_two_levels(
    transactions, sketch
):
    assert "Coalesce" not in get_physical_plan(sketch(transactions))
    assert get_shuffle_keys(sketch(transactions))[-1] == ["_merge_group"]


def test_dedupe_audit_does_not_shuffle_by_txn_id(transactions):
    removed_df = transactions.selectExpr("*", "'reversal' AS outcome")
    assert ["txn_id"] not in get_shuffle_keys(
        cleaning.dedupe_audit(transactions, removed_df)
    )
