import json
import math
from datetime import date

import pytest

from cardsieve.learning import inputs
from cardsieve.operators import calendar, one_hot, parsing
from cardsieve.operators.features import (
    FeatureEncoding,
    extract_features,
    with_cvv_match,
)
from cardsieve.queries import features as queries
from cardsieve.runtime import create_small_df
from cardsieve.sources.store import Store
from tests.builders import make_edge_case_rows, make_df, make_txn, write_tables
from tests.comparing import assert_rows_equal, connect_duckdb

DAY = 86_400


def test_strict_date_parsing_rejects_malformed_rows(spark):
    expiries = ["06/2023", "6/2023", None, "13/2023"]
    rows = [make_txn(i, current_exp_date=text) for i, text in enumerate(expiries)]
    df = make_df(spark, [*rows, make_txn(4, account_open_date="", current_exp_date="")])
    assert_rows_equal(
        parsing.parse_dates(df).select("txn_id", "current_exp_date"),
        [(0, date(2023, 6, 1)), (1, date(2023, 6, 1)), (2, None)],
    )
    assert_rows_equal(
        parsing.malformed_rows(df).select("txn_id", "reason"),
        [
            (3, "malformed current_exp_date"),
            (4, "malformed account_open_date, current_exp_date"),
        ],
    )


def test_null_cvvs_never_match(spark):
    cvv_pairs = [(123, 123), (123, 124), (None, 123), (None, None)]
    result_df = with_cvv_match(
        create_small_df(spark, cvv_pairs, "entered_cvv bigint, card_cvv bigint")
    )
    assert [row.entered_cvv_match for row in result_df.collect()] == [
        True,
        False,
        False,
        False,
    ]


def test_monday_and_sunday_encodings_collide_without_true_periods(spark):
    df = make_df(spark, [make_txn(1), make_txn(2, 6 * DAY)])
    weekday_columns = ("txn_day_of_week", "cos_tdow", "sin_tdow")
    observed = calendar.with_cyclical_encoding(df).select(*weekday_columns).collect()
    assert_rows_equal(observed, [(0, 1.0, 0.0), (6, 1.0, 0.0)])
    assert all(math.copysign(1, row.sin_tdow) == 1 for row in observed)
    true_periods_df = calendar.with_cyclical_encoding(df, calendar.TRUE_PERIODS).select(
        *weekday_columns
    )
    assert_rows_equal(true_periods_df, [(0, 1.0, 0.0), (6, 0.623489802, -0.781831482)])


def test_weekday_angle_is_null_for_monday_only_data(spark):
    assert (
        calendar.with_cycle_angles(make_df(spark, [make_txn(1)])).first().tdow_norm
        is None
    )


def test_one_hot_columns_replace_source_column_in_first_seen_order(spark):
    rows = [(4, "b", 0), (1, None, 0), (3, "a", 0), (2, "b", 0)]
    encoded_df = one_hot.one_hot_encode(
        create_small_df(spark, rows, "txn_id bigint, c string, last int")
    )
    assert encoded_df.columns == ["txn_id", "c_1", "c_2", "c_3", "last"]
    assert_rows_equal(
        encoded_df.drop("last"),
        [(1, 0, 0, 1), (2, 1, 0, 0), (3, 0, 1, 0), (4, 1, 0, 0)],
    )


def test_null_does_not_count_toward_cardinality_limit(spark):
    rows = list(zip(range(6), [*"abcde", None], "abcdef"))
    df = create_small_df(spark, rows, "txn_id bigint, five string, six string")
    expected = ["txn_id", *(f"five_{i}" for i in range(1, 7)), "six"]
    assert one_hot.one_hot_encode(df).columns == expected
    assert one_hot.fit_vocabulary(df.select("txn_id")) == ()


def test_transform_applies_fitted_schema_to_new_rows(spark):
    train_df = make_df(
        spark,
        [make_txn(1, DAY, reserved_number=math.nan), make_txn(2, entry_mode="tap")],
    )
    encoding = FeatureEncoding.fit(train_df)
    assert (
        FeatureEncoding.from_dict(json.loads(json.dumps(encoding.to_dict())))
        == encoding
    )
    assert encoding.empty_columns == ("memo", "reserved_text", "reserved_number")

    new_df = make_df(
        spark, [make_txn(3, 2 * DAY, entry_mode="wallet", memo="now filled")]
    )
    encoded_df = encoding.transform(new_df.selectExpr("1 AS extra", "*"))
    assert encoded_df.dtypes == encoding.transform(train_df).dtypes
    assert "account_number" not in encoded_df.columns
    row = encoded_df.first()
    assert (row.entry_mode_1, row.entry_mode_2, row.currency_code_1) == (0, 0, 1)
    assert row.tdow_norm == round(4 * math.pi, 9)

    roles = dict(encoding.column_report(encoded_df).collect())
    assert [
        roles[name] for name in ("customer_id", "memo", "entry_mode", "card_cvv")
    ] == [
        "dropped_leakage",
        "dropped_empty",
        "one_hot",
        "numeric",
    ]


def test_model_inputs_require_label_column(spark):
    with pytest.raises(ValueError, match="is_fraud"):
        inputs.model_inputs(
            extract_features(make_df(spark, [make_txn(1)])).drop("is_fraud")
        )


@pytest.mark.parametrize("tables", ["tiny", "awkward"])
def test_model_inputs_query_matches_reference_vectors(
    spark, tiny_tables, tmp_path, tables
):
    input_dir = (
        tiny_tables
        if tables == "tiny"
        else write_tables(tmp_path / "in", make_edge_case_rows()[0])
    )
    source_columns = [
        "transaction_amount",
        "card_cvv",
        "entered_cvv",
        "credit_limit",
        "open_balance",
    ]
    source_columns += ["card_present", "auth_risk_score"]
    sql = f"""SELECT derived.*, {", ".join(source_columns)}
              FROM ({queries.EXTRACT_FEATURES_SQL}) AS derived JOIN card_txns USING (txn_id)"""
    relation = connect_duckdb(input_dir, ["card_txns"]).sql(sql)
    rows = [dict(zip(relation.columns, row)) for row in relation.fetchall()]
    indicators = {name for row in rows for name in row["indicators"].split(",")}
    feature_names = sorted(
        {*source_columns, "entered_cvv_match", *calendar.CALENDAR_COLUMNS, *indicators}
    )

    def get_feature_value(row: dict, name: str) -> float | None:
        value = (
            name in row["indicators"].split(",") if name in indicators else row[name]
        )
        return None if value is None or math.isnan(value) else float(value)

    expected = [
        (
            row["txn_id"],
            int(row["is_fraud"]),
            [get_feature_value(row, name) for name in feature_names],
        )
        for row in rows
        if row["is_fraud"] is not None
    ]
    assert_rows_equal(
        queries.model_inputs(spark, input_dir, str(tmp_path / "out")), expected
    )
    metadata = Store(spark, str(tmp_path / "out")).latest().notes
    assert metadata["feature_names"] == feature_names
    assert {"merchant_name", "terminal_kind"} <= set(metadata["leftover_text"])


def test_vocabulary_is_fitted_from_group_counts_regardless_of_initial_sample(
    spark, monkeypatch
):
    monkeypatch.setattr(one_hot, "_SCREEN_ROWS", 3)
    rows = [
        make_txn(n, transaction_type=None if n % 2 else "PURCHASE") for n in range(50)
    ]
    rows += [
        make_txn(n, DAY, merchant_name=f"Shop {n}", transaction_type="X")
        for n in range(50, 56)
    ]
    txns_df = make_df(spark, rows)
    input_row_counts = []

    def spy_fit_vocabulary(df, *args, **kwargs):
        input_row_counts.append(df.count())
        return one_hot.fit_vocabulary(df, *args, **kwargs)

    monkeypatch.setattr(
        "cardsieve.operators.features.fit_vocabulary", spy_fit_vocabulary
    )
    encoding = FeatureEncoding.fit(txns_df)
    assert encoding.vocabulary == one_hot.fit_vocabulary(parsing.parse_columns(txns_df))
    assert encoding.periods == calendar.observed_periods(txns_df)
    assert input_row_counts == [8]
