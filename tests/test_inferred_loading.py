"""Tests for loading exports that do not match the declared schema. All records are synthetic."""

import json
import zipfile
from functools import partial

import pytest

from cardsieve.plans.load import run_load
from cardsieve.plans.stages import run_stages
from cardsieve.plans.workspace import TRANSACTIONS, Workspace
from cardsieve.schema import TRANSACTION_TYPES
from cardsieve.sources.csv_files import read_csv
from cardsieve.sources.inference import MAX_FIELDS, column_name
from cardsieve.sources.json_lines import read_json_lines
from cardsieve.sources.records import get_valid_records
from tests.comparing import assert_rows_equal


@pytest.mark.parametrize(
    ("field", "column"),
    [
        ("cardLast4Digits", "card_last4_digits"),
        ("enteredCVV", "entered_cvv"),
        ("POSEntryMode", "pos_entry_mode"),
        ("Shop.Zip code", "shop_zip_code"),
        ("is_fraud", "is_fraud"),
    ],
)
def test_field_names_are_normalized_to_snake_case(field, column):
    assert column_name(field) == column


def test_camel_case_archives_with_extra_fields_load_into_feature_table(spark, tmp_path):
    charge = {
        "accountNumber": "7",
        "transactionAmount": 5,
        "merchantName": "Cafe",
        "cardCVV": "007",
        "enteredCVV": "7",
        "isFraud": False,
        "unusedField": "",
    }
    records = [
        charge
        | {"transactionDateTime": "2024-01-02T10:00:00", "tip": 1, "shopCountry": "US"},
        charge
        | {"transactionDateTime": "2024-01-02T10:01:00", "tip": 1, "shopCountry": "US"},
        charge
        | {
            "transactionDateTime": "2024-01-03T10:00:00",
            "tip": 0.5,
            "shopCountry": "MX",
        },
        charge | {"transactionAmount": "five"},
    ]
    with zipfile.ZipFile(tmp_path / "export.zip", "w") as archive:
        archive.writestr("records.txt", "\n".join(map(json.dumps, records)))

    workspace = Workspace(spark, str(tmp_path / "work"))
    load = partial(
        run_load, archive_folder=str(tmp_path / "export.zip"), infer_schema=True
    )
    run_stages(workspace, load, until="features")
    extra_types = {"shop_country": "string", "tip": "double", "unused_field": "string"}
    assert workspace.loaded.read(TRANSACTIONS).dtypes == [
        *(TRANSACTION_TYPES | extra_types).items()
    ]
    features_df = workspace.features.read(TRANSACTIONS)
    assert "unused_field" not in features_df.columns
    assert_rows_equal(
        features_df.select(
            "txn_id", "entered_cvv_match", "tip", "shop_country_1", "shop_country_2"
        ),
        [(1, True, 1.0, 1, 0), (3, True, 0.5, 0, 1)],
    )


def test_csv_columns_are_inferred_across_files(spark, tmp_path):
    (tmp_path / "old.csv").write_text("creditLimit,floor,floor\n3000.0,2,x\n")
    (tmp_path / "new.csv").write_text("floor,isOnline\nNA,True\n")
    valid_df = get_valid_records(read_csv(spark, str(tmp_path), types=None))
    expected = [(3000, 2, None), (None, None, True)]
    assert_rows_equal(valid_df.select("credit_limit", "floor", "is_online"), expected)


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        (["isFraud", "is_fraud"], "one column"),
        (["Reason"], "for itself"),
        (map(str, range(MAX_FIELDS + 1)), "declare"),
    ],
)
def test_schema_inference_rejects_colliding_reserved_or_too_many_fields(
    spark, tmp_path, fields, complaint
):
    (tmp_path / "export.jsonl").write_text(json.dumps(dict.fromkeys(fields, 1)))
    with pytest.raises(ValueError, match=complaint):
        read_json_lines(spark, str(tmp_path), types=None)
