"""Test data builders for transactions. All accounts, card details and merchants are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardsieve.schema import FEED_TYPES, TRANSACTION_TYPES, to_ddl

NOON = datetime(2024, 5, 6, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(seconds: int, start: datetime = NOON) -> str:
    """Return the ISO 8601 timestamp `seconds` after `start`."""
    return (start + timedelta(seconds=seconds)).isoformat()


def make_txn(txn_id: int, seconds: int = 0, **overrides) -> dict:
    """Build a purchase `seconds` after `NOON`. By default, all share the same repeat key."""
    return {
        "txn_id": txn_id,
        "account_number": 1,
        "customer_id": 1,
        "transaction_date_time": timestamp_at(seconds),
        "transaction_amount": 10.0,
        "merchant_name": "Cafe",
        "merchant_category_code": "food",
        "transaction_type": "PURCHASE",
        "card_last4_digits": 42,
        "card_cvv": 7,
        "entered_cvv": 7,
        "current_exp_date": "06/2027",
        "account_open_date": "2020-02-29",
        "date_of_last_address_change": "2021-01-01",
        "credit_limit": 500,
        "open_balance": 20.5,
        "entry_mode": "chip",
        "acquirer_region": "coast",
        "terminal_kind": "counter",
        "currency_code": "USD",
        "card_present": True,
        "auth_risk_score": 0.1,
        "is_fraud": False,
    } | overrides


def make_delivery(
    txn_id: int, seconds: int, received_seconds: float, **overrides
) -> dict:
    """Build a feed record: a `make_txn` row received `received_seconds` after `NOON`."""
    return make_txn(
        txn_id,
        seconds,
        received_at=NOON + timedelta(seconds=received_seconds),
        **overrides,
    )


def make_arrow_table(
    rows: Iterable[dict], column_types: Mapping[str, str] = TRANSACTION_TYPES
) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession,
    rows: Iterable[dict],
    column_types: Mapping[str, str] = TRANSACTION_TYPES,
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, column_types), to_ddl(column_types)
    )


def write_tables(
    data_dir: Path, history_rows: Iterable[dict], feed_rows: Iterable[dict] = ()
) -> str:
    """Write `card_txns` and `txn_feed` as Parquet query inputs and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(history_rows), data_dir / "card_txns.parquet")
    pq.write_table(
        make_arrow_table(feed_rows, FEED_TYPES), data_dir / "txn_feed.parquet"
    )
    return str(data_dir)


# Month and year boundaries, and the hours skipped or repeated by daylight saving transitions.
_BOUNDARY_TIMESTAMPS = (
    datetime(2024, 3, 1),
    datetime(2025, 1, 1),
    datetime(2024, 3, 10, 2),
    datetime(2024, 3, 10, 3),
    datetime(2024, 11, 3, 2),
)
_OFFSETS = (
    -90000,
    -1800,
    -361,
    -360,
    -181,
    -180,
    -179,
    -60,
    -1,
    0,
    1,
    120,
    180,
    1799,
    3599,
    86400,
)

# Synthetic timestamps and dates that are deliberately malformed or extreme.
_EDGE_CASE_TIMES = (
    None,
    "",
    "2024-02-30T10:00:00",
    "2024-03-01T24:00:00",
    "2024-02-29T23:59:60",
    "0000-01-01T00:00:00",
    "2024-03-01 00:00:00",
    "2024-03-01T00:00:00Z",
    "2024-03-01T00:00:00\n",
    "２０２４-03-01T00:00:00",
    "0001-01-01T00:00:00",
    "1582-10-10T00:00:00",
    "1969-12-31T23:59:00",
    "1970-01-01T00:00:30",
    "9999-12-31T23:59:59",
)
_EDGE_CASE_DATES = (
    None,
    "2023-02-29",
    "0000-01-01",
    " 2020-01-01",
    "2020-1-1",
    "0001-01-01",
)
_EDGE_CASE_EXPIRIES = (None, "13/2027", "0/2027", "06/27", "06/0000", "006/2027")


def _make_edge_case_txn(rng: random.Random, txn_id: int) -> dict:
    def sample_value(default, *edge_cases):
        return default if rng.random() < 0.88 else rng.choice(edge_cases)

    seconds = rng.choice(_OFFSETS) if rng.random() < 0.6 else rng.randint(-4000, 4000)
    return make_txn(
        txn_id,
        account_number=sample_value(
            rng.choice((1, 1, 1, rng.randint(2, 150))), None, -5
        ),
        transaction_date_time=sample_value(
            timestamp_at(seconds, rng.choice(_BOUNDARY_TIMESTAMPS)), *_EDGE_CASE_TIMES
        ),
        transaction_amount=sample_value(
            rng.choice((2.75, 2.75, 2.75, 0.0, -0.0)),
            None,
            math.nan,
            math.inf,
            2.76,
            -40.1,
        ),
        merchant_name=sample_value(
            "Cafe\u0301", None, "Café", " Cafe\u0301", "", "NA", "\uffee", "🙂"
        ),
        merchant_category_code=sample_value(rng.choice("abcdefg"), None),
        transaction_type=rng.choice(
            ("PURCHASE",) * 5 + ("REVERSAL", "REVERSAL", "Reversal", None)
        ),
        card_last4_digits=sample_value(rng.randint(0, 400), None),
        card_cvv=sample_value(7, None, 8),
        entered_cvv=sample_value(7, None, 8),
        current_exp_date=sample_value(
            rng.choice(("06/2027", "6/2027")), *_EDGE_CASE_EXPIRIES
        ),
        account_open_date=sample_value("2020-02-29", *_EDGE_CASE_DATES),
        open_balance=sample_value(rng.uniform(0, 900), None, math.nan, -math.inf),
        entry_mode=sample_value(rng.choice(("chip", "Chip", "tap", "", "it's")), None),
        terminal_kind=rng.choice("uvwxyz"),
        card_present=sample_value(True, False, None),
        auth_risk_score=sample_value(
            round(rng.random(), 2), None, math.nan, math.inf, 0.5, -0.0, 7.0, -3.0
        ),
        memo=sample_value(
            None,
            'a "b", c',
            "x\r\ny",
            "x\ry\n",
            " \t",
            "\\",
            '\\"',
            '"',
            "#",
            "null",
            "\0",
        ),
        reserved_number=sample_value(None, math.nan),
        is_fraud=rng.choice((True, False, False, False, None)),
    )


def make_edge_case_rows(
    seed: int = 1, n_rows: int = 900
) -> tuple[list[dict], list[dict]]:
    """Generate historical and feed rows with many ties, edge cases and one hot key."""
    rng = random.Random(seed)
    txn_ids = rng.sample(range(-50, 5 * n_rows), 2 * n_rows)
    history_rows = [_make_edge_case_txn(rng, txn_id) for txn_id in txn_ids[:n_rows]]
    feed_rows = []
    for txn_id in txn_ids[n_rows * 3 // 4 : n_rows * 3 // 2]:
        row = _make_edge_case_txn(rng, txn_id)
        if row["transaction_date_time"] in _EDGE_CASE_TIMES:
            event_time = rng.choice(_BOUNDARY_TIMESTAMPS)
        else:
            event_time = datetime.fromisoformat(row["transaction_date_time"])
        delay = rng.choice(
            (0, 3.5, 500, 40_000, 86_399, 86_400, 86_400.001, 300_000, -200_000)
        )
        row |= {"received_at": event_time + timedelta(seconds=delay)}
        row["entry_mode"] = rng.choice((row["entry_mode"], "unseen"))
        feed_rows += [row] * rng.choice((1, 1, 1, 3))
    rng.shuffle(feed_rows)
    return history_rows, feed_rows
