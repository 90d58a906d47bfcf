"""DuckDB SQL fragments shared by the reference SQL defined alongside the queries.

They favour clarity over scalability, using a single window partition per key.
"""

from cardsieve.functions.values import MISSING_TOKENS
from cardsieve.schema import RECORD_TYPES

KEY = "account_number, merchant_name, transaction_amount"
RECORD_COLUMNS = ", ".join(RECORD_TYPES)
MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
NANS_AS_NULLS = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}"
    for name, dtype in RECORD_TYPES.items()
    if dtype == "double"
)
CATEGORICAL_COLUMNS = (
    "merchant_name",
    "merchant_category_code",
    "transaction_type",
    "entry_mode",
    "acquirer_region",
    "terminal_kind",
    "currency_code",
    "memo",
    "reserved_text",
)

# Validation regex and `strptime` format for each timestamp or date column.
DATETIME_FORMATS = {
    "transaction_date_time": (r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S"),
    "account_open_date": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    "date_of_last_address_change": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    "current_exp_date": (r"\d\d?/\d{4}", "%m/%Y"),
}
DATE_COLUMNS = tuple(DATETIME_FORMATS)[1:]


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses a timestamp or date column to a timestamp, or null if malformed."""
    regex, datetime_format = DATETIME_FORMATS[column]
    return (
        f"CASE WHEN regexp_full_match({column}, '{regex}') AND NOT contains({column}, '0000')"
        f" THEN try_strptime({column}, '{datetime_format}') END"
    )


def valid_dates_sql(*columns: str) -> str:
    return " AND ".join(
        f"({name} IS NULL OR {parse_timestamp_sql(name)} IS NOT NULL)"
        for name in columns
    )


def sum_amount_sql(condition: str = "true") -> str:
    """Build SQL that sums the finite amounts of rows matching `condition`, rounded to cents."""
    return (
        "coalesce(round(fsum(transaction_amount)"
        f" FILTER (isfinite(transaction_amount) AND {condition}), 2), 0)"
    )


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(queries)


def parsed_table_sql(table: str) -> str:
    """Build a query that nulls out NaN and adds the parsed timestamp `ts` and cleaning flags."""
    return f"""
SELECT * REPLACE ({NANS_AS_NULLS}),
       {parse_timestamp_sql("transaction_date_time")} AS ts,
       transaction_date_time IS NOT NULL AND ts IS NULL AS bad_time,
       transaction_type IS NOT DISTINCT FROM 'REVERSAL' AS reverses,
       account_number IS NOT NULL AND merchant_name IS NOT NULL
           AND coalesce(NOT isnan(transaction_amount), false) AS keyed
FROM {table}"""


def build_cleaning_ctes(table: str = "card_txns", max_gap_s: int = 180) -> str:
    """Build the `timed`, `gapped` and `clean` common table expressions."""
    return f"""
timed AS ({parsed_table_sql(table)}),
gapped AS (
    SELECT *,
           lag(txn_id) OVER same_key AS previous_txn_id,
           if(keyed, coalesce(date_diff('second', lag(ts) OVER same_key, ts), 0), 0) AS gap
    FROM timed
    WINDOW same_key AS (PARTITION BY {KEY} ORDER BY ts NULLS LAST, txn_id)
),
clean AS (
    SELECT * REPLACE (ts AS transaction_date_time) FROM gapped
    WHERE NOT bad_time AND NOT reverses AND gap NOT BETWEEN 1 AND {max_gap_s}
)"""


CLEANING_CTES = build_cleaning_ctes()
INSTRUMENT_ID = (
    "coalesce(card_last4_digits::VARCHAR, 'nan') || ':' || coalesce(card_cvv::VARCHAR, 'nan')"
    " || ':' || current_exp_date"
)
CONFUSION_COUNTS_SQL = """
count(*) FILTER (isfinite(auth_risk_score) AND NOT is_fraud AND auth_risk_score <= 0.5) AS tn,
count(*) FILTER (isfinite(auth_risk_score) AND NOT is_fraud AND auth_risk_score > 0.5) AS fp,
count(*) FILTER (isfinite(auth_risk_score) AND is_fraud AND auth_risk_score <= 0.5) AS fn,
count(*) FILTER (isfinite(auth_risk_score) AND is_fraud AND auth_risk_score > 0.5) AS tp"""
