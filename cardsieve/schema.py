"""Column names, column groups and schemas for card transactions."""

TXN_ID = "txn_id"
RECEIVED_AT = "received_at"
ACCOUNT = "account_number"
TIME = "transaction_date_time"
AMOUNT = "transaction_amount"
MERCHANT = "merchant_name"
CATEGORY = "merchant_category_code"
TYPE = "transaction_type"
RISK_SCORE = "auth_risk_score"
LABEL = "is_fraud"

# Charges count as repeats when they match exactly on these columns.
REPEAT_KEY = (ACCOUNT, MERCHANT, AMOUNT)

# Composite key that identifies a physical payment card.
INSTRUMENT_COLUMNS = ("card_last4_digits", "card_cvv", "current_exp_date")

# Identifiers that would let a model memorise customers instead of learning behaviour.
LEAKAGE_COLUMNS = (ACCOUNT, "customer_id", "card_last4_digits")

# Schema of an exported record, in column order. Timestamps and dates are loaded as strings, so
# that malformed values can be quarantined later with their raw text intact.
RECORD_TYPES = {
    ACCOUNT: "bigint",
    "customer_id": "bigint",
    TIME: "string",
    AMOUNT: "double",
    MERCHANT: "string",
    CATEGORY: "string",
    TYPE: "string",
    "card_last4_digits": "bigint",
    "card_cvv": "bigint",
    "entered_cvv": "bigint",
    "current_exp_date": "string",
    "account_open_date": "string",
    "date_of_last_address_change": "string",
    "credit_limit": "bigint",
    "open_balance": "double",
    "entry_mode": "string",
    "acquirer_region": "string",
    "terminal_kind": "string",
    "currency_code": "string",
    "card_present": "boolean",
    RISK_SCORE: "double",
    "memo": "string",
    "reserved_text": "string",
    "reserved_number": "double",
    LABEL: "boolean",
}

TRANSACTION_TYPES = {TXN_ID: "bigint", **RECORD_TYPES}
FEED_TYPES = {TXN_ID: "bigint", RECEIVED_AT: "timestamp_ntz", **RECORD_TYPES}


def to_ddl(column_types: dict[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
