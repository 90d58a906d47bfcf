"""Column expressions for missing values, strict type conversion and monetary sums."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, rint, substring_index, when

# Tokens that represent missing values in exports. Matching is exact and case-sensitive.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts also accept padded text and values like "yes" or "1d", so validate the format first.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++(?:\.0)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"
_BLANK_PATTERN = r"\A\x{FEFF}?[ \t\r]*+\z"


def is_blank(line: Column) -> Column:
    """Return whether a line is empty apart from a leading BOM, spaces, tabs or carriage returns."""
    return line.rlike(_BLANK_PATTERN)


def token_to_null(text: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*tokens), text)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(number), number)


def is_finite(number: Column) -> Column:
    """Return whether a number is neither NaN nor infinite.

    Spark orders NaN above infinity, so a single comparison covers both cases.
    """
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def convert_text(text: Column, type_name: str) -> Column:
    """Cast exported text to a Spark type, returning null for invalid values.

    Whitespace is not trimmed. A `bigint` may have leading zeros or end in `.0`, a `double` must be
    finite, and a `boolean` must be `true` or `false` (case-insensitive).
    """
    match type_name:
        case "string":
            return text
        case "bigint":
            integer_part = substring_index(text, ".", 1).try_cast("bigint")
            return when(text.rlike(_INTEGER_PATTERN), integer_part)
        case "double":
            return when(
                text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
            )
        case "boolean":
            return when(text.rlike(_BOOLEAN_PATTERN), text.try_cast("boolean"))
    raise ValueError(f"Exported text cannot be converted to {type_name}.")


def _total_cents(amount: Column) -> Column:
    # Whole cents sum exactly in a double (up to 90 trillion dollars), so the total does not depend
    # on partitioning. Fractional cents are summed separately.
    cents = finite_or_null(amount) * 100
    return coalesce(F.sum(rint(cents)) + F.sum(cents - rint(cents)), lit(0.0))


def money_subtotal(amount: Column) -> Column:
    """Sum the finite amounts without rounding, as a partial aggregate for `money_sum`."""
    return _total_cents(amount) / 100


def money_sum(amount: Column) -> Column:
    """Sum the finite amounts and round to cents, returning 0 if there are none."""
    return F.round(_total_cents(amount)) / 100
