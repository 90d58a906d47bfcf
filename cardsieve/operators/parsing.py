"""Parse timestamp and date columns and quarantine malformed rows.

Every operator accepts both raw string columns and columns that are already parsed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)

from cardsieve.functions.once import evaluate_once
from cardsieve.functions.times import (
    DATE_FORMATS,
    ISO_TIME,
    TIME_AND_DATE_FORMATS,
    TIME_FORMATS,
    TextFormat,
)
from cardsieve.operators.columns import column_kind, require_columns
from cardsieve.schema import TIME, TXN_ID

Formats = Mapping[str, TextFormat]

_PARSED = "_parsed"


def _get_unparsed_formats(df: DataFrame, formats: Formats) -> Formats:
    require_columns(df, formats)
    return {
        name: fmt for name, fmt in formats.items() if column_kind(df, name) == "text"
    }


def transaction_time(df: DataFrame) -> Column:
    """Return the transaction time as a timestamp without time zone; null if missing or malformed."""
    return (
        ISO_TIME.parse(col(TIME))
        if _get_unparsed_formats(df, TIME_FORMATS)
        else col(TIME)
    )


def is_malformed(df: DataFrame, formats: Formats) -> Column:
    """Return whether any of the given columns contains a string that fails to parse."""
    malformed = lit(False)
    for name, fmt in _get_unparsed_formats(df, formats).items():
        malformed |= fmt.is_malformed(col(name))
    return malformed


def parse_columns(df: DataFrame, formats: Formats = TIME_AND_DATE_FORMATS) -> DataFrame:
    """Parse the given columns and drop rows where any of them is malformed.

    `malformed_rows` returns the dropped rows.
    """
    formats = _get_unparsed_formats(df, formats)
    if not formats:
        return df
    values = struct(
        *(fmt.parse(col(name)).alias(name) for name, fmt in formats.items())
    )
    parsed_df = df.withColumn(_PARSED, evaluate_once(values))
    parsed = col(_PARSED)
    for name in formats:
        parsed_df = parsed_df.filter(col(name).isNull() | parsed[name].isNotNull())
    return parsed_df.withColumns({name: parsed[name] for name in formats}).drop(_PARSED)


def parse_transaction_time(df: DataFrame) -> DataFrame:
    """Apply `parse_columns` to the transaction time only."""
    return parse_columns(df, TIME_FORMATS)


def parse_dates(df: DataFrame) -> DataFrame:
    """Apply `parse_columns` to the three date columns. Expiry parses to the first of the month."""
    return parse_columns(df, DATE_FORMATS)


def malformed_rows(
    df: DataFrame, formats: Formats = TIME_AND_DATE_FORMATS
) -> DataFrame:
    """Return the raw rows that `parse_columns` drops, with a `reason` listing the failed columns."""
    malformed_cols = [
        when(fmt.is_malformed(col(name)), name)
        for name, fmt in _get_unparsed_formats(df, formats).items()
    ]
    reason = concat(lit("malformed "), concat_ws(", ", *malformed_cols))
    return df.filter(is_malformed(df, formats)).withColumn("reason", reason)


def list_parse_errors(
    df: DataFrame, formats: Formats = TIME_AND_DATE_FORMATS
) -> DataFrame:
    """Return one row per malformed value: `txn_id`, `column_name`, `raw_value` and `fault`."""
    checks = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("raw_value"),
            fmt.fault(col(name)).alias("fault"),
        )
        for name, fmt in _get_unparsed_formats(df, formats).items()
    ]
    return (
        df.filter(is_malformed(df, formats))
        .select(TXN_ID, inline(array(*checks)))
        .filter(col("fault").isNotNull())
    )
