"""Column expressions for parsing CSV text into records and fields.

Spark's CSV reader uses one header for a whole folder, pads short records and normalizes line
endings inside quotes. Exports need per-file headers and verbatim text, so they are parsed here.

Fields are comma-delimited and records end in LF or CRLF. A field that starts with a double quote
extends to the closing quote and may contain commas, line breaks and doubled quotes. Backslashes are
literal, as are quotes in the middle of an unquoted field.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substring,
    transform,
    when,
)

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = f'"{_INSIDE_QUOTES}"'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = f"(?:{_QUOTED})?+{_UNQUOTED}"
_VALID_FIELD = f'(?>{_QUOTED}|(?!"){_UNQUOTED})'
_CLOSED_FIELD = f'(?>{_QUOTED}|(?!")){_UNQUOTED}'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def records(text: Column) -> Column:
    """Split CSV text into records, including the header. Drop line endings and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the header record, or null if the text contains no records."""
    return regexp_substr(text, lit(_RECORD))


def has_malformed_quotes(record: Column) -> Column:
    """Return whether a quoted field is unterminated or has text after its closing quote."""
    return record.contains('"') & ~record.rlike(
        rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z"
    )


def parse_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    raw = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), transform(raw, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def ends_inside_quotes(text: Column) -> Column:
    """Return whether text that starts at a record boundary ends inside a quoted field."""
    return text.rlike(rf'\A(?:{_CLOSED_FIELD}(?:,|\r?\n))*+"{_INSIDE_QUOTES}\z')


def has_unpaired_quote(text: Column) -> Column:
    """Return whether the text has an unescaped quote that could close a field opened before it."""
    return ~text.rlike(rf"\A{_INSIDE_QUOTES}\z")


def first_record_length(text: Column) -> Column:
    """Return the length up to and including the first unquoted line ending, or null if none."""
    record_pattern = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\r?\n"
    return length(regexp_substr(text, lit(record_pattern)))
