"""Strict parsing of transaction timestamps and dates, and time-zone-independent arithmetic."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    floor,
    lit,
    substring,
    substring_index,
    when,
)

from cardsieve.schema import TIME

SECONDS_PER_DAY = 86_400

_CALENDAR_START = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


@dataclass(frozen=True)
class TextFormat:
    """A strict timestamp or date format that requires ASCII digits and no surrounding text."""

    shape: str
    convert: Callable[[Column], Column]

    def has_shape(self, text: Column) -> Column:
        return text.rlike(rf"\A{self.shape}\z")

    def parse(self, text: Column) -> Column:
        """Parse the text, returning null if it is null or malformed."""
        # Reject year 0000, which Spark accepts. A substring check is enough because no other field
        # is four digits wide.
        return when(self.has_shape(text) & ~text.contains("0000"), self.convert(text))

    def is_malformed(self, text: Column) -> Column:
        """Return whether the text is non-null and fails to parse."""
        return text.isNotNull() & self.parse(text).isNull()

    def fault(self, text: Column) -> Column:
        """Return `format` for a pattern mismatch, or `calendar` for a nonexistent date or time."""
        return when(~self.has_shape(text), "format").when(
            self.is_malformed(text), "calendar"
        )


def _first_of_month(text: Column) -> Column:
    year = substring_index(text, "/", -1)
    month = substring_index(text, "/", 1)
    return concat_ws("-", year, month, lit("1")).try_cast("date")


# In Java regexes, `\d` matches ASCII digits only.
ISO_TIME = TextFormat(
    r"\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d", lambda text: text.try_cast("timestamp_ntz")
)
ISO_DATE = TextFormat(r"\d\d\d\d-\d\d-\d\d", lambda text: text.try_cast("date"))
MONTH_AND_YEAR = TextFormat(r"\d\d?/\d\d\d\d", _first_of_month)

TIME_FORMATS = {TIME: ISO_TIME}
DATE_FORMATS = {
    "account_open_date": ISO_DATE,
    "date_of_last_address_change": ISO_DATE,
    "current_exp_date": MONTH_AND_YEAR,
}
TIME_AND_DATE_FORMATS = TIME_FORMATS | DATE_FORMATS


def to_clock_seconds(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to whole seconds since 0001-01-01. The result is never negative.

    Avoids `timestampdiff`, which converts through the session time zone and shifts timestamps in a
    daylight-saving gap by an hour.
    """
    return (timestamp - expr(_CALENDAR_START)).cast("bigint")


def from_clock_seconds(seconds: Column) -> Column:
    """Convert seconds since 0001-01-01 to a `timestamp_ntz`; the inverse of `to_clock_seconds`."""
    return expr(_CALENDAR_START) + seconds.cast("interval second")


def time_bucket(seconds: Column, width_s: int) -> Column:
    """Return the index of the `width_s`-second bucket that contains `seconds`."""
    return floor(seconds / width_s)


def format_month(timestamp: Column) -> Column:
    """Format a `timestamp_ntz` as `yyyy-MM`."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)
