"""Calendar features: day of month, weekday and month, as integers and cyclical encodings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from cardsieve.functions.cycles import ALL_CYCLES, DATE_CYCLES, Cycle
from cardsieve.operators.parsing import transaction_time

Periods = Mapping[str, int | None]

TRUE_PERIODS = {cycle.tag: cycle.true_period for cycle in ALL_CYCLES}

CALENDAR_PART_COLUMNS = tuple(cycle.column for cycle in DATE_CYCLES)
ANGLE_COLUMNS = tuple(f"{cycle.tag}_norm" for cycle in DATE_CYCLES)
SIN_COS_COLUMNS = tuple(
    f"{prefix}_{cycle.tag}" for prefix in ("cos", "sin") for cycle in DATE_CYCLES
)
CALENDAR_COLUMNS = CALENDAR_PART_COLUMNS + ANGLE_COLUMNS + SIN_COS_COLUMNS


def with_calendar_parts(
    df: DataFrame, cycles: Sequence[Cycle] = DATE_CYCLES
) -> DataFrame:
    """Add `txn_day_of_month`, `txn_day_of_week` (Monday is 0) and `txn_month_of_year`."""
    timestamp = transaction_time(df)
    return df.withColumns({cycle.column: cycle.extract(timestamp) for cycle in cycles})


def calendar_maxima(df: DataFrame) -> Column:
    """Return an aggregate expression for the maximum day, weekday and month, as a struct."""
    timestamp = transaction_time(df)
    return struct(
        *(F.max(cycle.extract(timestamp)).alias(cycle.tag) for cycle in DATE_CYCLES)
    )


def observed_periods(df: DataFrame) -> Periods:
    """Infer each calendar field's period from its maximum value in `df`."""
    return df.agg(calendar_maxima(df)).first()[0].asDict()


def _get_cycles(periods: Periods) -> list[Cycle]:
    return [cycle for cycle in ALL_CYCLES if cycle.tag in periods]


def with_cycle_angles(df: DataFrame, periods: Periods | None = None) -> DataFrame:
    """Add the calendar parts listed in `periods`, and the angle of each as `TAG_norm`."""
    periods = periods or observed_periods(df)
    cycles = _get_cycles(periods)
    angles = {f"{cycle.tag}_norm": cycle.angle(periods[cycle.tag]) for cycle in cycles}
    return with_calendar_parts(df, cycles).withColumns(angles)


def with_cyclical_encoding(df: DataFrame, periods: Periods | None = None) -> DataFrame:
    """Add the calendar parts, their angles, and the `cos_TAG` and `sin_TAG` encodings.

    Periods default to `observed_periods`, which gives Monday (0) and Sunday (6) the same
    encoding. `TRUE_PERIODS` avoids this collision and also adds the hour of day.
    """
    periods = periods or observed_periods(df)
    cycles = _get_cycles(periods)
    cosines = {f"cos_{cycle.tag}": cycle.cos(periods[cycle.tag]) for cycle in cycles}
    sines = {f"sin_{cycle.tag}": cycle.sin(periods[cycle.tag]) for cycle in cycles}
    return with_cycle_angles(df, periods).withColumns(cosines | sines)
