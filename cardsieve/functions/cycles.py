"""Cyclical (sine and cosine) encoding of calendar fields."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, expr, get, hour, lit, month, weekday

DECIMALS = 9


@dataclass(frozen=True)
class Cycle:
    """A cyclical calendar field with its column, a tag for derived column names, and its period."""

    column: str
    tag: str
    extract: Callable[[Column], Column]
    true_period: int

    def angle(self, period: int | None) -> Column:
        """Return 2*pi*value/period for the cycle's column, or null if the period is 0 or None."""
        return self._on_circle(period, float)

    def cos(self, period: int | None) -> Column:
        return self._on_circle(period, math.cos)

    def sin(self, period: int | None) -> Column:
        return self._on_circle(period, math.sin)

    def _on_circle(
        self, period: int | None, angle_fn: Callable[[float], float]
    ) -> Column:
        if not period:
            return lit(None).cast("double")
        # A field has at most 32 values, so precompute the results in a constant lookup array. This
        # avoids per-row trigonometry and Spark's expensive decimal rounding.
        angles = (math.tau * value / period for value in range(self.true_period + 1))
        literals = ", ".join(f"{angle_fn(angle):z.{DECIMALS}f}D" for angle in angles)
        return get(expr(f"array({literals})"), col(self.column))


HOUR_OF_DAY = Cycle("txn_hour_of_day", "thod", hour, 24)
DAY_OF_MONTH = Cycle("txn_day_of_month", "tdom", dayofmonth, 31)
DAY_OF_WEEK = Cycle("txn_day_of_week", "tdow", weekday, 7)
MONTH_OF_YEAR = Cycle("txn_month_of_year", "tmoy", month, 12)

DATE_CYCLES = (DAY_OF_MONTH, DAY_OF_WEEK, MONTH_OF_YEAR)
ALL_CYCLES = (HOUR_OF_DAY, *DATE_CYCLES)
