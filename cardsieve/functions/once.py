"""Helpers that evaluate an expensive expression, such as parsing a line, only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode_outer, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a value in a generator expression that yields exactly one row, for use in `withColumn`.

    The optimizer inlines a regular column's expression into every filter that references the
    column, but it never inlines a generator.
    """
    return explode_outer(array(value))
