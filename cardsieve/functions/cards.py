"""Column expressions for card details and transaction types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, when

from cardsieve.schema import INSTRUMENT_COLUMNS, TYPE

REVERSAL_TYPE = "REVERSAL"


def is_reversal() -> Column:
    """Return whether the type is exactly `REVERSAL`. A missing type yields false, not null."""
    return F.col(TYPE).eqNullSafe(REVERSAL_TYPE)


def cvv_matches() -> Column:
    """Return whether the entered CVV matches the card's CVV, or false if either is null."""
    return coalesce(F.col("entered_cvv") == F.col("card_cvv"), lit(False))


def instrument_id() -> Column:
    """A card's identity as `last four:check code:expiry`, such as `42:7:06/2027`.

    A missing number is written `nan`. The expiry stays as written; without one the id is null.
    """
    *numeric_cols, expiry = (F.col(name) for name in INSTRUMENT_COLUMNS)
    parts = [coalesce(col.cast("string"), lit("nan")) for col in numeric_cols]
    return when(expiry.isNotNull(), concat_ws(":", *parts, expiry))
