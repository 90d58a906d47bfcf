"""Find payment cards shared by multiple accounts, and the rings of accounts that they link."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from cardsieve.functions.cards import instrument_id
from cardsieve.operators.components import connected_components
from cardsieve.operators.skew import with_group_totals
from cardsieve.runtime import checkpoint
from cardsieve.schema import ACCOUNT, INSTRUMENT_COLUMNS

INSTRUMENT_ID = "payment_instrument_id"


def with_instrument_id(df: DataFrame) -> DataFrame:
    """Add `payment_instrument_id`. The expiry date must still be an unparsed string."""
    return df.withColumn(INSTRUMENT_ID, instrument_id())


def accounts_per_instrument(df: DataFrame) -> DataFrame:
    """Count transactions and distinct accounts per card, and flag cards with multiple accounts."""
    # Aggregate first to avoid building the string id for every transaction.
    usage_df = df.groupBy(*INSTRUMENT_COLUMNS, ACCOUNT).agg(count("*").alias("n_txns"))
    cards_df = usage_df.groupBy(*INSTRUMENT_COLUMNS).agg(
        F.sum("n_txns").alias("n_txns"), count(ACCOUNT).alias("n_accounts")
    )
    return with_instrument_id(
        cards_df.filter(col("current_exp_date").isNotNull())
    ).select(
        INSTRUMENT_ID,
        "n_txns",
        "n_accounts",
        (col("n_accounts") > 1).alias("is_shared"),
    )


def shared_instrument_rings(df: DataFrame) -> DataFrame:
    """Return one row per account linked to others by shared cards, directly or transitively.

    `ring_id` is the ring's lowest account id, `ring_size` its number of accounts, and
    `n_shared_instruments` its number of cards with multiple accounts. Rows with a missing account
    or incomplete card details are ignored.
    """
    usage_df = checkpoint(df.select(*INSTRUMENT_COLUMNS, ACCOUNT).dropna().distinct())
    # Link each account to its card's lowest account, so the edge count is linear, not quadratic.
    edges_df = checkpoint(
        with_group_totals(
            usage_df,
            INSTRUMENT_COLUMNS,
            ACCOUNT,
            sums={"n_accounts": lit(1)},
            mins={"lowest_account": col(ACCOUNT)},
        )
        .filter(col("n_accounts") > 1)
        .select(ACCOUNT, "lowest_account")
    )
    rings_df = connected_components(edges_df, ACCOUNT, "lowest_account").toDF(
        ACCOUNT, "ring_id"
    )
    # Attribute each card to its lowest account to avoid double counting.
    card_counts_df = edges_df.groupBy(ACCOUNT).agg(
        count_if(col(ACCOUNT) == col("lowest_account")).alias("n_cards")
    )
    return with_group_totals(
        rings_df.join(card_counts_df, ACCOUNT),
        ["ring_id"],
        ACCOUNT,
        sums={"ring_size": lit(1), "n_shared_instruments": col("n_cards")},
    ).drop("n_cards")
