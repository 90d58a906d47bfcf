"""Transaction sorting that makes repeated transactions adjacent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardsieve.operators.columns import present
from cardsieve.operators.parsing import transaction_time
from cardsieve.runtime import get_shuffle_partitions
from cardsieve.schema import REPEAT_KEY, TXN_ID

_PARSED_TIME = "_parsed_time"


def sort_transactions(df: DataFrame, keys: Sequence[str] = REPEAT_KEY) -> DataFrame:
    """Sort by key, time and `txn_id`, with nulls, NaNs and malformed timestamps last.

    The id is part of the sort key, so a hot key can span multiple range partitions.
    """
    # Parse before sorting to avoid reparsing the timestamp in every comparison.
    parsed_df = df.withColumn(_PARSED_TIME, transaction_time(df))
    sort_keys = [
        present(parsed_df, name).asc_nulls_last()
        for name in (*keys, _PARSED_TIME, TXN_ID)
    ]
    partitioned_df = parsed_df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_keys
    )
    return partitioned_df.sortWithinPartitions(*sort_keys).drop(_PARSED_TIME)
