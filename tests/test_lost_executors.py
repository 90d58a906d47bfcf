"""Tests that results stay correct when stages are recomputed, as happens after executor loss."""

import pytest

from cardsieve.queries.catalog import all_queries, get_reference_sql
from tests.builders import make_edge_case_rows, write_tables
from tests.comparing import assert_matches_sql, connect_duckdb

pytestmark = pytest.mark.usefixtures("small_keys_are_hot")

# These query plans depend on sampling or on how rows are assigned to partitions.
RETRY_SENSITIVE_QUERIES = (
    "deduplicate",
    "swipe_gaps",
    "with_recurrence_count",
    "roc_curve",
)


def simulate_shuffle_loss(spark) -> None:
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("name", RETRY_SENSITIVE_QUERIES)
def test_result_is_correct_after_shuffle_output_loss(spark, tmp_path, name):
    input_dir = write_tables(tmp_path, *make_edge_case_rows(seed=5))
    query = all_queries()[name]
    result_df = query(spark, input_dir)
    for _ in range(2):
        simulate_shuffle_loss(spark)
        assert_matches_sql(
            result_df,
            connect_duckdb(input_dir, ["card_txns"]),
            get_reference_sql(query),
        )
