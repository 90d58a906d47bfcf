"""Test that every query with reference SQL returns the same rows as that SQL."""

import pytest

from cardsieve.queries.catalog import all_queries, get_reference_sql
from tests.builders import make_edge_case_rows, make_delivery, make_txn, write_tables
from tests.comparing import assert_matches_sql, connect_duckdb

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
DATASETS = ("tiny", "awkward", "one_blank_row", "empty")


@pytest.fixture(scope="module")
def comparisons(spark, tiny_tables, tmp_path_factory, small_keys_are_hot, start_early):
    root = tmp_path_factory.mktemp("tables")
    null_fields = dict.fromkeys(make_txn(0).keys() - {"txn_id"})
    data_dirs = {
        "tiny": tiny_tables,
        "awkward": write_tables(root / "awkward", *make_edge_case_rows()),
        "one_blank_row": write_tables(
            root / "blank",
            [make_txn(1, **null_fields)],
            [make_delivery(2, 0, 0, **null_fields)],
        ),
        "empty": write_tables(root / "empty", []),
    }

    def compare_with_reference(test_item) -> None:
        params = test_item.callspec.params
        query = QUERIES[params["name"]]
        data_dir = data_dirs[params["tables"]]
        connection = connect_duckdb(data_dir, ("card_txns", "txn_feed"))
        assert_matches_sql(query(spark, data_dir), connection, get_reference_sql(query))

    return start_early(compare_with_reference)


@pytest.mark.parametrize("tables", DATASETS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node].result()
