from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from cardsieve.llm import addressable
from cardsieve.llm.token_files import Shard, read_tokens, tokens_at, write_tokens
from cardsieve.runtime import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(1, 32), st.integers(0, 99))
def test_addressable_code_round_trips_and_supports_random_access(
    n_values, n_bits, seed
):
    rng = np.random.default_rng(seed)
    values = rng.integers(2 ** rng.integers(1, n_bits + 1, n_values)).astype(np.uint32)
    code = addressable.DirectlyAddressableCode.over(addressable.encode(values))
    indices = rng.permutation(n_values)
    assert np.array_equal(code.decode(), values)
    assert np.array_equal(code.take(indices), values[indices])
    with pytest.raises(IndexError):
        code.take([n_values])


def test_mostly_small_values_compress_well():
    values = np.minimum(np.random.default_rng(0).zipf(1.5, 50_000), 50_000).astype(
        np.uint16
    )
    assert len(addressable.find_optimal_widths(values)) > 2
    assert addressable.encode(values).nbytes < values.nbytes / 2


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("tokens")
    write_tokens(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_documents())),
        str(corpus_dir),
        shard_tokens=8,
    )
    return corpus_dir


@pytest.fixture(scope="module")
def in_order():
    rows = sorted(
        make_edge_case_documents(),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""),
    )
    return [(doc_id, plain.token_ids(text)) for doc_id, text in rows]


def test_documents_round_trip_in_doc_id_order(spark, corpus, in_order):
    offsets = accumulate((len(ids) for _, ids in in_order), initial=0)
    expected = [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, ids), offset in zip(in_order, offsets)
    ]
    assert_rows_equal(read_tokens(spark, str(corpus)), expected)


def test_token_lookup_by_position_via_spark_and_memmap(spark, corpus, in_order):
    all_tokens = [token for _, ids in in_order for token in ids]
    valid_positions = [
        *range(40),
        *range(40, len(all_tokens), 997),
        len(all_tokens) - 1,
    ]
    lookup_rows = [(n,) for n in [*valid_positions, 3, -1, None, len(all_tokens)]]
    actual_df = tokens_at(
        create_small_df(spark, lookup_rows, "position bigint"), str(corpus)
    )
    assert_rows_equal(actual_df, [(n, all_tokens[n]) for n in valid_positions])

    index = spark.read.parquet(str(corpus / "index")).collect()
    assert len({shard.part for shard in index}) > 1 and any(
        shard.shard for shard in index
    )
    for part, shard, n_tokens, offset in index:
        (file,) = (corpus / f"shards/part={part}/shard={shard}").glob("*/part-*")
        tokens = Shard.over(np.memmap(file, mode="r")).tokens
        assert tokens.take([n_tokens - 1, n_tokens // 2]).tolist() == [
            all_tokens[offset + n_tokens - 1],
            all_tokens[offset + n_tokens // 2],
        ]


def test_heavily_duplicated_rows_are_split_across_write_tasks(spark, tmp_path):
    n_tokens = len(plain.token_ids("the same row"))
    n_rows = 3000
    write_tokens(
        make_documents_df(spark, [(7, "the same row")] * n_rows), str(tmp_path)
    )
    expected = [(7, n * n_tokens, n_tokens) for n in range(n_rows)]
    assert_rows_equal(read_tokens(spark, str(tmp_path)).drop("ids"), expected)
    shards = spark.read.parquet(str(tmp_path / "index")).collect()
    assert max(shard.n_tokens for shard in shards) < n_tokens * n_rows / 2


def test_rejects_corpus_overwrite_and_invalid_shard(spark, corpus):
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(make_documents_df(spark, [(1, "new")]), str(corpus))
    with pytest.raises(ValueError, match="not a shard"):
        Shard.over(b"anything else at all")


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_tokens(make_documents_df(spark, []), str(tmp_path))
    assert read_tokens(spark, str(tmp_path)).collect() == []
