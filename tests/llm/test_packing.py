import random
import shutil
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cardsieve.llm.packing import (
    PackingConfig,
    first_fit,
    pack_sequences,
    explode_pieces,
)
from cardsieve.llm.tokenizing import default_tokenizer_file
from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    plan_of,
    random_words,
    with_conflicting_columns,
)

SMALL_PACKING_CONFIG = PackingConfig(sequence_length=64, group_bytes=20_000, pad_id=7)


@given(st.lists(st.integers(1, 20)))
def test_first_fit_matches_linear_search(lengths):
    capacities, expected = [20] * len(lengths), []
    for length in lengths:
        expected.append(
            next(n for n, remaining in enumerate(capacities) if remaining >= length)
        )
        capacities[expected[-1]] -= length
    assert first_fit(lengths, 20) == expected


def test_every_token_is_packed_exactly_once(spark):
    sequences_df = pack_sequences(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_documents())),
        SMALL_PACKING_CONFIG,
    )
    expected = [
        (doc_id, start, len(ids), np.array(ids[start : start + 64], "<u4").tobytes())
        for doc_id, ids in (
            (doc_id, plain.token_ids(text))
            for doc_id, text in make_edge_case_documents()
        )
        for start in range(0, len(ids), 64)
    ]
    assert_rows_equal(
        explode_pieces(sequences_df).select("doc_id", "start", "doc_tokens", "ids"),
        expected,
    )

    sequences = sequences_df.collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for _, n_tokens, ids, pieces in sequences:
        end_offsets = np.cumsum([piece.length for piece in pieces]).tolist()
        assert [piece.offset for piece in pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] == n_tokens <= 64
        padding = np.frombuffer(ids, "<u4")[n_tokens:].tolist()
        assert padding == [7] * (0 if n_tokens.bit_count() == 1 else 64 - n_tokens)


def test_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    docs_df = make_documents_df(
        spark,
        ((n, " ".join(random_words(rng, rng.randint(1, 40)))) for n in range(900)),
    )
    sequences_df = pack_sequences(docs_df, SMALL_PACKING_CONFIG)
    assert (
        plan_of(sequences_df).count("Exchange")
        == plan_of(docs_df).count("Exchange") + 1
    )
    sequences = sequences_df.collect()
    assert len({sequence.sequence_id >> 32 for sequence in sequences}) > 3
    assert sum(sequence.n_tokens for sequence in sequences) > 0.97 * 64 * len(sequences)
    assert_rows_equal(
        pack_sequences(docs_df.repartition(2), SMALL_PACKING_CONFIG), sequences
    )


def test_heavily_duplicated_rows_are_distributed_across_groups(spark):
    rows = [(7, "the same row")] * 2000 + [(None, None)] * 2000 + [(8, "another row")]
    pieces = explode_pieces(
        pack_sequences(make_documents_df(spark, rows), SMALL_PACKING_CONFIG)
    ).collect()
    expected = Counter((doc_id, len(plain.token_ids(text))) for doc_id, text in rows)
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == expected
    group_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert max(group_sizes.values()) < len(rows) / 6


def test_tasks_do_not_need_the_vocabulary_file(spark, tmp_path):
    tokenizer_path = shutil.copy(default_tokenizer_file(), tmp_path / "vocabulary.json")
    sequences_df = pack_sequences(
        make_documents_df(spark, [(1, "a few words")]),
        tokenizer_file=str(tokenizer_path),
    )
    tokenizer_path.write_bytes(b"")
    assert sequences_df.first().n_tokens == len(plain.token_ids("a few words"))


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(make_documents_df(spark, [])).collect() == []
