import math
import random

import numpy as np
import pyarrow as pa
import pytest

from cardsieve.llm import near_duplicates
from cardsieve.llm.minhash import SIGNATURE_DTYPE, ShingleSets, SimilarityConfig
from cardsieve.llm.near_duplicates import BLOCK_BYTES, buckets, find_duplicate_groups
from cardsieve.runtime import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    random_words,
    with_conflicting_columns,
)


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_hamming_radius_always_share_a_bucket(spark, errors):
    config = SimilarityConfig(n_chunks=4, chunk_errors=errors)
    rng = np.random.default_rng(errors)
    base = rng.integers(1, 2**16, config.n_symbols).astype(SIGNATURE_DTYPE)
    rows = [(0, base.tobytes())]
    for doc_id in range(1, 200):
        # Worst case: every chunk has one mismatch too many, except one chunk for odd IDs.
        positions = [
            5 * chunk + rng.permutation(5)[: errors + 1] for chunk in rng.permutation(4)
        ]
        mutated = base.copy()
        mutated[np.concatenate(positions)[doc_id % 2 :]] = 0
        assert np.count_nonzero(mutated != base) == config.radius + 1 - doc_id % 2
        rows.append((doc_id, mutated.tobytes()))
    assignments = buckets(
        create_small_df(spark, rows, "doc_id bigint, signature binary"), config
    ).collect()
    base_buckets = {bucket for doc_id, bucket in assignments if doc_id == 0}
    assert {doc_id for doc_id, bucket in assignments if bucket in base_buckets} == {
        0,
        *range(1, 200, 2),
    }


def test_signature_distances_follow_binomial_distribution():
    rng = random.Random(0)
    config = SimilarityConfig()
    distances = []
    for _ in range(600):
        words = random_words(rng, 74)
        shingle_sets = ShingleSets.of(
            pa.array([" ".join(words[:64]), " ".join(words[10:])]), 5
        )
        left, right = shingle_sets.signatures(config.n_symbols)
        distances.append(np.count_nonzero(left != right))
    assert np.mean(distances) == pytest.approx(160 * 2 / 7, abs=1)
    assert np.std(distances) == pytest.approx(math.sqrt(160 * 2 / 7 * 5 / 7), rel=0.12)
    tail_distances = range(config.radius + 1, 161)
    assert (
        sum(math.comb(160, n) * 0.25**n * 0.75 ** (160 - n) for n in tail_distances)
        < 1 / 45_000
    )


def make_near_duplicate_corpus() -> list[tuple]:
    rng, word_lists = random.Random(4), []
    for group_size in (150, 40, 3, 2, 2, 2):
        base = random_words(rng, 120)
        word_lists += [
            replace_random_words(rng, base, rng.randint(0, 5))
            for _ in range(group_size)
        ]
    chain = random_words(rng, 400)
    word_lists += [chain[start : start + 100] for start in range(0, 300, 10)]
    passage = random_words(rng, 60)
    word_lists += [random_words(rng, rng.randint(2, 40)) + passage for _ in range(80)]
    # With 32 shingles in the union, sharing 24 just meets the Jaccard threshold and 23 does not.
    for n_words in (28, 27):
        words = random_words(rng, 36)
        word_lists += [words, words[:n_words]]
    texts = [
        *map(" ".join, word_lists),
        *["The very same text"] * 60,
        "the VERY\nsame  text ",
    ]
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-100, 5000), len(texts)), texts))


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 30_000])
def test_duplicate_groups_match_brute_force(spark, block_bytes):
    rows = make_near_duplicate_corpus()
    groups_df = find_duplicate_groups(
        make_documents_df(spark, rows), block_bytes=block_bytes
    )
    assert_rows_equal(groups_df, plain.duplicate_groups(rows))


@pytest.mark.usefixtures("nothing_is_broadcast")
def test_shuffle_joins_give_the_same_groups(spark):
    rows = make_near_duplicate_corpus()
    assert_rows_equal(
        find_duplicate_groups(make_documents_df(spark, rows)),
        plain.duplicate_groups(rows),
    )


def test_resolves_large_clusters_without_block_pairs(spark, monkeypatch):
    rng = random.Random(5)
    row_counts = []
    original_block_pairs = near_duplicates._block_pairs

    def spy_block_pairs(*args):
        row_counts.append(original_block_pairs(*args).count())
        return original_block_pairs(*args)

    monkeypatch.setattr(near_duplicates, "_block_pairs", spy_block_pairs)
    # Two clusters: near-duplicates of a single base text, and texts that are only 70% similar.
    base = random_words(rng, 300)
    passage = random_words(rng, 74)
    word_lists = [base + random_words(rng, min(n, 2), "stuvwxyz") for n in range(200)]
    word_lists += [
        passage + [f"tail{n}"] + random_words(rng, 14, "stuvwxyz") for n in range(200)
    ]
    groups_df = find_duplicate_groups(
        make_documents_df(spark, enumerate(map(" ".join, word_lists))),
        block_bytes=150_000,
    )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"),
        [(n, n * (n >= 200)) for n in range(400)],
    )
    assert row_counts == [0]


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (1, "a b"),
        (2, "a b"),
        (2, "c d"),
        (3, "c d"),
        (4, "e"),
        (4, "e"),
        (None, "a b"),
    ]
    assert_rows_equal(
        find_duplicate_groups(
            with_conflicting_columns(make_documents_df(spark, rows))
        ).drop("n_shingles"),
        [(1, 1, True), (2, 1, False), (2, 1, False), (3, 1, False)]
        + [(4, 4, True), (4, 4, True), (None, None, True)],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(make_documents_df(spark, [])).collect() == []
