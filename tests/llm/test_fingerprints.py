import random

import pytest

from cardsieve.llm.fingerprints import (
    estimate_jaccard,
    extract_lz_phrases,
    with_fingerprint,
)
from cardsieve.runtime import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    make_edge_case_documents,
    plan_of,
    random_words,
    with_conflicting_columns,
)


def test_each_lz_phrase_is_shortest_unseen_prefix():
    assert extract_lz_phrases("abababab🙂a") == {"a", "b", "ab", "aba", "b🙂"}


def test_jaccard_estimate_approximates_exact_similarity(spark):
    rng = random.Random(2)
    words = random_words(rng, 800)
    variants = [replace_random_words(rng, words, n) for n in (0, 40, 300)] + [
        random_words(rng, 800, "ijklmnop")
    ]
    pairs = [(" ".join(words), " ".join(variant)) for variant in variants] + [
        ("abcab", "abd"),
        ("a", ""),
    ]
    pairs_df = create_small_df(spark, [*pairs, (None, "")], "a string, b string")
    fingerprints_df = with_fingerprint(
        with_fingerprint(pairs_df, "a", "of_a"), "b", "of_b"
    )
    assert "Exchange" not in plan_of(fingerprints_df)
    estimates = [
        similarity
        for (similarity,) in fingerprints_df.select(
            estimate_jaccard("of_a", "of_b")
        ).collect()
    ]
    exact = [
        len(extract_lz_phrases(a) & extract_lz_phrases(b))
        / len(extract_lz_phrases(a) | extract_lz_phrases(b))
        for a, b in pairs
    ]
    assert (
        estimates[:4] == pytest.approx(exact[:4], abs=0.12)
        and estimates[:4] == sorted(estimates[:4])[::-1]
    )
    assert estimates[0] == 1 and estimates[4:] == [*exact[4:], 1]


def test_fingerprint_depends_on_suffix_of_long_text(spark):
    rng = random.Random(0)
    prefix = " ".join(random_words(rng, 50_000))
    texts = [
        prefix + " ".join(random_words(rng, 10_000, alphabet))
        for alphabet in ("ijkl", "mnop")
    ]
    first, second = with_fingerprint(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    assert first.fingerprint != second.fingerprint


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents())
    )
    rows = with_fingerprint(docs_df).collect()
    assert (
        len(rows) == len(make_edge_case_documents())
        and list(rows[0].asDict()) == docs_df.columns
    )
    for row in rows:
        assert row.fingerprint == sorted(row.fingerprint)
        assert len(row.fingerprint) == min(len(extract_lz_phrases(row.text or "")), 128)
    assert with_fingerprint(make_documents_df(spark, [])).collect() == []
