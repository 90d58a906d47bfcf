"""PII detection tests. All addresses, card numbers, phone numbers and keys are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm.pii import find_personal_data, fit_tagger
from cardsieve.llm.pii_examples import build_weakly_labelled_examples
from cardsieve.llm.pii_patterns import KINDS, find_pattern_spans
from tests.comparing import assert_rows_equal
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    random_words,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [*"a_@.+- (é٣🙂", "b.c", "1", "0255", "256", "1.2.3"]
TEXT_FRAGMENTS += ["4111 1111 ", "11111111", "+49 30 12345"]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_linear_time_patterns_match_reference(text):
    spans = [
        (KINDS[kind], start, end)
        for start, kind, end in sorted(find_pattern_spans(text))
    ]
    assert spans == plain.find_pii_spans(text)


def test_very_long_runs_are_searched_in_linear_time():
    assert find_pattern_spans("a" * 10**6 + " @ " + "1" * 10**6 + ".1.1.1") == []


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    texts = (
        " ".join(random_words(rng, 60, "abcdefghilmnoprstu")) + "." for _ in range(1500)
    )
    return fit_tagger(
        build_weakly_labelled_examples(
            with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
        )
    )


def test_duplicate_documents_yield_one_excerpt(spark):
    texts = ["call 212-555-0188 today"] * 300 + [f"page {n}" for n in range(50)]
    examples = build_weakly_labelled_examples(
        make_documents_df(spark, enumerate(texts)), n_excerpts=60
    ).collect()
    assert len(examples) == 4 * 51 and set(texts) <= {row.text for row in examples}


def test_tagger_detects_unseen_values_regardless_of_window_boundaries(spark, tagger):
    kind_by_value = {
        "(415) 555-0134": "phone",
        "212-555-0188": "phone",
        "1234 5678 9012 3456": "card",
        "9807915762804491": "card",
        "maria(at)example.com": "email",
    }
    negatives = [
        "2021-03-04",
        "3.14",
        "$120.50",
        "1999",
        '"04dbebab91ab85687d33eeaaf9ac699e1188f962"',
    ]
    rng, texts, expected = random.Random(1), [], []
    for doc_id in range(500):
        prefix = " ".join(random_words(rng, 400))[: 300 + doc_id] + " "
        value = rng.choice([*kind_by_value, *negatives])
        texts.append(f"{prefix}{value} {' '.join(random_words(rng, 30))}")
        if value in kind_by_value:
            expected.append(
                (doc_id, kind_by_value[value], len(prefix), len(prefix + value), True)
            )
    rows = find_personal_data(
        make_documents_df(spark, enumerate(texts)), tagger
    ).collect()
    detected = {(row.doc_id, *span) for row in rows for span in row.spans}
    assert len(detected & set(expected)) >= 0.97 * max(len(expected), len(detected))


def test_preserves_pattern_spans_and_masks_all_spans(spark, tagger):
    text = "🙂 mail ann@example.org or call 212-555-0188 from 10.0.0.7 card 4111 1111 1111 1111"
    (row,) = find_personal_data(make_documents_df(spark, [(1, text)]), tagger).collect()
    assert row.masked_text == "🙂 mail <email> or call <phone> from <ip> card <card>"
    assert [
        tuple(span[:3]) for span in row.spans if not span.learned
    ] == plain.find_pii_spans(text)


def test_edge_case_rows_are_unchanged(spark, tagger):
    result_df = find_personal_data(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_documents())),
        tagger,
    )
    assert_rows_equal(result_df, [(*row, []) for row in make_edge_case_documents()])
    assert_rows_equal(
        find_personal_data(make_documents_df(spark, [(1, None)]), tagger),
        [(1, None, [])],
    )


def test_falls_back_to_patterns_without_training_data(spark):
    assert (
        fit_tagger(
            build_weakly_labelled_examples(
                make_documents_df(spark, [(1, None), (2, "")])
            )
        )
        is None
    )
    result_df = find_personal_data(make_documents_df(spark, [(1, "a@b.c")]), None)
    assert_rows_equal(result_df, [(1, "<email>", [("email", 0, 5, False)])])
    assert find_personal_data(make_documents_df(spark, []), None).collect() == []
