import random

import pytest

from cardsieve.llm.language_id import LanguageModel, ProfileConfig
from cardsieve.runtime import create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    random_words,
    with_conflicting_columns,
)

# Eleven synthetic languages, ten of which share an alphabet but use different syllables.
SYLLABLES = {
    f"l{n}": random_words(random.Random(n), 25, "aeioubdklmnrst") for n in range(10)
}
SYLLABLES["kana"] = list("あいうえおかきくけこ")


def random_sentence(rng: random.Random, language: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    # The data is skewed towards one language, and each document has a line in a random language.
    languages = [*SYLLABLES] * 12 + ["l0"] * 300
    rows = [
        (
            lang,
            f"{random_sentence(rng, lang, 60)}\n{random_sentence(rng, rng.choice(languages), 3)}",
        )
        for lang in languages
    ]
    rows += [(None, random_sentence(rng, "l1", 500)), ("l2", None), ("l2", "")]
    return create_small_df(spark, rows, "lang string, text string").repartition(3)


@pytest.mark.parametrize("max_filter_bits", [1 << 28, 1 << 16])
def test_identifies_short_unseen_texts_even_with_saturated_filters(
    spark, labelled, max_filter_bits
):
    model = LanguageModel.fit(labelled, ProfileConfig(max_filter_bits=max_filter_bits))
    assert model.cells.size * 8 <= max_filter_bits
    assert (model.false_positive_rates.max() > 0.1) == (max_filter_bits == 1 << 16)
    rng = random.Random(1)
    expected = [*SYLLABLES] * 20
    texts = [random_sentence(rng, language, 6).upper() for language in expected]
    unknown_lang_text = " ".join(random_words(rng, 3000, "бвгджзклмнпрстфхцчш"))
    docs_df = make_documents_df(spark, enumerate([*texts, unknown_lang_text]))
    *predictions, unknown_lang_row = sorted(model.predict(docs_df).collect())
    assert [row.lang_pred for row in predictions] == expected
    assert unknown_lang_row.score < 0.1 < 0.5 < min(row.score for row in predictions)


def test_classifies_edge_case_rows_independently(spark, labelled):
    model = LanguageModel.fit(labelled)
    predictions = model.predict(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_documents()))
    ).collect()
    ids_without_letters = {
        i
        for i, text in make_edge_case_documents()
        if not any(map(str.isalpha, text or ""))
    }
    assert {
        row.doc_id for row in predictions if row[1:] == ("und", 0)
    } == ids_without_letters
    assert all(
        row.lang_pred in SYLLABLES
        for row in predictions
        if row.doc_id not in ids_without_letters
    )
    assert len(predictions) == len(make_edge_case_documents()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert_rows_equal(
        model.predict(
            make_documents_df(spark, make_edge_case_documents()[::-1]).coalesce(1)
        ),
        predictions,
    )


def test_predicts_undetermined_without_training_labels(spark, labelled):
    model = LanguageModel.fit(labelled.filter("lang IS NULL"))
    docs_df = make_documents_df(spark, [(1, "words"), (2, None)])
    assert_rows_equal(model.predict(docs_df), [(1, "und", 0.0), (2, "und", 0.0)])
    assert model.predict(make_documents_df(spark, [])).collect() == []
