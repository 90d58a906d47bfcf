"""Tests for the toxicity model. All insults and threats are synthetic placeholder words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cardsieve.llm import chain
from cardsieve.llm.toxicity import ToxicityModel
from cardsieve.runtime import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    plan_of,
    random_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def make_labeled_examples(seed: int, n_docs: int) -> tuple[list[str], list[tuple]]:
    """Generate texts and labels. Insults share only a stem, so most are unseen at test time."""
    rng, texts, labels = random.Random(seed), [], []
    for doc_id in range(n_docs):
        words = random_words(rng, rng.randint(10, 150))
        has_insult = rng.random() < 0.15
        has_threat = rng.random() < 0.1
        words += [f"Zörk{suffix}" for suffix in random_words(rng, 2)] * has_insult
        words += rng.choices(["smite", "whomp", "thwack"], k=2) * has_threat
        texts.append(" ".join(rng.sample(words, len(words))))
        labels.append(
            (doc_id, int(has_insult), int(has_threat), int(has_insult or has_threat))
        )
    return texts, labels


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = make_labeled_examples(0, 900)
    # The last category is sparsely labeled, so it must rely on the other categories' predictions.
    labels = [(*row[:3], None if row[0] % 15 else row[3]) for row in labels]
    labels += [
        labels[0],
        (5, None, None, None),
        (None, 1, 1, 1),
        (10**6, 1, 1, 1),
        (-1, 1, 1, 1),
    ]
    docs_df = make_documents_df(spark, [*enumerate(texts), (0, texts[0]), (-1, None)])
    return with_conflicting_columns(docs_df), create_small_df(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return ToxicityModel.fit(*training)


def test_predicts_each_category_on_unseen_texts(spark, model):
    texts, labels = make_labeled_examples(1, 600)
    predictions = np.array(
        sorted(
            model.score(make_documents_df(spark, enumerate(texts)), ["toxic"]).collect()
        )
    )
    assert ((predictions[:, 1:4] > 0.5) == np.array(labels)[:, 1:]).mean(
        axis=0
    ).min() >= 0.99
    assert np.array_equal(predictions[:, 4], predictions[:, 3] > 0.5)
    assert (model.links[2].dense_weights[chain.N_STYLES :] > 0).all()


def test_classifier_chain_trains_on_out_of_fold_probabilities(monkeypatch):
    rng = random.Random(2)
    # With random labels and ten copies per text, only a model trained on a text can predict it.
    texts = [" ".join(random_words(rng, 30, "abcdefghijklmnop")) for _ in range(120)]
    random_labels = np.repeat([float(rng.random() < 0.2) for _ in texts], 10)
    fit_inputs = []
    original_fit = chain.LogisticModel.fit
    monkeypatch.setattr(
        chain.LogisticModel,
        "fit",
        lambda *args: fit_inputs.append(args[0]) or original_fit(*args),
    )
    features = chain.TextFeatures.of(pa.array(np.repeat(texts, 10)))
    first_model, _ = chain.fit_chain(
        features, np.column_stack([random_labels, random_labels]), np.arange(1200) // 10
    )
    assert np.corrcoef(first_model.probabilities(features), random_labels)[0, 1] > 0.9
    assert np.corrcoef(fit_inputs[-1].dense[:, -1], random_labels)[0, 1] < 0.3


@pytest.mark.parametrize("bound", [{"max_docs": 50}, {"max_terms": 3000}])
def test_training_sample_respects_size_limits(training, monkeypatch, bound):
    monkeypatch.setattr(chain, "fit_chain", lambda features, *_: features)
    features = ToxicityModel.fit(*training, **bound).links
    assert 10 < len(features.dense) <= 50 and len(features.terms) <= bound.get(
        "max_terms", 10**5
    )


def test_edge_case_documents_are_not_toxic(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents())
    )
    predictions = model.score(docs_df).collect()
    assert len(predictions) == len(make_edge_case_documents()) and not any(
        row.is_toxic for row in predictions
    )
    assert {row.p_toxic for row in predictions if row.doc_id in (-5, -2)} == {0}
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_scoring_and_filtering_evaluate_udf_once_without_shuffle(spark, model):
    docs_df = create_small_df(spark, [(1, "smite")], "doc_id bigint, text string")
    for plan in map(plan_of, (model.score(docs_df), model.drop_toxic(docs_df))):
        assert plan.count("verdict(") == 1 and "Exchange" not in plan


def test_model_fit_without_labels_predicts_zero_toxicity(spark, training):
    model = ToxicityModel.fit(training[0], create_small_df(spark, [], LABELS_SCHEMA))
    assert model.score(training[0]).filter("p_toxic > 0").isEmpty()
