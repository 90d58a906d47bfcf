from itertools import product

import numpy as np
import pytest

from cardsieve.llm.arrays import lengths_to_offsets
from cardsieve.llm.tagger import (
    OUTSIDE_TAG,
    PADDING,
    Tagger,
    TaggerTrainingConfig,
    viterbi_decode,
)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    tagger = Tagger.untrained(
        3, TaggerTrainingConfig(embedding_size=3, hidden_size=4), np.float64
    )
    tagger.gates[...] += rng.normal(0, 0.3, tagger.gates.shape)
    symbols = rng.integers(5, size=(9, 4))
    tags = rng.integers(3, size=(9, 4))
    _, gradients = tagger.loss_and_gradients(symbols, tags)
    for weights, gradient in zip(vars(tagger).values(), gradients):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        losses = []
        for delta in (perturbation, -2 * perturbation, perturbation):
            weights += delta
            losses.append(tagger.loss_and_gradients(symbols, tags)[0])
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            np.vdot(gradient, perturbation), rel=1e-4
        )


def test_viterbi_decode_matches_brute_force_search():
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets(rng.integers(1, 6, 40))
    scores = rng.normal(size=(offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))
    actual = viterbi_decode(scores, offsets, transitions)
    for start, end in zip(offsets, offsets[1:]):
        path_scores = {
            path: scores[range(start, end), path].sum()
            + transitions[(OUTSIDE_TAG, *path), (*path, OUTSIDE_TAG)].sum()
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(actual[start:end]) == max(path_scores, key=path_scores.get)


def test_sliding_window_tagging_matches_full_text_tagging():
    rng = np.random.default_rng(2)
    tagger = Tagger.untrained(3)
    tagger.readout[...] *= 25
    lengths = [0, 1, 700, 0, 64, 333, 0]
    texts = [rng.integers(32, 127, length).astype(np.uint8) for length in lengths]
    expected = []
    for text in filter(len, texts):
        scores = tagger.scores(np.pad(text, 200, constant_values=PADDING)[:, None])[
            200:-200, :, 0
        ]
        expected += viterbi_decode(
            scores, np.array([0, len(text)]), tagger.transitions
        ).tolist()
    assert 0.1 < np.mean(np.array(expected) != OUTSIDE_TAG) < 0.9
    actual = tagger.tag(
        np.concatenate(texts), lengths_to_offsets(lengths), core=64, margin=100
    )
    assert actual.tolist() == expected
